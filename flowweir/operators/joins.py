"""Many-to-one joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.operators.sketches import frequent_items
from flowweir.session import shuffle_partitions

SALT = "_salt"

# A key with fewer rows than this cannot overload a task, regardless of its share of the data.
MIN_HOT_KEY_ROWS = 1_000
MAX_SALT_BUCKETS = 10_000


@dataclass(frozen=True)
class Salting:
    """The hot keys that would overload a single task, and the number of salt buckets to split each into.

    Adaptive query execution splits a skewed join only if neither side reuses an earlier partitioning, which the
    aggregated sides here often do. Without hot keys, salting is a no-op and a plain join is used.
    """

    key: Sequence[str]
    hot_hashes: Sequence[int]
    slices: int
    row_count: int

    @classmethod
    def measure(cls, df: DataFrame, key_cols: Sequence[str]) -> "Salting":
        """Detect hot keys, those with at least an average partition's rows, in one pass with a fixed-size sketch."""
        num_salts = min(shuffle_partitions(df.sparkSession), MAX_SALT_BUCKETS)
        key_hashes = df.select(
            F.lit("all").alias("group"), F.xxhash64(*key_cols).alias("key_hash")
        )
        sketch_rows = frequent_items(
            key_hashes, ["group"], "key_hash", num_salts, tracked=10 * num_salts
        ).collect()
        row_count, candidates = (
            (sketch_rows[0].row_count, sketch_rows[0].frequent)
            if sketch_rows
            else (0, [])
        )
        threshold = max(row_count / num_salts, MIN_HOT_KEY_ROWS)
        return cls(
            key_cols,
            sorted(item for item, count in candidates if count >= threshold),
            num_salts,
            row_count,
        )

    @classmethod
    def from_counts(
        cls, key_counts: DataFrame, key_cols: Sequence[str], row_count: int
    ) -> "Salting":
        """Detect hot keys from a precomputed row ``count`` per key. At most ``slices`` keys are hot."""
        num_salts = min(shuffle_partitions(key_counts.sparkSession), MAX_SALT_BUCKETS)
        threshold = max(row_count / num_salts, MIN_HOT_KEY_ROWS)
        hot_key_rows = (
            key_counts.filter(F.col("count") >= threshold)
            .select(F.xxhash64(*key_cols))
            .collect()
            if row_count >= threshold
            else []
        )
        return cls(
            key_cols, sorted(row[0] for row in hot_key_rows), num_salts, row_count
        )

    @property
    def join_key(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return [*self.key, SALT] if self.hot_hashes else list(self.key)

    def _slice_count(self) -> Column:
        return F.when(
            F.xxhash64(*self.key).isin(self.hot_hashes), self.slices
        ).otherwise(1)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt the rows of each hot key. The salt is a row hash, so it is deterministic across task retries."""
        if not self.hot_hashes:
            return df
        return df.withColumn(SALT, F.pmod(F.hash(*df.columns), self._slice_count()))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the lookup row of each hot key once per salt bucket."""
        if not self.hot_hashes:
            return lookup_df
        return lookup_df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._slice_count() - 1))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join distinct rows to a lookup table with one row per key. Supports inner and all left join types."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup_df), self.join_key, how)
            .drop(SALT)
        )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, detecting and salting any hot keys."""
    return Salting.measure(df, key_cols).join(df, lookup_df, how)
