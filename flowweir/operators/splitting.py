"""Exact-size pseudo-random splits that are independent of row order and partitioning.

Each row is assigned a seeded hash of its key. A subset of k rows consists of the k smallest hashes, so only the
k-th smallest is needed as a threshold. Finding it takes two narrow scans, and the full rows are never shuffled.
The key must be a unique integer; distinct integers map to distinct hashes, so there are no ties.
"""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.sources.storage import checkpoint_table

SEED = 42
VALIDATION_SHARE = Fraction(1, 5)
HOLDOUT_SHARE = Fraction(3, 10)

# Hash prefix bits added per refinement pass. Hashes are uniform, so the buckets are roughly equal in size.
BUCKET_BITS = 11


def allocate_proportionally(n: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``n`` items across groups in proportion to their sizes, using the largest remainder method."""
    total = sum(sizes.values())
    if not total:
        return dict.fromkeys(sizes, 0)
    quotas = {group: n * size // total for group, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda group: (-(n * sizes[group] % total), group))
    for group in by_remainder[: n - sum(quotas.values())]:
        quotas[group] += 1
    return quotas


def fold_sizes(count: int, folds: int) -> dict[int, int]:
    """Return how many rows of a single label ``StratifiedSampler.stratified_folds`` assigns to each fold."""
    return allocate_proportionally(count, dict.fromkeys(range(1, folds + 1), 1))


class StratifiedSampler:
    """Hash-based sampler for a low-cardinality ``label``. Construction runs the first scan to get ``label_counts``."""

    def __init__(self, df: DataFrame, key: str, seed: int = SEED):
        self.rows = df
        self._draw = F.xxhash64(F.lit(seed), F.col(key).cast("long"))
        self._bucket_sizes = _bucket_sizes(self._draws(F.col("label")), BUCKET_BITS)
        self.label_counts = {
            label: sizes.total() for label, sizes in sorted(self._bucket_sizes.items())
        }

    def stratified_split(self, fraction: Fraction = VALIDATION_SHARE) -> DataFrame:
        """Add ``subset``: 'validation' for ``ceil(fraction * n)`` rows stratified by label, otherwise 'fit'."""
        quotas = allocate_proportionally(
            math.ceil(fraction * sum(self.label_counts.values())), self.label_counts
        )
        cutoffs = {label: [quota] for label, quota in quotas.items()}
        split_index = self._part_number(F.col("label"), self._bucket_sizes, cutoffs)
        return self.rows.withColumn(
            "subset", F.when(split_index == 0, "validation").otherwise("fit")
        )

    def random_split(self, fraction: Fraction = HOLDOUT_SHARE) -> DataFrame:
        """Add ``subset``: 'holdout' for ``ceil(fraction * n)`` rows regardless of label, otherwise 'fit'."""
        sizes = sum(self._bucket_sizes.values(), Counter())
        split_index = self._part_number(
            F.lit(0), {0: sizes}, {0: [math.ceil(fraction * sizes.total())]}
        )
        return self.rows.withColumn(
            "subset", F.when(split_index == 0, "holdout").otherwise("fit")
        )

    def stratified_folds(self, folds: int) -> DataFrame:
        """Add a 1-based ``fold`` column. Each label's row count differs by at most one between folds."""
        cutoffs = {
            label: list(itertools.accumulate(fold_sizes(count, folds).values()))[:-1]
            for label, count in self.label_counts.items()
        }
        return self.rows.withColumn(
            "fold", self._part_number(F.col("label"), self._bucket_sizes, cutoffs) + 1
        )

    def _draws(self, stratum: Column) -> DataFrame:
        return self.rows.select(stratum.alias("stratum"), self._draw.alias("draw"))

    def _part_number(
        self,
        stratum: Column,
        sizes: Mapping[int, Counter],
        cutoffs: Mapping[int, Sequence[int]],
    ) -> Column:
        """Return each row's 0-based split index: the number of cutoffs below its hash rank within its stratum."""
        target_ranks = sorted(
            {
                (group, rank)
                for group, ranks in cutoffs.items()
                for rank in ranks
                if rank
            }
        )
        thresholds = dict(
            zip(
                target_ranks,
                _find_draws_at_ranks(
                    self._draws(stratum), sizes, BUCKET_BITS, target_ranks
                ),
            )
        )
        cutoff_conditions = [
            stratum.isin(group)
            & (self._draw > thresholds[group, rank] if rank else F.lit(True))
            for group, ranks in cutoffs.items()
            for rank in ranks
        ]
        return sum((condition.cast("int") for condition in cutoff_conditions), F.lit(0))


def _bucket(bits: int) -> Column:
    return F.shiftright("draw", 64 - bits)


def _bucket_sizes(hashes_df: DataFrame, bits: int) -> dict[int, Counter]:
    """Count hashes per stratum and bucket, where the bucket is the leading ``bits`` bits of the hash."""
    sizes = defaultdict(Counter)
    for stratum, bucket, size in (
        hashes_df.groupBy("stratum", _bucket(bits)).count().collect()
    ):
        sizes[stratum][bucket] = size
    return sizes


def _find_draws_at_ranks(
    hashes_df: DataFrame,
    sizes: Mapping[int, Counter],
    bits: int,
    target_ranks: Sequence[tuple[int, int]],
) -> list[int]:
    """Return the hash at each (stratum, rank) pair. Ranks are 1-based, in ascending hash order.

    The bucket sizes identify the bucket containing each rank. Only those buckets are refined, down to single hashes.
    """
    target_buckets, target_sizes, offsets = [], {}, []
    for stratum, rank in target_ranks:
        buckets = sorted(sizes[stratum])
        starts = [
            0,
            *itertools.accumulate(sizes[stratum][bucket] for bucket in buckets),
        ]
        index = bisect.bisect_left(starts, rank) - 1
        target_buckets.append((stratum, buckets[index]))
        target_sizes[target_buckets[-1]] = starts[index + 1] - starts[index]
        offsets.append(rank - starts[index])
    if bits == 64 or not target_ranks:
        return [bucket for _, bucket in target_buckets]

    def count_candidates_before(stratum: int, bucket: int) -> int:
        return sum(
            size
            for (group, other), size in target_sizes.items()
            if group == stratum and other < bucket
        )

    hashes_df = hashes_df.filter(
        F.array("stratum", _bucket(bits)).isin(
            [F.lit(list(key)) for key in target_sizes]
        )
    )
    next_bits = (
        64
        if max(target_sizes.values()) <= 2**BUCKET_BITS
        else min(bits + BUCKET_BITS, 64)
    )
    # If more passes are needed, checkpoint the few remaining hashes to avoid rescanning the source rows.
    hashes_df = hashes_df if next_bits == 64 else checkpoint_table(hashes_df)
    next_ranks = [
        (key[0], count_candidates_before(*key) + offset)
        for key, offset in zip(target_buckets, offsets)
    ]
    return _find_draws_at_ranks(
        hashes_df, _bucket_sizes(hashes_df, next_bits), next_bits, next_ranks
    )
