"""Top-N and latest-record selection without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts_df: DataFrame, item_col: str, size_col: str, n: int) -> DataFrame:
    """Rank the top ``n`` items in ``place``, breaking ties by ascending item. Each task emits at most ``n`` rows."""
    top_df = counts_df.orderBy(F.desc(size_col), item_col).limit(n)
    sorted_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col(size_col), item_col, size_col))
        ).alias("entries")
    )
    ranked_df = sorted_df.select(F.posexplode("entries").alias("position", "entry"))
    return ranked_df.select(
        (F.col("position") + 1).alias("place"), f"entry.{item_col}", f"entry.{size_col}"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark pushes the row number limit below the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key, using partial aggregation."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")
