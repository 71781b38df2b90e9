"""Approximate frequent items and quantiles for a few very large groups, using fixed-size sketches.

Each task builds a sketch of its own partition. With hundreds of thousands of tasks, merging all of a group's
sketches in a single reducer would be the bottleneck, so they are merged in two stages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

PARTIAL_MERGE_BUCKETS = 256
# A KLL sketch of this size has a rank error below 0.08%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 4_000


def _group_by_merge_bucket(df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    return df.groupBy(*group_cols, F.spark_partition_id() % PARTIAL_MERGE_BUCKETS)


def frequent_items(
    df: DataFrame, group_cols: Sequence[str], item_col: str, count: int, tracked: int
) -> DataFrame:
    """Return each group's exact ``row_count`` and up to ``count`` (item, count) pairs in ``frequent``.

    Item counts are never underestimated, and are overestimated by at most ``3 / tracked`` of the group's rows.
    """
    sketch = F.call_function("approx_top_k_accumulate", F.col(item_col), F.lit(tracked))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(tracked)
    )
    return (
        _group_by_merge_bucket(df, group_cols)
        .agg(sketch.alias("sketch"), F.count("*").alias("row_count"))
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(count)).alias(
                "frequent"
            ),
        )
    )


def quantile_estimates(
    df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's exact ``value_count`` and quantile ``estimates`` for the finite numbers in ``value``."""
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    return (
        _group_by_merge_bucket(df, group_cols)
        .agg(F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*group_cols)
        .agg(
            F.kll_sketch_get_n_double(merged_sketch).alias("value_count"),
            F.kll_sketch_get_quantile_double(
                merged_sketch, F.lit(list(probabilities))
            ).alias("estimates"),
        )
    )
