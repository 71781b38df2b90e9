"""Running totals, ranks and exact percentiles for groups of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned into blocks, so a large
group spreads over many tasks. Each block is scanned independently, starting with one offset row per group
that holds the aggregates of all preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowweir.functions.numeric import zero_if_null
from flowweir.session import shuffle_partitions
from flowweir.sources.storage import checkpoint

BLOCK = "_block"
BLOCK_OFFSET = "_opening"


def assign_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into blocks of roughly equal size, with IDs that follow the sort order in each group.

    The range boundaries are sampled. A plan that reads the blocks twice must checkpoint them first.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        BLOCK, F.spark_partition_id()
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block ID for windowing. Hash partitioning would give some tasks several blocks and others none."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), BLOCK)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group. Ties in ``order_cols`` are broken arbitrarily.

    For each column in ``sums`` this adds ``<name>_before``, the sum over the preceding rows, and
    ``<name>_total``, the sum over the group. For each in ``maxima`` it adds ``<name>_before``, the
    maximum preceding value or null.
    """
    blocks = checkpoint(assign_range_blocks(df, group_cols, order_cols))
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    block_aggs = blocks.groupBy(*group_cols, BLOCK).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )

    group_window = Window.partitionBy(*group_cols).orderBy(BLOCK)
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = block_aggs.select(
        *group_cols,
        BLOCK,
        F.lit(True).alias(BLOCK_OFFSET),
        *(
            func(name).over(preceding_blocks).alias(name)
            for name, func in agg_funcs.items()
        ),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in sums),
    )

    block_window = Window.partitionBy(*group_cols, BLOCK).orderBy(
        F.desc(BLOCK_OFFSET), *order_cols
    )
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = repartition_by_block(
        blocks.unionByName(offsets, allowMissingColumns=True)
    ).select(
        *df.columns,
        BLOCK_OFFSET,
        *(
            zero_if_null(F.sum(name).over(preceding_rows)).alias(f"{name}_before")
            for name in sums
        ),
        *(
            F.max(f"{name}_total").over(preceding_rows).alias(f"{name}_total")
            for name in sums
        ),
        *(F.max(name).over(preceding_rows).alias(f"{name}_before") for name in maxima),
    )
    return totals_df.filter(F.col(BLOCK_OFFSET).isNull()).drop(BLOCK_OFFSET)


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str = "row_id"
) -> DataFrame:
    """Add a global 1-based row number in the given order, regardless of the input partitioning."""
    numbered_df = running_totals(
        df.withColumn("_one", F.lit(1)), [], order_cols, sums=["_one"]
    )
    return numbered_df.select(*df.columns, (F.col("_one_before") + 1).alias(output_col))


def value_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each distinct ``value`` per group with ``occurrences``, ``at_or_below`` and the group ``value_count``."""
    counts = df.groupBy(*group_cols, "value").agg(F.count("*").alias("occurrences"))
    return running_totals(counts, group_cols, ["value"], sums=["occurrences"]).select(
        *counts.columns,
        (F.col("occurrences_before") + F.col("occurrences")).alias("at_or_below"),
        F.col("occurrences_total").alias("value_count"),
    )


def at_percentile(percent: int, column: str = "value") -> Column:
    """Aggregate a ``value_distribution`` to its nearest-rank percentile, at position ``ceil(percent * n / 100)``.

    With ``column="at_or_below"``, return the cumulative count at that value instead.
    """
    meets_percentile = F.col("at_or_below") * 100 >= F.col("value_count") * percent
    return F.min(F.when(meets_percentile, F.col(column)))
