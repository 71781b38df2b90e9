"""Partition rows into narrow value-range buckets with a single shuffle.

In ``ordered``, assigning block IDs takes one shuffle and windowing over them takes another. Here the bucket is looked
up before the shuffle. As with blocks, the boundaries come from a sample, which only affects bucket balance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.session import shuffle_partitions

BUCKET_COL = "_band"
SALT_COL = "_slice"
BOUNDARIES_COL = "_cuts"
BOUNDARIES_BELOW_COL = "_cuts_below"

BOUNDARIES_PER_TASK = 4
MAX_BOUNDARIES = 8_000
SAMPLE_FRACTION = 0.02
BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"


def partition_by_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fixed_boundary: float,
    fan_out: int = 1,
) -> DataFrame:
    """Partition rows by ``BUCKET_COL``, ``SALT_COL`` and ``group_cols``.

    Equal values share a bucket, and no bucket spans ``fixed_boundary``. Buckets are assigned to tasks round-robin.
    Null and each boundary value get their own bucket, and frequent values end up as boundaries. Only those buckets
    are salted, by group and input partition, which spreads hot values across tasks.

    ``df`` is evaluated twice from its last shuffle, so it should be cheap to compute.
    ``fan_out`` is the number of rows in ``df`` per original input row.
    """
    num_partitions = _choose_partition_count(df.sparkSession, fan_out)
    num_boundaries = min(num_partitions * BOUNDARIES_PER_TASK, MAX_BOUNDARIES)
    indexed_df = _with_boundaries_below(
        df.withColumn(
            BOUNDARIES_COL,
            _compute_boundaries(df, value_col, num_boundaries, fixed_boundary),
        ),
        value_col,
        num_boundaries,
    )
    index = F.col(BOUNDARIES_BELOW_COL)
    is_boundary = F.get(BOUNDARIES_COL, index) == F.col(value_col)
    # Shuffle data compresses best when the columns that repeat within a bucket directly follow the value.
    bucketed_df = indexed_df.select(
        value_col,
        *group_cols,
        (index * 2 + is_boundary.cast("int")).alias(BUCKET_COL),
        F.when(~is_boundary, index)
        .otherwise(F.hash(index, F.spark_partition_id(), *group_cols))
        .alias(SALT_COL),
        *df.drop(value_col, *group_cols).columns,
    )
    return bucketed_df.repartitionById(num_partitions, SALT_COL)


def _choose_partition_count(spark: SparkSession, fan_out: int) -> int:
    """Scale the shuffle partition count, which is sized for the input, by ``fan_out`` up to the bypass threshold.

    Up to the bypass merge threshold, Spark streams shuffle output to disk. Above it, each map task sorts all its
    output in memory, so more partitions would only shift the load there. The configured count is never reduced.
    """
    num_partitions = shuffle_partitions(spark)
    bypass_threshold = int(
        spark.sparkContext.getConf().get(BYPASS_MERGE_THRESHOLD_KEY, "200")
    )
    return max(num_partitions, min(num_partitions * fan_out, bypass_threshold))


def _compute_boundaries(
    df: DataFrame, value_col: str, num_boundaries: int, fixed_boundary: float
) -> Column:
    """Return sorted boundaries: evenly spaced quantiles, ``fixed_boundary`` and NaN, which Spark sorts last."""
    probabilities = F.expr(
        f"array({', '.join(f'{i / (num_boundaries - 1)}D' for i in range(1, num_boundaries - 1))})"
    )
    quantiles = F.percentile_approx(
        F.nanvl(value_col, F.lit(math.inf)), probabilities, accuracy=4 * num_boundaries
    )
    boundaries = F.concat(
        F.coalesce(quantiles, F.array()), F.lit([fixed_boundary, math.nan])
    )
    return df.sample(SAMPLE_FRACTION, seed=0).agg(F.sort_array(boundaries)).scalar()


def _with_boundaries_below(
    df: DataFrame, value_col: str, num_boundaries: int
) -> DataFrame:
    """Add the number of boundaries less than each row's value, using binary search."""
    df = df.withColumn(BOUNDARIES_BELOW_COL, F.lit(0))
    index = F.col(BOUNDARIES_BELOW_COL)
    for power in reversed(range(num_boundaries.bit_length())):
        step = 2**power
        is_below_value = F.get(BOUNDARIES_COL, index + (step - 1)) < F.col(value_col)
        df = df.withColumn(
            BOUNDARIES_BELOW_COL, index + F.when(is_below_value, step).otherwise(0)
        )
    return df
