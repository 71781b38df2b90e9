"""Approximate reports built on sketches, whose size per group is bounded regardless of the number of flows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowweir.functions.clock import utc_date
from flowweir.functions.flows import is_attack, is_labelled
from flowweir.functions.numeric import is_finite
from flowweir.operators.features import feature
from flowweir.operators.sketches import frequent_items, quantile_estimates
from flowweir.operators.totals import unpivot_features
from flowweir.schema import MODEL_FEATURES

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILES = (1, 25, 50, 75, 95, 99)
HEAVY_HITTER_MIN_SHARE = 0.005
ADDRESS_SIDES = {"source": "srcip", "destination": "dstip"}


def _hll_sketch(*cols: str) -> Column:
    """Build a HyperLogLog sketch. Hashing first supports multiple columns and avoids skipping empty strings."""
    return F.hll_sketch_agg(F.xxhash64(*cols), HLL_PRECISION)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union forces a register-based estimate, independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def distinct_hosts(flows: DataFrame) -> DataFrame:
    """Estimate distinct attackers, victims and their pairs per day and attack type. Duplicate rows have no effect."""
    attacks = flows.filter(is_attack()).dropna(subset=["srcip", "dstip", "started_at"])
    return attacks.groupBy(
        utc_date("started_at").alias("flow_day"), feature("attack_type")
    ).agg(
        _estimate_cardinality(_hll_sketch("srcip")).alias("attackers"),
        _estimate_cardinality(_hll_sketch("dstip")).alias("victims"),
        _estimate_cardinality(_hll_sketch("srcip", "dstip")).alias("pairs"),
    )


def daily_attacker_sketches(flows: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of attacker IPs per ``flow_day``, each at most a few kilobytes."""
    attacks = flows.filter(is_attack()).dropna(subset=["srcip", "started_at"])
    return attacks.groupBy(utc_date("started_at").alias("flow_day")).agg(
        _hll_sketch("srcip").alias("sketch")
    )


def rolling_attackers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct attackers. Accepts multiple sketches per day."""
    daily_sketches = sketches.groupBy("flow_day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    date_window = Window.orderBy(F.unix_date("flow_day"))
    merged_sketch = F.hll_union_agg("sketch")
    return daily_sketches.select(
        "flow_day",
        _estimate_cardinality(F.col("sketch")).alias("attackers_1d"),
        _estimate_cardinality(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("attackers_7d"),
        _estimate_cardinality(merged_sketch.over(date_window)).alias(
            "attackers_to_date"
        ),
    )


def feature_quantiles(
    flows: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each feature's finite values, separately for normal and attack flows."""
    values = unpivot_features(flows.filter(is_labelled()), ["label"], features)
    probabilities = [percent / 100 for percent in percentiles]
    estimates = quantile_estimates(
        values.filter(is_finite(F.col("value"))), ["label", "feature"], probabilities
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    exploded = estimates.select("*", by_percentile.alias("percentile", "estimate"))
    return exploded.select("label", "feature", "percentile", "value_count", "estimate")


def heavy_hitter_hosts(
    flows: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find IPs that are the source, or the destination, of at least ``min_share`` of the rows.

    All heavy hitters are found in one pass, and shuffle size is independent of IP cardinality. Counts are
    overestimated by at most 6% of that share, and are exact while the sketch has capacity for every IP.
    """
    addresses = flows.select(
        *(F.col(column).alias(side) for side, column in ADDRESS_SIDES.items())
    )
    hosts = addresses.unpivot([], list(ADDRESS_SIDES), "side", "host").dropna()
    estimates = frequent_items(
        hosts,
        ["side"],
        "host",
        count=math.ceil(2 / min_share),
        tracked=math.ceil(50 / min_share),
    )
    exploded = estimates.select(
        "side",
        F.inline("frequent").alias("host", "estimated_rows"),
        F.col("row_count").alias("side_rows"),
    )
    return exploded.filter(F.col("estimated_rows") / F.col("side_rows") >= min_share)
