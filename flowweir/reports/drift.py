"""Data drift reports comparing recent traffic with the training data."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowweir.functions.clock import utc_date
from flowweir.functions.flows import in_split, is_labelled
from flowweir.operators.cleaning import fill_missing_text, sanitize_features
from flowweir.operators.ordered import at_percentile, running_totals, value_distribution
from flowweir.operators.totals import unpivot_features
from flowweir.schema import BIGINT, DOUBLE, MODEL_FEATURES, SPLITS, STRING, columns
from flowweir.sources.storage import checkpoint

DECILES = range(10, 100, 10)
MIN_BIN_SHARE = 0.0001
PSI_DRIFT_THRESHOLD = 0.2
CATEGORY_COLUMNS = ("proto", "service", "state")

DECILE_PROFILE = columns(
    feature=STRING,
    edges=ArrayType(DOUBLE),
    base_shares=ArrayType(DOUBLE),
    base_flows=BIGINT,
)


def decile_profile(
    flows: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's exact decile ``edges``, bin proportions (``base_shares``) and count (``base_flows``).

    Duplicate edges produce an empty bin, which contributes nothing to the population stability index.
    """
    distribution = value_distribution(
        unpivot_features(sanitize_features(flows, features), [], features), ["feature"]
    )
    cumulative_counts = [at_percentile(percent, "at_or_below") for percent in DECILES]
    return distribution.groupBy("feature").agg(
        F.array(*map(at_percentile, DECILES)).alias("edges"),
        _bin_shares(cumulative_counts, F.max("value_count")).alias("base_shares"),
        F.max("value_count").alias("base_flows"),
    )


def _bin_shares(cumulative_counts: Sequence[Column], total: Column) -> Column:
    bounds = [F.lit(0), *cumulative_counts, total]
    return F.array(
        *(
            F.greatest((high - low) / total, F.lit(MIN_BIN_SHARE))
            for low, high in zip(bounds, bounds[1:])
        )
    )


def compare_with_profile(
    flows: DataFrame,
    profile: DataFrame,
    group_cols: Sequence[str] = (),
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Measure drift per group and feature against a baseline ``decile_profile``.

    ``psi`` is the population stability index, and ``gap`` is the maximum absolute CDF difference at the bin edges.
    """
    # Safe to broadcast: the profile has one row per feature.
    broadcast_profile = F.broadcast(profile)
    cumulative_counts = [
        F.count_if(F.col("value") <= F.col("edges")[index])
        for index in range(len(DECILES))
    ]
    observed = (
        unpivot_features(sanitize_features(flows, features), group_cols, features)
        .join(broadcast_profile, "feature")
        .groupBy(*group_cols, "feature")
        .agg(
            F.count("*").alias("flows"),
            _bin_shares(cumulative_counts, F.count("*")).alias("shares"),
        )
    )
    psi_terms = F.zip_with(
        "shares",
        "base_shares",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    cdf_diffs = accumulate(
        F.col("shares")[index] - F.col("base_shares")[index]
        for index in range(len(DECILES))
    )
    max_cdf_diff = F.greatest(*map(F.abs, cdf_diffs))
    return observed.join(broadcast_profile, "feature").select(
        *group_cols,
        "feature",
        "flows",
        psi.alias("psi"),
        (psi > PSI_DRIFT_THRESHOLD).alias("drifted"),
        max_cdf_diff.alias("gap"),
    )


def daily_feature_drift(flows: DataFrame) -> DataFrame:
    """Measure per-feature drift of each day's test flows against the train split."""
    test_flows = flows.filter(in_split("test") & F.col("started_at").isNotNull())
    profile = checkpoint(decile_profile(flows.filter(in_split("train"))))
    return compare_with_profile(
        test_flows.withColumn("flow_day", utc_date("started_at")), profile, ["flow_day"]
    ).drop("gap")


def _flows_per_split() -> list[Column]:
    return [F.count_if(in_split(split)).alias(f"{split}_flows") for split in SPLITS]


def split_ks_distance(
    flows: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between train and test flows, per feature and label."""
    labelled = flows.filter(in_split(*SPLITS) & is_labelled())
    group_cols = ["feature", "label"]
    counts = (
        unpivot_features(
            sanitize_features(labelled, features), ["dataset_split", "label"], features
        )
        .groupBy(*group_cols, "value")
        .agg(*_flows_per_split())
    )
    count_cols = ["train_flows", "test_flows"]
    train_cdf, test_cdf = (
        F.try_divide(F.col(f"{name}_before") + F.col(name), f"{name}_total")
        for name in count_cols
    )
    return (
        running_totals(counts, group_cols, ["value"], sums=count_cols)
        .groupBy(
            *group_cols, *(F.col(f"{name}_total").alias(name) for name in count_cols)
        )
        .agg(F.max(F.abs(train_cdf - test_cdf)).alias("distance"))
        .filter(F.col("distance").isNotNull())
    )


def category_drift(
    flows: DataFrame, category_cols: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute each category's share of the train and test splits and mark it as ``new``, ``gone`` or ``both``."""
    counts = (
        fill_missing_text(flows.filter(in_split(*SPLITS)), list(category_cols))
        .unpivot("dataset_split", list(category_cols), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(*_flows_per_split())
    )
    # Safe to broadcast: there is one row per compared column.
    split_sizes = counts.groupBy("column_name").agg(
        *(F.sum(f"{split}_flows").alias(f"{split}_size") for split in SPLITS)
    )
    presence = (
        F.when(F.col("train_flows") == 0, "new")
        .when(F.col("test_flows") == 0, "gone")
        .otherwise("both")
    )
    return counts.join(F.broadcast(split_sizes), "column_name").select(
        *counts.columns,
        *(
            F.try_divide(f"{split}_flows", f"{split}_size").alias(f"{split}_share")
            for split in SPLITS
        ),
        presence.alias("presence"),
    )
