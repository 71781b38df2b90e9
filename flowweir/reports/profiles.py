"""Flow data profiling: missing values, distributions, correlations, label conflicts and late arrivals."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.functions import clock, traffic
from flowweir.functions.flows import is_attack
from flowweir.functions.numeric import finite_or_null, is_finite
from flowweir.ml.samples import Scaling, compute_second_moments
from flowweir.operators.features import derive_features
from flowweir.operators.ordered import at_percentile, value_distribution
from flowweir.operators.totals import unpivot_features
from flowweir.schema import (
    ATTACK,
    BIGINT,
    DOUBLE,
    NORMAL,
    NUMERIC_FIELDS,
    STRING,
    columns,
)
from flowweir.sources.storage import cached
from flowweir.sources.tables import create_small_dataframe

PROFILED_COLUMNS = tuple(name for name in NUMERIC_FIELDS if name != "label")
PROFILED_FEATURES = ("dur", "sbytes", "dbytes", "spkts", "dpkts")

CORRELATIONS = columns(
    column_a=STRING, column_b=STRING, flows=BIGINT, correlation=DOUBLE
)


def column_profile(df: DataFrame, cols: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Return one row per numeric column with counts of values to impute and statistics of the finite values."""
    value = F.col("value")
    finite_value = finite_or_null(value)
    count_conditions = {
        "null_count": value.isNull(),
        "nan_count": F.isnan(value),
        "infinite_count": F.abs(value) == math.inf,
        "finite_count": is_finite(value),
        "zero_count": value == 0,
        "negative_count": finite_value < 0,
    }
    profiles = (
        unpivot_features(df, [], cols)
        .groupBy(F.col("feature").alias("column_name"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean"),
            F.stddev_pop(finite_value).alias("deviation"),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession,
        ({"column_name": name} for name in cols),
        columns(column_name=STRING),
    )
    return names_df.join(profiles, "column_name", "left").fillna(
        0, list(count_conditions)
    )


def attack_feature_profile(
    flows: DataFrame, features: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Compute the mean and exact p50, p95 and p99 of each feature's finite values per attack type."""
    attacks = derive_features(flows.filter(is_attack()), "attack_type")
    values = unpivot_features(attacks, ["attack_type"], features).filter(
        is_finite(F.col("value"))
    )
    group_cols = ["attack_type", "feature"]
    return (
        value_distribution(values, group_cols)
        .groupBy(*group_cols, "value_count")
        .agg(
            (F.sum(F.col("value") * F.col("occurrences")) / F.col("value_count")).alias(
                "mean"
            ),
            *(
                at_percentile(percentile).alias(f"p{percentile}")
                for percentile in (50, 95, 99)
            ),
        )
    )


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of finite-valued columns; null if either is constant.

    Uses two passes (means, then products), which is several times faster than a ``corr`` aggregate per pair.
    """
    with cached(
        df.select(*(F.col(name).cast("double") for name in cols))
    ) as numeric_df:
        flow_count = numeric_df.count()
        matrix = np.zeros((len(cols), len(cols)))
        if flow_count:
            matrix = compute_second_moments(
                Scaling.fit(numeric_df, cols).apply(numeric_df), cols
            )
    has_variance = np.diag(matrix) > 0
    records = (
        {
            "column_a": cols[i],
            "column_b": cols[j],
            "flows": flow_count,
            "correlation": (
                np.clip(matrix[i, j], -1, 1)
                if has_variance[i] and has_variance[j]
                else None
            ),
        }
        for i, j in itertools.combinations(range(len(cols)), 2)
    )
    return create_small_dataframe(df.sparkSession, records, CORRELATIONS)


def label_category_conflicts(flows: DataFrame) -> DataFrame:
    """Count flows whose label and category conflict, with an example flow ID per conflict type and category."""
    category = traffic.normalize_category(F.col("attack_cat"))
    label = F.col("label")
    conflict = (
        F.when((label == NORMAL) & ~category.isin("", "normal"), "normal_with_category")
        .when((label == ATTACK) & (category == "normal"), "attack_called_normal")
        .when((label == ATTACK) & (category == ""), "attack_without_category")
    )
    return (
        flows.filter(conflict.isNotNull())
        .groupBy(conflict.alias("conflict"), category.alias("category"))
        .agg(F.count("*").alias("flows"), F.min("flow_id").alias("first_flow_id"))
    )


def late_arrivals(flows: DataFrame) -> DataFrame:
    """Summarize the delay between flow start and arrival at the collector for each day."""
    delay = F.col("delay")
    delays = flows.filter(F.col("started_at").isNotNull()).select(
        clock.utc_date("started_at").alias("flow_day"),
        clock.utc_date("received_at").alias("received_day"),
        clock.seconds_between("started_at", "received_at").alias("delay"),
    )
    return delays.groupBy("flow_day").agg(
        F.count("*").alias("flows"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay.between(0, 5 * clock.MINUTE)).alias("within_5m"),
        F.count_if((delay > 5 * clock.MINUTE) & (delay <= clock.HOUR)).alias(
            "within_1h"
        ),
        F.count_if((delay > clock.HOUR) & (delay <= clock.DAY)).alias("within_1d"),
        F.count_if(delay > clock.DAY).alias("later"),
        F.count_if(F.col("received_day") > F.col("flow_day")).alias("missed_daily_run"),
        F.max(delay).alias("max_delay"),
    )
