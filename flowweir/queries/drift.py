"""Queries that measure distribution drift between the train and test splits."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.queries import sql_parts as sql
from flowweir.queries.common import read_distinct_flows, read_model_flows
from flowweir.reports import drift
from flowweir.schema import MODEL_FEATURES

_VALUES = f"""(
    UNPIVOT (SELECT dataset_split, label, {sql.utc_day("started_at")} AS flow_day, {sql.finite()} FROM {sql.FLOWS})
    ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE x)"""


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily population stability index (PSI) of each model feature."""
    return drift.daily_feature_drift(
        read_distinct_flows(
            spark, data_dir, "dataset_split", "started_at", *MODEL_FEATURES
        )
    )


DAILY_FEATURE_DRIFT_SQL = f"""
WITH base AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM {_VALUES} WHERE dataset_split = 'train' GROUP BY feature
), edges AS (
    SELECT feature, list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS edges FROM base
), shares AS (
    SELECT feature, if(dataset_split = 'test', flow_day, NULL) AS flow_day, count(*) AS flows,
        [{sql.format_each("greatest(count(*) FILTER (bin = {0}) / count(*), 0.0001)", range(10))}] AS share
    FROM (SELECT *, len([edge FOR edge IN edges IF edge < x]) AS bin FROM {_VALUES} JOIN edges USING (feature))
    WHERE dataset_split = 'train' OR (dataset_split = 'test' AND flow_day IS NOT NULL)
    GROUP BY 1, 2
)
SELECT a.flow_day, feature, a.flows,
    list_sum([(a.share[i] - b.share[i]) * ln(a.share[i] / b.share[i]) FOR i IN range(1, 11)]) AS psi,
    psi > 0.2 AS drifted
FROM shares a JOIN shares b USING (feature)
WHERE a.flow_day IS NOT NULL AND b.flow_day IS NULL
"""


def split_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the splits, per feature and label."""
    return drift.split_ks_distance(read_model_flows(spark, data_dir))


SPLIT_DISTRIBUTION_DISTANCE_SQL = f"""
SELECT feature, label, train_flows::BIGINT AS train_flows, test_flows::BIGINT AS test_flows,
    max(abs(train_below / train_flows - test_below / test_flows)) AS distance
FROM (
    SELECT feature, label,
        sum(if(dataset_split = 'train', 1, 0)) OVER whole AS train_flows,
        sum(if(dataset_split = 'test', 1, 0)) OVER whole AS test_flows,
        sum(if(dataset_split = 'train', 1, 0)) OVER below AS train_below,
        sum(if(dataset_split = 'test', 1, 0)) OVER below AS test_below
    FROM {_VALUES}
    WHERE label IN (0, 1)
    WINDOW whole AS (PARTITION BY feature, label), below AS (PARTITION BY feature, label ORDER BY x))
WHERE train_flows > 0 AND test_flows > 0
GROUP BY 1, 2, 3, 4
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare protocol, service and state frequencies between the splits, flagging new and missing categories."""
    return drift.category_drift(
        read_distinct_flows(spark, data_dir, "dataset_split", *drift.CATEGORY_COLUMNS)
    )


CATEGORY_DRIFT_SQL = f"""
SELECT *, train_flows / nullif(sum(train_flows) OVER (PARTITION BY column_name), 0) AS train_share,
    test_flows / nullif(sum(test_flows) OVER (PARTITION BY column_name), 0) AS test_share,
    CASE WHEN train_flows = 0 THEN 'new' WHEN test_flows = 0 THEN 'gone' ELSE 'both' END AS presence
FROM (
    SELECT column_name, category, count(*) FILTER (dataset_split = 'train') AS train_flows,
        count(*) FILTER (dataset_split = 'test') AS test_flows
    FROM (UNPIVOT {sql.fill_missing(sql.FLOWS)} ON proto, service, state INTO NAME column_name VALUE category)
    WHERE dataset_split IN ('train', 'test')
    GROUP BY 1, 2)
"""
