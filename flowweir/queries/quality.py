"""Data quality queries over the collector's flow records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.functions.flows import in_split
from flowweir.operators import quality
from flowweir.operators.cleaning import count_row_occurrences
from flowweir.plans import gate
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import read_distinct_flows, make_temp_table_name
from flowweir.reports import deliveries, profiles
from flowweir.sources.storage import new_temp_path
from flowweir.sources.tables import read_flows

_RULES = {
    "null_label": "label IS NULL",
    "invalid_label": "label <> 0 AND label <> 1",
    "negative_duration": "dur < 0",
    "negative_bytes": "least(sbytes, dbytes) < 0",
    "invalid_split": "coalesce(dataset_split, '') NOT IN ('train', 'test')",
}
_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) FILTER ({condition}) AS violations, count(*) AS flows_checked
    FROM {sql.FLOWS}"""
    for name, condition in _RULES.items()
)


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and report violations per rule and whether the batch was published."""
    return gate.publish_if_valid(
        read_flows(spark, data_dir), new_temp_path(spark, "published")
    )


QUALITY_GATE_REPORT_SQL = f"""
SELECT rule_name, violations, violations = 0 AS passed, flows_checked,
    (count(*) FILTER (violations = 0) OVER ())::INT AS rules_passed, max(violations) OVER () = 0 AS published
FROM ({_VIOLATIONS})
"""


def quarantine_bad_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid flows and return the quarantined flows with their rejection reasons."""
    quarantined_df = gate.publish_with_quarantine(
        read_flows(spark, data_dir),
        new_temp_path(spark, "published"),
        make_temp_table_name(spark, "quarantine"),
    )
    return quarantined_df.select("flow_id", "reasons", *quality.VALIDATED_COLUMNS)


QUARANTINE_BAD_FLOWS_SQL = f"""
SELECT flow_id,
    concat_ws(',', {", ".join(f"if({condition}, '{name}', NULL)" for name, condition in _RULES.items())}) AS reasons,
    dataset_split, label, dur, sbytes, dbytes
FROM {sql.FLOWS}
WHERE reasons <> ''
"""


def _count_rule_violations(
    spark: SparkSession, data_dir: str, rule: str, *judged: str
) -> DataFrame:
    return quality.count_violations(
        read_distinct_flows(spark, data_dir, *judged),
        {"violations": quality.FLOW_RULES[rule]},
    )


def _rule_violations_sql(rule: str) -> str:
    return f"SELECT count(*) AS flows_checked, count(*) FILTER ({_RULES[rule]}) AS violations FROM {sql.FLOWS}"


def dq_null_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows with a null label."""
    return _count_rule_violations(spark, data_dir, "null_label", "label")


DQ_NULL_LABELS_SQL = _rule_violations_sql("null_label")


def dq_invalid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows with a label other than 0 or 1."""
    return _count_rule_violations(spark, data_dir, "invalid_label", "label")


DQ_INVALID_LABELS_SQL = _rule_violations_sql("invalid_label")


def dq_negative_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows with a negative duration."""
    return _count_rule_violations(spark, data_dir, "negative_duration", "dur")


DQ_NEGATIVE_DURATION_SQL = _rule_violations_sql("negative_duration")


def dq_negative_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows with a negative byte count in either direction."""
    return _count_rule_violations(spark, data_dir, "negative_bytes", "sbytes", "dbytes")


DQ_NEGATIVE_BYTES_SQL = _rule_violations_sql("negative_bytes")


def dq_invalid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows that belong to neither the train nor the test split."""
    return _count_rule_violations(spark, data_dir, "invalid_split", "dataset_split")


DQ_INVALID_SPLIT_SQL = _rule_violations_sql("invalid_split")


def dq_training_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows in the train split and mark it ready for training if it is non-empty."""
    train_count = F.count_if(in_split("train"))
    flows_df = read_distinct_flows(spark, data_dir, "dataset_split")
    return flows_df.agg(
        train_count.alias("train_flows"), (train_count > 0).alias("ready")
    )


DQ_TRAINING_READY_SQL = f"""
SELECT count(*) AS train_flows, count(*) > 0 AS ready FROM {sql.FLOWS} WHERE dataset_split = 'train'
"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, removed and kept during deduplication."""
    return deliveries.duplicate_counts(
        count_row_occurrences(read_flows(spark, data_dir).select("flow_id"))
    )


DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows_read, count(*) - count(DISTINCT f) AS rows_removed, count(DISTINCT f) AS rows_kept
FROM flow_records f
"""


def flow_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns, duplicates included, to show what null filling and sanitising will change."""
    return profiles.column_profile(read_flows(spark, data_dir))


FLOW_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(x) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
        count(*) FILTER (isinf(x)) AS infinite_count, count(v) AS finite_count,
        count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count,
        min(v) AS min_value, max(v) AS max_value, avg(v) AS mean, stddev_pop(v) AS deviation
    FROM (SELECT {name}::DOUBLE AS x, if(isfinite(x), x, NULL) AS v FROM flow_records)
    """ for name in profiles.PROFILED_COLUMNS)


def warehouse_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed the warehouse column length limits. Only the violations are shuffled."""
    return quality.overlong_values(read_flows(spark, data_dir)).distinct()


WAREHOUSE_LENGTH_CHECK_SQL = f"""
SELECT flow_id, column_name, max_length, length(content)::INT AS value_length
FROM (UNPIVOT {sql.FLOWS} ON dataset_split, srcip, dstip, proto, state, service, attack_cat
    INTO NAME column_name VALUE content)
JOIN (VALUES ('dataset_split', 20), ('srcip', 45), ('dstip', 45), ('proto', 20), ('state', 50), ('service', 50),
    ('attack_cat', 100)) limits (column_name, max_length) USING (column_name)
WHERE length(content) > max_length
"""


def label_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows whose label conflicts with their attack category."""
    return profiles.label_category_conflicts(
        read_distinct_flows(spark, data_dir, "label", "attack_cat")
    )


LABEL_CATEGORY_CONFLICTS_SQL = f"""
SELECT CASE WHEN label = 0 THEN 'normal_with_category' WHEN category = 'normal' THEN 'attack_called_normal'
    ELSE 'attack_without_category' END AS conflict, category, count(*) AS flows, min(flow_id) AS first_flow_id
FROM (SELECT *, {sql.CATEGORY} AS category FROM {sql.FLOWS})
WHERE label = if(category IN ('', 'normal'), 1, 0)
GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per day to show when daily metrics can be considered complete."""
    return profiles.late_arrivals(
        read_distinct_flows(spark, data_dir, "started_at", "received_at")
    )


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT flow_day, count(*) AS flows, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 300) AS within_5m,
    count(*) FILTER (delay > 300 AND delay <= 3600) AS within_1h,
    count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_1d, count(*) FILTER (delay > 86400) AS later,
    count(*) FILTER ({sql.utc_day("received_at")} > flow_day) AS missed_daily_run, max(delay) AS max_delay
FROM (SELECT *, {sql.utc_day("started_at")} AS flow_day, (epoch_us(received_at) - epoch_us(started_at)) / 1e6 AS delay
    FROM {sql.FLOWS} WHERE started_at IS NOT NULL)
GROUP BY flow_day
"""
