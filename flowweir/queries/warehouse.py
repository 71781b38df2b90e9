"""Queries that write to the data lake and warehouse and return the stored data."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.operators.cleaning import conform_to_schema
from flowweir.operators.quality import VALIDATED_COLUMNS
from flowweir.plans import baseline, corrections, loading
from flowweir.plans.incremental import DailyWarehouse
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import make_temp_table_name
from flowweir.schema import (
    STORED_FIELDS,
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
    TABLE_FEATURES,
    WAREHOUSE_FLOWS,
)
from flowweir.sources.lake import overwrite_folder, overwrite_lake, read_parquet_folder
from flowweir.sources.storage import new_temp_path
from flowweir.sources.tables import read_flows, read_table
from flowweir.sources.warehouse import replace_table, create_temp_namespace

_STORED = f"{', '.join(STORED_FIELDS)}, attack_cat, label"


def attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse summary of flow count, mean duration and bytes per split, attack category and label."""
    namespace = create_temp_namespace(spark)
    loading.reload_flows(
        loading.publishable_flows(read_flows(spark, data_dir)), f"{namespace}.flows"
    )
    return loading.rebuild_summary(
        spark, f"{namespace}.flows", f"{namespace}.attack_summary"
    ).select(*SUMMARY_COLUMNS)


ATTACK_SUMMARY_SQL = f"SELECT {sql.SUMMARY} FROM {sql.PUBLISHABLE_FLOWS} GROUP BY ALL"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records to unpartitioned Parquet and read them back."""
    return overwrite_folder(
        read_flows(spark, data_dir), new_temp_path(spark, "records")
    )


PARQUET_SINK_SQL = "SELECT * FROM flow_records"


def partitioned_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test flows to Parquet, partitioned by split and traffic volume, and read them back."""
    return loading.archive_records(
        read_flows(spark, data_dir), new_temp_path(spark, "lake")
    )


PARTITIONED_PARQUET_SINK_SQL = f"""
SELECT *, {sql.TRAFFIC_VOLUME} AS traffic_volume FROM {sql.FLOWS} WHERE dataset_split IN ('train', 'test')
"""


def partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived flow's ID with the split and traffic volume read from its partition path."""
    lake_path = new_temp_path(spark, "lake")
    loading.archive_records(read_flows(spark, data_dir), lake_path)
    return read_parquet_folder(spark, lake_path, WAREHOUSE_FLOWS).select(
        "flow_id", "dataset_split", "traffic_volume"
    )


PARTITION_SCAN_SQL = f"SELECT flow_id, dataset_split, traffic_volume FROM ({PARTITIONED_PARQUET_SINK_SQL})"


def warehouse_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all records to the warehouse schema, dropping extra columns and adding missing ones as null."""
    return conform_to_schema(read_flows(spark, data_dir), WAREHOUSE_FLOWS)


WAREHOUSE_CONFORM_SQL = f"""
SELECT NULL::BIGINT AS id, flow_id, dataset_split, NULL::VARCHAR AS traffic_volume, {_STORED},
    NULL::TIMESTAMP AS loaded_at
FROM flow_records
"""


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flow table and read its train split with a partition-pruned SQL query."""
    flow_table = make_temp_table_name(spark, "flows")
    loading.reload_flows(
        loading.publishable_flows(read_flows(spark, data_dir)), flow_table
    )
    statement = "SELECT * EXCEPT (id, loaded_at) FROM IDENTIFIER(:flow_table) WHERE dataset_split = 'train'"
    return spark.sql(statement, args={"flow_table": flow_table})


WAREHOUSE_SCAN_SQL = f"""
SELECT flow_id, {sql.TRAFFIC_VOLUME} AS traffic_volume, {_STORED}, dataset_split
FROM {sql.PUBLISHABLE_FLOWS}
WHERE dataset_split = 'train'
"""


def load_flow_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed flow table after a full reload from the data lake."""
    lake_path = new_temp_path(spark, "lake")
    flow_table = make_temp_table_name(spark, "flows")
    loading.archive_records(read_flows(spark, data_dir), lake_path)
    loading.load_flow_table(spark, lake_path, flow_table)
    return (
        spark.table(flow_table)
        .select(*WAREHOUSE_FLOWS.names)
        .drop("flow_id", "loaded_at")
    )


LOAD_FLOW_WAREHOUSE_SQL = f"SELECT dataset_split, traffic_volume, {_STORED} FROM ({PARTITIONED_PARQUET_SINK_SQL})"


def publish_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features for all records to a directory and overwrite the warehouse feature table from it."""
    feature_path = new_temp_path(spark, "features")
    baseline.build_features_from_records(read_flows(spark, data_dir), feature_path)
    return baseline.publish_features(
        spark, feature_path, make_temp_table_name(spark, "features")
    )


PUBLISH_FEATURE_TABLE_SQL = f"""
SELECT {sql.format_each("if(NOT isnan({0}::DOUBLE), {0}::DOUBLE, 0) AS {0}", TABLE_FEATURES)},
    coalesce(label, 0) AS label, attack_cat
FROM flow_records
"""


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and reconcile expected row and byte counts per partition against the lake and warehouse."""
    lake_path = new_temp_path(spark, "lake")
    flow_table = make_temp_table_name(spark, "flows")
    records = read_flows(spark, data_dir)
    overwrite_lake(loading.publishable_flows(records), lake_path)
    loading.load_flow_table(spark, lake_path, flow_table)
    expected = loading.publishable_flows(records.select("flow_id", *VALIDATED_COLUMNS))
    return loading.reconcile(expected, lake_path, flow_table)


LAKE_RECONCILIATION_SQL = f"""
SELECT dataset_split, {sql.TRAFFIC_VOLUME} AS traffic_volume,
    count(*) AS expected_rows, count(*) AS lake_rows, count(*) AS warehouse_rows,
    sum(sbytes + dbytes)::BIGINT AS expected_bytes, sum(sbytes + dbytes)::BIGINT AS warehouse_bytes, true AS agrees
FROM {sql.PUBLISHABLE_FLOWS}
GROUP BY 1, 2
"""


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flows incrementally and return a snapshot of the attack summary after each daily load."""
    warehouse = DailyWarehouse(spark, create_temp_namespace(spark))
    warehouse.load(read_flows(spark, data_dir))
    return warehouse.table("summary_history").select(
        "load_day",
        *SUMMARY_KEY,
        "flows_added",
        "flow_count",
        "avg_duration",
        "total_bytes",
    )


INCREMENTAL_DAILY_LOAD_SQL = f"""
SELECT load_day, count(*) FILTER ({sql.utc_day("received_at")} = load_day) AS flows_added, {sql.SUMMARY}
FROM (SELECT DISTINCT {sql.utc_day("received_at")} AS load_day FROM flow_records)
JOIN {sql.PUBLISHABLE_FLOWS} ON {sql.utc_day("received_at")} <= load_day
GROUP BY ALL
"""


def merge_label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge analyst label corrections and withdrawals into the flow table and return the result."""
    flow_table = make_temp_table_name(spark, "flows")
    replace_table(read_flows(spark, data_dir).distinct(), flow_table)
    merged = corrections.merge_reviews(
        read_table(spark, data_dir, "label_reviews"), flow_table
    )
    return merged.select(
        "flow_id", "dataset_split", "label", "attack_cat", "review_id", "label_changed"
    )


MERGE_LABEL_REVIEWS_SQL = f"""
SELECT flow_id, dataset_split, if(review_id IS NULL, f.label, r.label) AS label,
    if(review_id IS NULL, f.attack_cat, r.attack_cat) AS attack_cat, review_id,
    review_id IS NOT NULL AND r.label IS DISTINCT FROM f.label AS label_changed
FROM {sql.FLOWS} f LEFT JOIN {sql.LATEST_VALID_REVIEWS} r USING (flow_id)
WHERE withdrawn IS NOT TRUE
"""
