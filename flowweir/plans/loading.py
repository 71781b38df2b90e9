"""Full warehouse loads, summary rebuilds and load reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import LoadMismatchError
from flowweir.functions.flows import total_flow_bytes, in_split
from flowweir.operators.cleaning import fill_missing, with_audit_timestamp, with_row_id
from flowweir.operators.features import derive_features
from flowweir.operators.quality import valid_flows
from flowweir.operators.totals import sum_by_key
from flowweir.operators.unions import union_by_name, union_splits
from flowweir.reports.attacks import attack_summary
from flowweir.schema import LAKE_PARTITIONS, SPLITS, WAREHOUSE_FLOWS, WAREHOUSE_SUMMARY
from flowweir.sources.lake import overwrite_lake, read_parquet_folder
from flowweir.sources.warehouse import create_table, get_load_table_name, reload_table

log = logging.getLogger(__name__)


def read_extracts(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read the train and test extracts from their Parquet folders and union them by column position."""
    return union_splits(
        read_parquet_folder(spark, train_path), read_parquet_folder(spark, test_path)
    )


def archive_records(records: DataFrame, lake_path: str) -> DataFrame:
    """Overwrite the lake with deduplicated, uncleaned train and test records and return the written rows."""
    flows = records.filter(in_split(*SPLITS)).distinct()
    return overwrite_lake(derive_features(flows, "traffic_volume"), lake_path)


def publishable_flows(records: DataFrame) -> DataFrame:
    """Return valid, deduplicated collector flows with missing values filled and ``traffic_volume`` added."""
    return derive_features(
        fill_missing(valid_flows(records).distinct()), "traffic_volume"
    )


def reload_flows(flows: DataFrame, flow_table: str) -> DataFrame:
    """Overwrite the data in the typed flow table, creating it if needed, and return the written rows."""
    target_table = get_load_table_name(flows.sparkSession, flow_table)
    create_table(
        flows.sparkSession,
        target_table,
        WAREHOUSE_FLOWS,
        partition_by=["dataset_split"],
    )
    return reload_table(
        with_audit_timestamp(with_row_id(flows, "id"), "loaded_at"), target_table
    )


def load_flow_table(
    spark: SparkSession,
    lake_path: str,
    flow_table: str,
    expected_rows: int | None = None,
) -> int:
    """Reload the flow table from the lake, without a shuffle, and return the number of rows loaded.

    Raises ``LoadMismatchError`` if ``expected_rows`` is given and does not match the row count.
    """
    row_count = reload_flows(
        read_parquet_folder(spark, lake_path, WAREHOUSE_FLOWS), flow_table
    ).count()
    log.info("loaded %d flows into %s", row_count, flow_table)
    if expected_rows not in (None, row_count):
        raise LoadMismatchError(
            f"{flow_table} holds {row_count} rows in place of {expected_rows}"
        )
    return row_count


def rebuild_summary(
    spark: SparkSession, flow_table: str, summary_table: str
) -> DataFrame:
    """Rebuild the attack summary from the flow table and return the written rows."""
    return store_summary(attack_summary(spark.table(flow_table)), summary_table)


def store_summary(summary_df: DataFrame, summary_table: str) -> DataFrame:
    """Overwrite the summary table, sorted by descending ``flow_count``, and return the written rows."""
    create_table(summary_df.sparkSession, summary_table, WAREHOUSE_SUMMARY)
    summary_df = summary_df.orderBy(F.desc("flow_count"))
    return reload_table(
        with_audit_timestamp(with_row_id(summary_df, "id"), "updated_at"), summary_table
    )


def reconcile(expected_df: DataFrame, lake_path: str, flow_table: str) -> DataFrame:
    """Compare expected totals per lake partition with lake row counts and warehouse row and byte counts.

    Raises ``MissingInputError`` if the lake does not exist.
    """
    spark = expected_df.sparkSession
    flow_bytes = total_flow_bytes()

    def aggregate_by_partition(flows: DataFrame, prefix: str) -> DataFrame:
        return flows.groupBy(*LAKE_PARTITIONS).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum(flow_bytes).alias(f"{prefix}_bytes"),
        )

    totals_df = union_by_name(
        aggregate_by_partition(expected_df, "expected"),
        aggregate_by_partition(
            read_parquet_folder(spark, lake_path, WAREHOUSE_FLOWS), "lake"
        ),
        aggregate_by_partition(spark.table(flow_table), "warehouse"),
    ).select(
        *LAKE_PARTITIONS,
        "expected_rows",
        "lake_rows",
        "warehouse_rows",
        "expected_bytes",
        "warehouse_bytes",
    )
    match_condition = "expected_rows = lake_rows AND lake_rows = warehouse_rows AND expected_bytes = warehouse_bytes"
    return (
        sum_by_key(totals_df, LAKE_PARTITIONS)
        .fillna(0)
        .withColumn("agrees", F.expr(match_condition))
    )
