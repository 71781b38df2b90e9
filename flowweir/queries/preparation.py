"""Queries that apply a single cleaning step or feature transformation to every record."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.operators import cleaning
from flowweir.operators.features import feature
from flowweir.operators.ordered import with_row_number
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import read_distinct_flows
from flowweir.schema import CURATED_LAKE, MODEL_FEATURES, NUMERIC_FIELDS, STORED_FIELDS
from flowweir.sources.tables import read_flows

TEXT_FIELDS = (
    "dataset_split",
    "srcip",
    "dstip",
    "proto",
    "state",
    "service",
    "attack_cat",
)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flow records."""
    return cleaning.drop_duplicates(read_flows(spark, data_dir))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM flow_records"


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and NaN values in numeric columns with 0."""
    return cleaning.fill_missing_numbers(
        read_flows(spark, data_dir).select("flow_id", *NUMERIC_FIELDS)
    )


FILL_NUMERIC_SQL = f"SELECT flow_id, {', '.join(NUMERIC_FIELDS)} FROM {sql.fill_missing('flow_records')}"


def fill_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in string columns with 'unknown'."""
    return cleaning.fill_missing_text(
        read_flows(spark, data_dir).select("flow_id", *TEXT_FIELDS)
    )


FILL_STRING_SQL = f"""
SELECT flow_id, {sql.format_each("coalesce({0}, 'unknown') AS {0}", TEXT_FIELDS)} FROM flow_records
"""


def sanitize_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null, NaN and infinite model feature values with 0."""
    return cleaning.sanitize_features(
        read_flows(spark, data_dir).select("flow_id", *MODEL_FEATURES)
    )


SANITIZE_NONFINITE_SQL = f"SELECT flow_id, {sql.finite()} FROM flow_records"


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the curated lake columns that exist in the raw records."""
    return cleaning.select_existing_columns(
        read_flows(spark, data_dir), CURATED_LAKE.names
    )


SELECT_EXISTING_SQL = f"SELECT dataset_split, {', '.join(STORED_FIELDS)}, label, attack_cat FROM flow_records"


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's arrival time with a ``load_timestamp`` shared by the whole load."""
    return cleaning.with_audit_timestamp(
        read_flows(spark, data_dir).select("flow_id", "received_at"), "load_timestamp"
    )


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive row IDs to flows in arrival order, starting at 1."""
    return with_row_number(
        read_distinct_flows(spark, data_dir, "received_at"), ["received_at", "flow_id"]
    ).drop("received_at")


ROW_ID_SQL = f"SELECT flow_id, row_number() OVER (ORDER BY received_at, flow_id) AS row_id FROM {sql.FLOWS}"


def _select_derived_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return read_flows(spark, data_dir).select("flow_id", *map(feature, names))


_DERIVED = f"(SELECT flow_id, {sql.DERIVED_FEATURES} FROM flow_records)"


def duration_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each record by duration."""
    return _select_derived_features(spark, data_dir, "duration_category")


DURATION_CATEGORY_SQL = f"SELECT flow_id, duration_category FROM {_DERIVED}"


def total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the source and destination bytes of each record."""
    return _select_derived_features(spark, data_dir, "total_bytes")


TOTAL_BYTES_SQL = f"SELECT flow_id, total_bytes FROM {_DERIVED}"


def byte_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's ratio of bytes sent to bytes received."""
    return _select_derived_features(spark, data_dir, "byte_ratio")


BYTE_RATIO_SQL = f"SELECT flow_id, byte_ratio FROM {_DERIVED}"


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform each record's byte counts and duration with ``ln(1 + x)``."""
    return _select_derived_features(
        spark, data_dir, "log_sbytes", "log_dbytes", "log_dur"
    )


LOG_FEATURES_SQL = f"SELECT flow_id, log_sbytes, log_dbytes, log_dur FROM {_DERIVED}"


def protocol_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TCP and UDP indicator columns for each record."""
    return _select_derived_features(spark, data_dir, "is_tcp", "is_udp")


PROTOCOL_FLAGS_SQL = f"SELECT flow_id, is_tcp, is_udp FROM {_DERIVED}"


def established_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose connection was established."""
    return _select_derived_features(spark, data_dir, "is_established")


ESTABLISHED_FLAG_SQL = f"SELECT flow_id, is_established FROM {_DERIVED}"


def attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each record's attack category for reporting."""
    return _select_derived_features(spark, data_dir, "attack_type")


ATTACK_TYPE_SQL = f"SELECT flow_id, attack_type FROM {_DERIVED}"


def attack_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records labelled as attacks."""
    return _select_derived_features(spark, data_dir, "is_attack")


ATTACK_FLAG_SQL = f"SELECT flow_id, is_attack FROM {_DERIVED}"


def traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each record by traffic volume."""
    return _select_derived_features(spark, data_dir, "traffic_volume")


TRAFFIC_VOLUME_SQL = f"SELECT flow_id, traffic_volume FROM {_DERIVED}"
