"""Queries over the landed CSV delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flowweir.operators import cleaning
from flowweir.plans import baseline, curation
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import empty_if_rejected, make_temp_table_name
from flowweir.reports import deliveries
from flowweir.schema import (
    BASELINE_FEATURES,
    CURATED_LAKE,
    FLOW_FIELDS,
    STRING,
    SUMMARY_COLUMNS,
    TABLE_FEATURES,
    WAREHOUSE_SUMMARY,
    columns,
    types_of,
)
from flowweir.sources.delivery import read_landed_delivery
from flowweir.sources.storage import new_temp_path
from flowweir.sources.warehouse import create_temp_namespace

CURATED_FLOWS = columns(
    **types_of(
        CURATED_LAKE, *(name for name in CURATED_LAKE.names if name != "load_timestamp")
    )
)

_PARSED = f"""(
    SELECT dataset_split,
        {", ".join(sql.csv_field(name, data_type.simpleString()) for name, data_type in FLOW_FIELDS.items())},
        list_sort([[names[i], fields[i]] FOR i IN generate_series(1, len(names))
            IF fields[i] IS NOT NULL AND names[i] NOT IN {tuple(FLOW_FIELDS)}]) AS other_fields
    FROM {sql.CSV_LINES})"""
_MEASURES = ", ".join(
    sql.csv_field(name, "double") for name in (*TABLE_FEATURES, "label")
)
_ACCEPTED = sql.fill_missing(
    f"(SELECT DISTINCT * FROM {_PARSED} QUALIFY bool_and({sql.IS_VALID}) OVER ())"
)


@empty_if_rejected(CURATED_FLOWS)
def curate_flow_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake of cleaned, validated flows with traffic features. Returns no rows if the quality gate fails."""
    return curation.curate_delivery(
        read_landed_delivery(spark, data_dir), new_temp_path(spark, "lake")
    ).lake


CURATE_FLOW_LAKE_SQL = f"""
SELECT {", ".join(CURATED_FLOWS.names)} FROM (SELECT *, {sql.DERIVED_FEATURES} FROM {_ACCEPTED})
"""


@empty_if_rejected(columns(**types_of(WAREHOUSE_SUMMARY, *SUMMARY_COLUMNS)))
def daily_curation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily lake and warehouse load and return the attack summary, or no rows if the input is rejected."""
    namespace = create_temp_namespace(spark)
    return curation.run_daily_curation(
        read_landed_delivery(spark, data_dir),
        new_temp_path(spark, "lake"),
        f"{namespace}.flows",
        f"{namespace}.attack_summary",
        replace(curation.DAILY_RETRY, delay=0),
    )


DAILY_CURATION_RUN_SQL = f"SELECT {sql.SUMMARY} FROM {_ACCEPTED} GROUP BY ALL"


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature table, with one row per CSV line."""
    return baseline.build_features(
        read_landed_delivery(spark, data_dir), new_temp_path(spark, "features")
    )


BUILD_FEATURE_TABLE_SQL = f"""
SELECT {sql.format_each("if(NOT isnan({0}), {0}, 0) AS {0}", TABLE_FEATURES)},
    coalesce(TRY_CAST(trunc(label) AS INT), 0) AS label, attack_cat
FROM (SELECT {_MEASURES}, {sql.csv_field("attack_cat")} FROM {sql.CSV_LINES})
"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read, duplicates removed and rows kept, per split and overall."""
    return deliveries.duplicate_report(
        cleaning.count_row_occurrences(read_landed_delivery(spark, data_dir).flows())
    )


DUPLICATE_REPORT_SQL = f"""
SELECT dataset_split, count(*) AS rows_read, count(*) - count(DISTINCT p) AS rows_removed,
    count(DISTINCT p) AS rows_kept
FROM {_PARSED} p
GROUP BY ROLLUP (dataset_split)
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its lines and flag schema mismatches between files."""
    return deliveries.infer_column_types(read_landed_delivery(spark, data_dir))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH header AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS column_name FROM {sql.CSV_HEADERS}
), cell AS (
    SELECT file_id, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS field FROM {sql.CSV_LINES}
), inferred AS (
    SELECT file_id, header.ordinal, column_name,
        CASE count(field) WHEN 0 THEN 'string'
            WHEN count({sql.parse_as("field", "int")}) THEN 'int'
            WHEN count({sql.parse_as("field", "bigint")}) THEN 'bigint'
            WHEN count({sql.parse_as("field", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(field) AS filled
    FROM header LEFT JOIN cell USING (file_id, ordinal)
    GROUP BY 1, 2, 3
)
SELECT *, count(DISTINCT file_id) OVER namesakes = (SELECT count(*) FROM csv_files) AS in_all_files,
    count(DISTINCT inferred_type) OVER namesakes > 1 AS types_differ
FROM inferred
WINDOW namesakes AS (PARTITION BY column_name)
"""


def csv_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed CSV lines whose invalid values would be silently replaced with zeros during cleaning."""
    malformed_df = curation.record_damaged_lines(
        read_landed_delivery(spark, data_dir),
        make_temp_table_name(spark, "damaged_lines"),
    )
    return malformed_df.drop("line_text")


_IS_UNREADABLE = " OR ".join(
    f"(names[i] = '{name}' AND {sql.parse_as('fields[i]', data_type.simpleString())} IS NULL)"
    for name, data_type in FLOW_FIELDS.items()
)
CSV_DAMAGED_LINES_SQL = f"""
SELECT line_id, file_id, len(fields)::INT AS field_count, len(names)::INT AS expected_fields,
    coalesce(list_aggregate([names[i] FOR i IN generate_series(1, len(names))
        IF fields[i] IS NOT NULL AND ({_IS_UNREADABLE})], 'string_agg', ','), '') AS bad_fields
FROM {sql.CSV_LINES}
WHERE field_count <> expected_fields OR bad_fields <> ''
"""


def _text_fields(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_landed_delivery(spark, data_dir).typed_fields(
        dict.fromkeys(names, STRING), "line_id"
    )


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line's features from string to double and its label to int, using null for unparseable values."""
    return cleaning.cast_features(
        _text_fields(spark, data_dir, *TABLE_FEATURES, "label")
    )


CAST_FEATURES_SQL = f"""
SELECT * REPLACE (TRY_CAST(trunc(label) AS INT) AS label)
FROM (SELECT line_id, {_MEASURES} FROM {sql.CSV_LINES})
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each line's baseline features and label to numeric types, using 0 for unparseable or missing values."""
    return cleaning.coerce_numeric(
        _text_fields(spark, data_dir, *BASELINE_FEATURES, "label")
    )


COERCE_NUMERIC_SQL = f"""
SELECT line_id, {sql.format_each("if(NOT isnan({0}), {0}, 0) AS {0}", BASELINE_FEATURES)}, coalesce(label, 0) AS label
FROM ({CAST_FEATURES_SQL})
"""
