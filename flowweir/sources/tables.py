"""Readers for the input tables, stored as ``<name>.parquet`` in a data directory, and a small DataFrame builder."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowweir import schema

TABLES = {
    "flow_records": schema.FLOW_RECORDS,
    "csv_files": schema.CSV_FILES,
    "csv_lines": schema.CSV_LINES,
    "detector_scores": schema.DETECTOR_SCORES,
    "label_reviews": schema.LABEL_REVIEWS,
    "training_runs": schema.TRAINING_RUNS,
    "run_entries": schema.RUN_ENTRIES,
    "saved_models": schema.SAVED_MODELS,
    "model_terms": schema.MODEL_TERMS,
}

FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's raw flow records. Rows that share a ``flow_id`` are duplicates."""
    return read_table(spark, data_dir, "flow_records")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read one input table as a file stream with its declared schema, oldest files first."""
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], table_schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as a model or run metrics, coalesced to write as one file."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(table_schema))
    return spark.createDataFrame(arrow_table, table_schema).coalesce(1)
