"""Builders for small test DataFrames and files. All flows and addresses are synthetic."""

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowweir.schema import FLOW_RECORDS
from flowweir.sources.tables import TABLES

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` plus the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def flow(flow_id: int, second: float = 0, **changes) -> dict:
    """Build a valid, normal training flow that starts at ``second``, with optional field overrides."""
    defaults = {
        "flow_id": flow_id,
        "dataset_split": "train",
        "started_at": timestamp_at(second),
        "received_at": timestamp_at(second + 5),
        **{
            "srcip": "192.0.2.1",
            "sport": 40000,
            "dstip": "198.51.100.1",
            "dsport": 443,
        },
        **{
            "proto": "tcp",
            "state": "FIN",
            "service": "ssl",
            "attack_cat": "Normal",
            "label": 0,
        },
        **{
            "dur": 1.5,
            "sbytes": 100,
            "dbytes": 50,
            "spkts": 4,
            "dpkts": 2,
            "sttl": 64,
            "dttl": 60,
        },
        **{"sloss": 0, "dloss": 0, "sload": 533.0, "dload": 266.0, "rate": 4.0},
    }
    return defaults | changes


def make_review(
    review_id: int, flow_id: int, second: float, label: int | None = 1, **changes
) -> dict:
    """Build an analyst review record for a flow."""
    defaults = {
        "review_id": review_id,
        "flow_id": flow_id,
        "reviewed_at": timestamp_at(second),
        "withdrawn": False,
    }
    return defaults | {"label": label, "attack_cat": "DoS"} | changes


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType = FLOW_RECORDS
) -> DataFrame:
    """Create a DataFrame from records, using the flow schema by default."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas_by_flow_id(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by ``flow_id``, which must be unique."""
    return df.toPandas().set_index("flow_id", verify_integrity=True).sort_index()


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for name in TABLES:
        append_table_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, records: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table. Increasing mtimes make streams read the files in append order."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".arriving"
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[name])), temp_path
    )
    os.utime(temp_path, (timestamp_at(part_number).timestamp(),) * 2)
    temp_path.rename(table_dir / f"part-{part_number}.parquet")


def write_csv(path: Path, *lines: str) -> str:
    """Write a text file and return its path."""
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def fail_on_call(monkeypatch, target, name: str, *failing_calls: int) -> list:
    """Patch a function to raise on the given calls (1-based), and return the list that records its calls."""
    original, calls = getattr(target, name), []

    def flaky(*args, **kwargs):
        calls.append(args)
        if len(calls) in failing_calls:
            raise OSError("simulated outage")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, flaky)
    return calls
