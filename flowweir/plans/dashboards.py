"""Materialised tables for the analyst dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from flowweir.reports import attacks, estimates
from flowweir.schema import DATE, columns
from flowweir.sources.lake import read_parquet_folder
from flowweir.sources.warehouse import replace_table

ATTACKER_SKETCHES = columns(flow_day=DATE, sketch=BinaryType())


def publish_dashboard_cube(flows: DataFrame, table: str) -> DataFrame:
    """Rebuild the dashboard table from deduplicated flows and return the written rows."""
    return replace_table(attacks.dashboard_cube(flows), table)


def add_attacker_sketches(new_flows: DataFrame, sketch_path: str) -> None:
    """Append daily sketches of the distinct attackers in ``new_flows``.

    Sketches merge by set union, so late-arriving flows count towards their own day and reruns do not double-count.
    """
    estimates.daily_attacker_sketches(new_flows).write.parquet(
        sketch_path, mode="append"
    )


def stored_rolling_attackers(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct attacker counts using only the stored sketches."""
    return estimates.rolling_attackers(
        read_parquet_folder(spark, sketch_path, ATTACKER_SKETCHES)
    )
