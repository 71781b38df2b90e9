"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.plans import dashboards
from flowweir.reports import estimates
from flowweir.sources.storage import new_temp_path
from flowweir.sources.tables import read_flows


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attackers, victims and attacker-victim pairs per day and attack type."""
    return estimates.distinct_hosts(read_flows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each model feature, separately for normal and attack flows."""
    return estimates.feature_quantiles(read_flows(spark, data_dir))


def approx_rolling_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct attackers from stored daily sketches."""
    sketch_path = new_temp_path(spark, "attacker-sketches")
    dashboards.add_attacker_sketches(read_flows(spark, data_dir), sketch_path)
    return dashboards.stored_rolling_attackers(spark, sketch_path)


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that account for at least 0.5% of records as source or as destination."""
    return estimates.heavy_hitter_hosts(read_flows(spark, data_dir))


APPROX_HEAVY_HOSTS_SQL = """
SELECT side, host, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS side_rows
FROM (UNPIVOT flow_records ON srcip AS source, dstip AS destination INTO NAME side VALUE host)
GROUP BY side, host
QUALIFY 200 * estimated_rows >= side_rows
"""
