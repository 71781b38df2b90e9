"""Queries for attack counts and summary statistics, computed on deduplicated flows."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.plans.dashboards import publish_dashboard_cube
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import read_distinct_flows, make_temp_table_name
from flowweir.reports import attacks, profiles
from flowweir.sources.tables import read_flows
from flowweir.sources.warehouse import replace_table

_MEASURES = f"count(*) AS flows, {sql.ATTACKS} AS attacks, 100 * attacks / nullif(flows, 0) AS attack_pct"
_BY_SPLIT = f"""FROM (SELECT * REPLACE (coalesce(dataset_split, 'unknown') AS dataset_split) FROM {sql.FLOWS})
GROUP BY ROLLUP (dataset_split)"""


def attack_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow count, attack count and attack percentage."""
    return attacks.attack_rate(read_distinct_flows(spark, data_dir, "label"))


ATTACK_RATE_SQL = f"SELECT {_MEASURES} FROM {sql.FLOWS}"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per label."""
    return attacks.class_balance(read_distinct_flows(spark, data_dir, "label"))


CLASS_BALANCE_SQL = f"SELECT label, count(*) AS flows FROM {sql.FLOWS} GROUP BY label"


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per split and overall."""
    return attacks.split_counts(read_distinct_flows(spark, data_dir, "dataset_split"))


SPLIT_COUNTS_SQL = f"SELECT dataset_split, count(*) AS flows {_BY_SPLIT}"


def split_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal, attack and other flow counts and the attack rate, per split and overall."""
    return attacks.split_label_crosstab(
        read_distinct_flows(spark, data_dir, "dataset_split", "label")
    )


SPLIT_LABEL_CROSSTAB_SQL = f"""
SELECT dataset_split, count(*) FILTER (label = 0) AS normal_flows, {sql.ATTACKS} AS attack_flows,
    count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS other_flows, count(*) AS total_flows,
    100 * attack_flows / nullif(total_flows, 0) AS attack_pct
{_BY_SPLIT}
"""


def attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent attack types across all flows."""
    return attacks.attack_distribution(
        read_distinct_flows(spark, data_dir, "attack_cat")
    )


ATTACK_DISTRIBUTION_SQL = f"""
SELECT (row_number() OVER (ORDER BY flows DESC, attack_type))::INT AS place, *
FROM (SELECT {sql.ATTACK_TYPE} AS attack_type, count(*) AS flows FROM {sql.FLOWS} GROUP BY ALL)
QUALIFY place <= 20
"""


def attack_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flows into a warehouse table and count attack flows per raw category using SQL."""
    flow_table = make_temp_table_name(spark, "flows")
    replace_table(read_flows(spark, data_dir).distinct(), flow_table)
    return attacks.attack_category_counts(spark, flow_table)


ATTACK_CATEGORY_COUNTS_SQL = f"""
SELECT coalesce(attack_cat, 'unknown') AS attack_cat, count(*) AS total FROM {sql.FLOWS} WHERE label = 1 GROUP BY 1
"""


def top_attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent attack categories with their share of all attacks."""
    return attacks.top_attack_share(
        read_distinct_flows(spark, data_dir, "label", "attack_cat")
    )


TOP_ATTACK_SHARE_SQL = f"""
SELECT (row_number() OVER (ORDER BY total DESC, attack_cat))::INT AS place, *,
    100 * total / sum(total) OVER () AS share_pct
FROM ({ATTACK_CATEGORY_COUNTS_SQL})
QUALIFY place <= 5
"""


def top_ports_per_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destination ports by flow count for each attack type."""
    return attacks.top_ports_per_attack(
        read_distinct_flows(spark, data_dir, "label", "attack_cat", "dsport", "dstip")
    )


TOP_PORTS_PER_ATTACK_SQL = f"""
SELECT attack_type, (row_number() OVER (PARTITION BY attack_type ORDER BY flows DESC, dsport))::INT AS place,
    dsport, flows, victims, 100 * flows / sum(flows) OVER (PARTITION BY attack_type) AS share_pct
FROM (SELECT {sql.ATTACK_TYPE} AS attack_type, dsport, count(*) AS flows, count(DISTINCT dstip) AS victims
    FROM {sql.FLOWS} WHERE label = 1 AND dsport > 0 GROUP BY ALL)
QUALIFY place <= 5
"""


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow count, attack count and attack rate per protocol."""
    return attacks.protocol_distribution(
        read_distinct_flows(spark, data_dir, "proto", "label")
    )


PROTOCOL_DISTRIBUTION_SQL = f"SELECT coalesce(proto, 'unknown') AS proto, {_MEASURES} FROM {sql.FLOWS} GROUP BY 1"


def traffic_volume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack rate, total bytes and mean duration per traffic volume bucket (low, medium, high)."""
    return attacks.traffic_volume_analysis(
        read_distinct_flows(spark, data_dir, "label", "dur", "sbytes", "dbytes")
    )


TRAFFIC_VOLUME_ANALYSIS_SQL = f"""
SELECT {sql.TRAFFIC_VOLUME} AS traffic_volume, {_MEASURES}, sum(sbytes + dbytes)::BIGINT AS total_bytes,
    avg(dur) AS avg_duration
FROM {sql.fill_missing(sql.FLOWS)}
GROUP BY 1
"""


def attack_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a cube of attack metrics for every combination of dashboard dimensions."""
    flows = read_distinct_flows(
        spark, data_dir, "proto", "service", "dur", "sbytes", "dbytes", "label", "srcip"
    )
    return publish_dashboard_cube(flows, make_temp_table_name(spark, "dashboard"))


ATTACK_DASHBOARD_CUBE_SQL = f"""
SELECT proto, service, duration_category, traffic_volume, count(*) AS flows, {sql.ATTACKS} AS attacks,
    sum(total_bytes)::BIGINT AS total_bytes, count(DISTINCT attacker) AS attackers
FROM (SELECT *, {sql.DERIVED_FEATURES}
    FROM {sql.fill_missing(f"(SELECT *, if(label = 1, srcip, NULL) AS attacker FROM {sql.FLOWS})")})
GROUP BY CUBE (proto, service, duration_category, traffic_volume)
HAVING count(*) > 0
"""


def attack_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact p50, p95 and p99 of duration, bytes and packets per attack type."""
    flows = read_distinct_flows(
        spark, data_dir, "label", "attack_cat", *profiles.PROFILED_FEATURES
    )
    return profiles.attack_feature_profile(flows)


ATTACK_FEATURE_PROFILE_SQL = f"""
WITH attack AS (
    SELECT {sql.ATTACK_TYPE} AS attack_type, {sql.format_each("{0}::DOUBLE AS {0}", profiles.PROFILED_FEATURES)}
    FROM {sql.FLOWS} WHERE label = 1
), ranked AS (
    SELECT attack_type, feature, count(*) AS n, avg(x) AS mean, list(x ORDER BY x) AS xs
    FROM (UNPIVOT attack ON COLUMNS(* EXCLUDE attack_type) INTO NAME feature VALUE x)
    WHERE isfinite(x)
    GROUP BY ALL
)
SELECT attack_type, feature, n AS value_count, mean,
    xs[(50 * n + 99) // 100] AS p50, xs[(95 * n + 99) // 100] AS p95, xs[(99 * n + 99) // 100] AS p99
FROM ranked
"""
