"""Host-level threat hunting queries."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.queries import sql_parts as sql
from flowweir.queries.common import read_distinct_flows
from flowweir.reports import network, threats
from flowweir.sources.tables import read_flows

CONTACT = ("srcip", "dstip", "started_at", "label")

_LINKED = f"(SELECT * FROM {sql.FLOWS} WHERE srcip IS NOT NULL AND dstip IS NOT NULL)"


def source_attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals, attack and victim counts, and the most frequent attack type per source IP."""
    return threats.source_profiles(
        read_distinct_flows(spark, data_dir, *CONTACT, "sbytes", "dbytes", "attack_cat")
    )


SOURCE_ATTACK_PROFILE_SQL = f"""
SELECT *
FROM (
    SELECT srcip, count(*) AS flows, {sql.ATTACKS} AS attacks, sum({sql.BYTES})::BIGINT AS total_bytes,
        count(DISTINCT dstip) AS peers, count(DISTINCT dstip) FILTER (label = 1) AS victims,
        min(started_at) FILTER (label = 1) AS first_attack_at, max(started_at) FILTER (label = 1) AS last_attack_at
    FROM {sql.FLOWS} WHERE srcip IS NOT NULL GROUP BY srcip)
LEFT JOIN (
    SELECT srcip, first(attack_type ORDER BY n DESC, attack_type) AS main_attack_type
    FROM (SELECT srcip, {sql.ATTACK_TYPE} AS attack_type, count(*) AS n FROM {sql.FLOWS} WHERE label = 1 GROUP BY ALL)
    GROUP BY srcip) USING (srcip)
"""


def hourly_attack_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per hour and attack type, flagging spikes relative to the preceding 24 hours."""
    return threats.hourly_attack_trend(
        read_distinct_flows(spark, data_dir, "label", "started_at", "attack_cat")
    )


HOURLY_ATTACK_TREND_SQL = f"""
WITH hourly AS (
    SELECT {sql.ATTACK_TYPE} AS attack_type, {sql.window_start("started_at", 3600)} AS hour_start, count(*) AS attacks
    FROM {sql.FLOWS} WHERE label = 1 AND started_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(attacks), 0)::BIGINT FROM hourly earlier
        WHERE earlier.attack_type = hourly.attack_type
            AND epoch(hourly.hour_start) - epoch(earlier.hour_start) BETWEEN 1 AND 86400) AS prior_attacks
    FROM hourly
)
SELECT *, attacks >= 10 AND 8 * attacks > prior_attacks AS spike FROM compared
"""


def scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe many hosts or ports in a ten-minute window and mostly fail to connect."""
    return threats.detect_scans(
        read_distinct_flows(spark, data_dir, *CONTACT, "dsport", "state")
    )


SCAN_DETECTION_SQL = f"""
SELECT srcip, {sql.window_start("started_at", 600)} AS window_start, count(*) AS flows,
    count(DISTINCT (dstip, dsport)) AS targets, count(DISTINCT dstip) AS hosts, count(DISTINCT dsport) AS ports,
    count(*) FILTER (state IN ('FIN', 'CON')) AS established, {sql.ATTACKS} AS attacks
FROM {_LINKED}
WHERE dsport IS NOT NULL AND started_at IS NOT NULL
GROUP BY 1, 2
HAVING targets >= 20 AND established < flows / 2
"""


def recon_then_exploit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect exploits within an hour after reconnaissance with the same source and destination."""
    return threats.detect_exploits_after_recon(
        read_distinct_flows(spark, data_dir, *CONTACT, "attack_cat")
    )


RECON_THEN_EXPLOIT_SQL = f"""
WITH attack AS (SELECT *, {sql.CATEGORY} AS category FROM {sql.FLOWS} WHERE label = 1)
SELECT e.flow_id, srcip, dstip, e.started_at, count(*) AS probes,
    last(p.flow_id ORDER BY p.started_at, p.flow_id) AS last_probe_id, max(p.started_at) AS last_probe_at
FROM attack e JOIN attack p USING (srcip, dstip)
WHERE e.category = 'exploits' AND p.category = 'reconnaissance'
    AND epoch_us(e.started_at) - epoch_us(p.started_at) BETWEEN 1 AND 3600000000
GROUP BY 1, 2, 3, 4
"""


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect host pairs that connect at regular intervals, which is typical of backdoor beaconing."""
    return threats.beaconing_pairs(read_distinct_flows(spark, data_dir, *CONTACT))


BEACONING_PAIRS_SQL = f"""
SELECT srcip, dstip, count(*) AS contacts, avg(gap) AS mean_gap, stddev_pop(gap) AS gap_deviation,
    sum(attacks)::BIGINT AS attacks
FROM (
    SELECT srcip, dstip, {sql.ATTACKS} AS attacks,
        epoch(started_at - lag(started_at) OVER (PARTITION BY srcip, dstip ORDER BY started_at)) AS gap
    FROM {_LINKED} WHERE started_at IS NOT NULL GROUP BY srcip, dstip, started_at)
GROUP BY 1, 2
HAVING contacts >= 10 AND 10 * gap_deviation <= mean_gap
"""


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attackers and victims into campaigns, the connected components of the attack graph."""
    return network.attack_campaigns(
        read_distinct_flows(spark, data_dir, "srcip", "dstip", "label")
    )


ATTACK_CAMPAIGNS_SQL = f"""
WITH RECURSIVE attack AS (
    SELECT srcip, dstip FROM {_LINKED} WHERE label = 1
), link AS (
    SELECT DISTINCT unnest([srcip, dstip]) AS host, unnest([dstip, srcip]) AS other FROM attack
), joined (host, smaller) AS (
    SELECT host, host FROM link
    UNION
    SELECT other, smaller FROM joined JOIN link USING (host) WHERE smaller < other
), member AS (
    SELECT host, min(smaller) AS campaign FROM joined GROUP BY host
)
SELECT host, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_hosts, campaign_flows
FROM member
JOIN (SELECT campaign, count(*) AS campaign_flows FROM attack JOIN member ON srcip = host GROUP BY 1) USING (campaign)
"""


def compromise_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every host reachable from a compromised host, with its minimum hop count."""
    return network.compromise_reach(read_flows(spark, data_dir))


COMPROMISE_REACH_SQL = f"""
WITH RECURSIVE edge AS (
    SELECT * FROM {_LINKED} WHERE state IN ('FIN', 'CON')
), reached (host, hops, origin) USING KEY (host) AS (
    SELECT DISTINCT dstip, 0, dstip FROM edge WHERE label = 1 AND {sql.CATEGORY} IN ('shellcode', 'worms')
    UNION ALL
    SELECT dstip, min(hops) + 1, min(origin) FROM reached JOIN edge ON srcip = host
    WHERE dstip NOT IN (SELECT host FROM recurring.reached)
    GROUP BY dstip
)
SELECT * FROM reached
"""


def host_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's flow-weighted PageRank and the number of attacks it received."""
    return network.host_centrality(
        read_distinct_flows(spark, data_dir, "srcip", "dstip", "label")
    )


HOST_CENTRALITY_SQL = f"""
WITH RECURSIVE flow AS (
    SELECT srcip, dstip, label, 1 / count(*) OVER (PARTITION BY srcip) AS share FROM {_LINKED} WHERE srcip <> dstip
), hosts AS (
    SELECT host, count(*) OVER () AS n FROM (SELECT DISTINCT unnest([srcip, dstip]) AS host FROM flow)
), ranks (step, host, centrality) AS (
    SELECT 0, host, 1 / n FROM hosts
    UNION ALL
    SELECT step + 1, host, 0.15 / n + 0.85 * (coalesce(received, 0)
        + sum(if(host IN (SELECT srcip FROM flow), 0, centrality)) OVER () / n)
    FROM ranks JOIN hosts USING (host)
    LEFT JOIN (SELECT dstip, sum(centrality * share) AS received FROM ranks JOIN flow ON srcip = host GROUP BY 1)
        ON dstip = host
    WHERE step < 20
)
SELECT host, centrality, (SELECT {sql.ATTACKS} FROM flow WHERE dstip = host) AS attacks_received
FROM ranks
WHERE step = 20
"""
