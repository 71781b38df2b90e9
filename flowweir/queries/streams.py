"""Queries that run a streaming job over the available files and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.ml.linear_model import load_latest_saved_model
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import empty_if_rejected
from flowweir.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from flowweir.sources.storage import new_temp_path
from flowweir.sources.tables import stream_table
from flowweir.streaming.alerts import FloodAlerts, ScoreAlerts
from flowweir.streaming.curation import LakeCurator
from flowweir.streaming.episodes import AttackEpisodes
from flowweir.streaming.monitors import AttackMonitor, LiveSummary
from flowweir.streaming.outcomes import DetectorOutcomes

CURATED_FEATURES = (
    "flow_id",
    "dataset_split",
    "traffic_volume",
    "duration_category",
    "total_bytes",
    "byte_ratio",
    "log_sbytes",
    "log_dbytes",
    "log_dur",
    "is_tcp",
    "is_udp",
    "is_established",
    "is_attack",
    "attack_type",
)


def _flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "flow_records")


def stream_curate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming curation and return the features of the flows appended to the lake."""
    job = LakeCurator(spark, new_temp_path(spark, "curation"))
    return job.catch_up(_flow_stream(spark, data_dir)).select(*CURATED_FEATURES)


STREAM_CURATE_FLOWS_SQL = f"""
SELECT {", ".join(CURATED_FEATURES)} FROM (SELECT *, {sql.DERIVED_FEATURES} FROM {sql.PUBLISHABLE_FLOWS})
"""


def stream_attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack summary, updated incrementally from the flow stream."""
    return LiveSummary(spark, new_temp_path(spark, "summary")).catch_up(
        _flow_stream(spark, data_dir)
    )


STREAM_ATTACK_SUMMARY_SQL = (
    f"SELECT {sql.SUMMARY} FROM {sql.PUBLISHABLE_FLOWS} GROUP BY ALL"
)


def stream_attack_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flow count, attack rate and invalid flow count per 15-minute tumbling window."""
    return AttackMonitor(spark, new_temp_path(spark, "monitor")).catch_up(
        _flow_stream(spark, data_dir)
    )


STREAM_ATTACK_MONITOR_SQL = f"""
SELECT {sql.window_start("started_at", 900)} AS window_start, count(*) AS flows, {sql.ATTACKS} AS attacks,
    100 * attacks / flows AS attack_pct, sum({sql.BYTES})::BIGINT AS total_bytes,
    count(*) FILTER (NOT ({sql.IS_VALID})) AS bad_flows
FROM {sql.FLOWS}
WHERE started_at IS NOT NULL
GROUP BY 1
"""


@empty_if_rejected(
    columns(
        flow_id=BIGINT,
        model_id=BIGINT,
        srcip=STRING,
        dstip=STRING,
        started_at=TIMESTAMP,
        probability=DOUBLE,
    )
)
def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each flow that the latest saved model classifies as an attack."""
    job = ScoreAlerts(
        spark,
        new_temp_path(spark, "score-alerts"),
        load_latest_saved_model(spark, data_dir),
    )
    return job.catch_up(_flow_stream(spark, data_dir))


STREAM_SCORE_ALERTS_SQL = f"""
SELECT flow_id, model_id, srcip, dstip, started_at, probability FROM {sql.SCORED_FLOWS} WHERE margin > 0
"""


def stream_attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise attack flows into episodes per source IP."""
    return AttackEpisodes(spark, new_temp_path(spark, "episodes")).catch_up(
        _flow_stream(spark, data_dir)
    )


STREAM_ATTACK_EPISODES_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (PARTITION BY srcip ORDER BY started_at) AS pause
    FROM {sql.FLOWS} WHERE label = 1 AND srcip IS NOT NULL AND started_at IS NOT NULL
)
SELECT srcip, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS flows,
    count(DISTINCT dstip) AS victims, sum({sql.BYTES})::BIGINT AS total_bytes
FROM (
    SELECT *, sum(if(pause >= 600000000, 1, 0)) OVER (PARTITION BY srcip ORDER BY started_at) AS episode FROM paused)
GROUP BY srcip, episode
"""


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of mostly unanswered flows per destination host over five-minute sliding windows."""
    return FloodAlerts(spark, new_temp_path(spark, "flood-alerts")).catch_up(
        _flow_stream(spark, data_dir)
    )


STREAM_FLOOD_ALERTS_SQL = f"""
SELECT dstip, to_timestamp((floor(epoch(started_at) / 60) - minutes_back) * 60) AS window_start, count(*) AS flows,
    count(*) FILTER (coalesce(state, '') NOT IN ('FIN', 'CON')) AS unanswered,
    sum(coalesce(sbytes, 0))::BIGINT AS bytes_in
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM {sql.FLOWS})
WHERE dstip IS NOT NULL AND epoch_us(received_at) - epoch_us(started_at) <= 3600000000
GROUP BY 1, 2
HAVING flows >= 30 AND unanswered > flows / 2
"""


def stream_detector_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each detector score using a stream-stream join of scores and flows."""
    job = DetectorOutcomes(spark, new_temp_path(spark, "outcomes"))
    outcomes_df = job.catch_up(
        _flow_stream(spark, data_dir), stream_table(spark, data_dir, "detector_scores")
    )
    return outcomes_df.drop("scored_at")


STREAM_DETECTOR_OUTCOMES_SQL = f"""
SELECT score_id, s.flow_id, detector, score,
    CASE WHEN f.flow_id IS NULL THEN 'unmatched'
        WHEN label = 1 THEN if(score > 0.5, 'tp', 'fn')
        WHEN label = 0 THEN if(score > 0.5, 'fp', 'tn')
        ELSE 'unlabelled' END AS outcome
FROM (SELECT DISTINCT * FROM detector_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)) s
LEFT JOIN {sql.FLOWS} f ON f.flow_id = s.flow_id AND abs(epoch_us(scored_at) - epoch_us(received_at)) <= 3600000000
"""
