"""Sessionization of attack flows into episodes per source IP, split by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowweir.functions import clock
from flowweir.functions.flows import total_flow_bytes, is_attack
from flowweir.operators.joins import Salting
from flowweir.schema import BIGINT, STRING, TIMESTAMP, columns
from flowweir.sources.storage import cached
from flowweir.streaming.job import Period, StreamJob

# An inactivity gap of at least this many seconds ends an episode.
SESSION_GAP = 10 * clock.MINUTE

EPISODE_KEY = {
    "days": STRING,
    "srcip": STRING,
    "first_at": TIMESTAMP,
    "last_at": TIMESTAMP,
}
EPISODE_TARGETS = columns(**EPISODE_KEY, dstip=STRING, flows=BIGINT, total_bytes=BIGINT)
EPISODES = columns(**EPISODE_KEY, flows=BIGINT, victims=BIGINT, total_bytes=BIGINT)


class AttackEpisodes(StreamJob):
    """Maintains one row per episode, including open episodes. A late flow may extend an episode or merge two.

    Episodes are aggregated from a state table with one row per episode and target, so victim counts stay exact when
    episodes merge and flows are never reread. Both tables are partitioned by ``days``, the episode's date range
    formatted as ``<first>_<last>``. Each batch reads only the partitions that its flows could affect, merges only
    the episodes of its source IPs, and rewrites only those episodes' old and new partitions.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.flows = self._flow_ledger(
            "started_at", "srcip", "dstip", "sbytes", "dbytes"
        )
        self.targets = self._state("episode_targets", EPISODE_TARGETS, "days")
        self.episodes = self._state("episodes", EPISODES, "days")

    def select(self, flows: DataFrame) -> DataFrame:
        return (
            flows.filter(is_attack())
            .dropna(subset=["srcip", "started_at"])
            .select(*self.flows.columns)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_flows = self.flows.admit(batch_df, batch_id)
        period = Period.of(new_flows, "started_at", margin=SESSION_GAP)
        if not period.days:
            return
        candidates = self.targets.current(
            [
                date_range
                for date_range in self.targets.partitions()
                if _overlaps_period(date_range, period)
            ]
        )
        existing_intervals = candidates.join(
            new_flows.select("srcip").distinct(), "srcip", "left_semi"
        )
        new_intervals = new_flows.select(
            "srcip",
            F.col("started_at").alias("first_at"),
            F.col("started_at").alias("last_at"),
            "dstip",
            F.lit(1).alias("flows"),
            total_flow_bytes().alias("total_bytes"),
        )
        with cached(
            _sessionize(new_intervals.unionByName(existing_intervals.drop("days")))
        ) as merged:
            affected_partitions = self.targets.partitions_of(
                merged.select("days").union(existing_intervals.select("days"))
            )
            unchanged = self.targets.current(affected_partitions).join(
                new_flows.select("srcip").distinct(), "srcip", "left_anti"
            )
            affected_partitions = self.targets.replace(
                unchanged.unionByName(merged), affected_partitions, batch_id
            )
        episodes = (
            self.targets.current(affected_partitions)
            .groupBy(*EPISODE_KEY)
            .agg(
                F.sum("flows").alias("flows"),
                F.count("dstip").alias("victims"),
                F.sum("total_bytes").alias("total_bytes"),
            )
        )
        self.episodes.replace(episodes, affected_partitions, batch_id)

    def result(self) -> DataFrame:
        return self.episodes.current().drop("days")


def _overlaps_period(date_range: str, period: Period) -> bool:
    first_day, last_day = date_range.split("_")
    return any(
        first_day <= day <= last_day or day in (first_day, last_day)
        for day in period.days
    )


def _sessionize(intervals: DataFrame) -> DataFrame:
    """Merge each source's activity intervals less than ``SESSION_GAP`` apart into one row per episode and target.

    Time is bucketed by the session gap, so intervals that start in the same bucket always belong to one episode.
    The window functions run over these buckets, so even a hot source IP has at most 144 rows per day.
    """
    bucket_keys = ["srcip", "slot"]
    first_at = F.min("first_at")
    last_at = F.max("last_at")
    bound_exprs = [first_at.alias("first_at"), last_at.alias("last_at")]
    sum_exprs = [F.sum(name).alias(name) for name in ("flows", "total_bytes")]
    bucketed = intervals.withColumn(
        "slot", clock.time_bucket_index("first_at", SESSION_GAP)
    )

    source_window = Window.partitionBy("srcip").orderBy("slot")
    previous_end = last_at.over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episode_window = Window.partitionBy("srcip", "episode")
    episode_bounds = (
        bucketed.groupBy(*bucket_keys)
        .agg(*bound_exprs)
        .withColumn(
            "after_pause",
            clock.seconds_between(previous_end, "first_at") >= SESSION_GAP,
        )
        .withColumn("episode", F.count_if("after_pause").over(source_window))
        .select(
            *bucket_keys,
            first_at.over(episode_window).alias("first_at"),
            last_at.over(episode_window).alias("last_at")
        )
        .withColumn(
            "days",
            F.concat_ws("_", clock.utc_date("first_at"), clock.utc_date("last_at")),
        )
    )
    target_totals = bucketed.groupBy(*bucket_keys, "dstip").agg(*sum_exprs)
    return (
        Salting.measure(bucketed, bucket_keys)
        .join(target_totals, episode_bounds)
        .groupBy(*EPISODE_KEY, "dstip")
        .agg(*sum_exprs)
    )
