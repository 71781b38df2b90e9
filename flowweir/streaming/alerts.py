"""Streaming alerts for flows classified as attacks and for hosts targeted by floods."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.functions import clock, traffic
from flowweir.functions.numeric import zero_if_null
from flowweir.ml.linear_model import LinearModel
from flowweir.schema import (
    ATTACK,
    BIGINT,
    DATE,
    DOUBLE,
    FLOW_RECORDS,
    STRING,
    TIMESTAMP,
    columns,
    types_of,
)
from flowweir.sources.batch_table import BATCH_ID
from flowweir.streaming.job import Ledger, Period, StreamJob

log = logging.getLogger(__name__)

FLOOD_WINDOW = 5 * clock.MINUTE
FLOOD_MIN_FLOWS = 30
MAX_ALERT_DELAY = clock.HOUR

SCORE_ALERTS = columns(
    flow_id=BIGINT,
    model_id=BIGINT,
    **types_of(FLOW_RECORDS, "srcip", "dstip", "started_at", "received_at"),
    probability=DOUBLE,
)
FLOOD_COUNTS = {"flows": BIGINT, "unanswered": BIGINT, "bytes_in": BIGINT}
MINUTE_COUNTS = columns(day=DATE, dstip=STRING, minute=TIMESTAMP, **FLOOD_COUNTS)
FLOOD_ALERTS = columns(day=DATE, dstip=STRING, window_start=TIMESTAMP, **FLOOD_COUNTS)


class ScoreAlerts(StreamJob):
    """Appends one alert for each flow that the model predicts to be an attack."""

    def __init__(self, spark: SparkSession, job_dir: str, model: LinearModel):
        super().__init__(spark, job_dir)
        self.model = model
        self.alerts = Ledger(
            spark, f"{job_dir}/alerts", SCORE_ALERTS, "flow_id", "received_at"
        )

    def select(self, flows: DataFrame) -> DataFrame:
        scored = self.model.score(
            flows, "flow_id", "srcip", "dstip", "started_at", "received_at"
        )
        return scored.filter(F.col("prediction") == ATTACK).select(*self.alerts.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.admit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.records()


class FloodAlerts(StreamJob):
    """Maintains an alert per host and five-minute sliding window with at least ``min_flows`` flows, mostly unanswered.

    An alert is raised as soon as its window qualifies. Later flows update it, or retract it if the window no longer
    qualifies. Flows that reach the collector over an hour after they start are counted only in ``too_late``.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, min_flows: int = FLOOD_MIN_FLOWS
    ):
        super().__init__(spark, job_dir)
        self.min_flows = min_flows
        self.flows = self._flow_ledger("started_at", "dstip", "state", "sbytes")
        self.minutes = self._log("minutes", MINUTE_COUNTS, "day")
        self.alerts = self._state("alerts", FLOOD_ALERTS, "day")
        self._is_late = (
            clock.seconds_between("started_at", "received_at") > MAX_ALERT_DELAY
        )

    def select(self, flows: DataFrame) -> DataFrame:
        return flows.dropna(subset=["dstip", "started_at"]).select(*self.flows.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_flows = self.flows.admit(batch_df, batch_id)
        log.info(
            "batch %d: %d flows came too late for alerting",
            batch_id,
            new_flows.filter(self._is_late).count(),
        )
        on_time_flows = new_flows.filter(~self._is_late)
        self.minutes.append(_aggregate_by_minute(on_time_flows), batch_id)

        period = Period.of(on_time_flows, "started_at", margin=FLOOD_WINDOW)
        minute_counts = self.minutes.history(period.days).filter(
            period.covers("minute")
        )
        windows = _aggregate_by_window(
            minute_counts.join(
                on_time_flows.select("dstip").distinct(), "dstip", "left_semi"
            )
        )
        # Counts only increase, so a window below min_flows has no existing alert to retract.
        updated_windows = windows.filter(
            (F.col(BATCH_ID) == batch_id) & (F.col("flows") >= self.min_flows)
        ).drop(BATCH_ID)
        existing_alerts = self.alerts.current(period.days)
        unchanged_alerts = existing_alerts.join(
            updated_windows, ["dstip", "window_start"], "left_anti"
        )
        flood_alerts = updated_windows.filter(F.col("unanswered") * 2 > F.col("flows"))
        self.alerts.replace(
            unchanged_alerts.unionByName(flood_alerts), period.days, batch_id
        )

    def too_late(self) -> int:
        """Return the total number of flows that arrived too late for alerting."""
        return self.flows.records().filter(self._is_late).count()

    def result(self) -> DataFrame:
        return self.alerts.current().drop("day")


def _aggregate_by_minute(flows: DataFrame) -> DataFrame:
    """Pre-aggregate flows by host and minute to avoid replicating each flow into five sliding windows."""
    minute = clock.time_bucket_start("started_at", clock.MINUTE)
    return flows.groupBy(
        clock.utc_date("started_at").alias("day"), "dstip", minute.alias("minute")
    ).agg(
        F.count("*").alias("flows"),
        F.count_if(~traffic.is_established(F.col("state"))).alias("unanswered"),
        F.sum(zero_if_null("sbytes")).alias("bytes_in"),
    )


def _aggregate_by_window(minute_counts: DataFrame) -> DataFrame:
    """Sum per-minute counts by host and sliding window, with the ID of the last batch that updated each window."""
    window = F.window("minute", f"{FLOOD_WINDOW} seconds", "1 minute")
    return (
        minute_counts.groupBy("dstip", window["start"].alias("window_start"))
        .agg(
            *(F.sum(name).alias(name) for name in FLOOD_COUNTS),
            F.max(BATCH_ID).alias(BATCH_ID),
        )
        .withColumn("day", clock.utc_date("window_start"))
    )
