"""Streaming aggregations: the attack summary and the 15-minute attack monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.functions import clock
from flowweir.functions.flows import total_flow_bytes, is_attack
from flowweir.functions.numeric import percentage
from flowweir.operators.cleaning import fill_missing
from flowweir.operators.quality import VALIDATED_COLUMNS, is_valid, valid_flows
from flowweir.plans.loading import store_summary
from flowweir.reports.attacks import SUMMARY_TOTALS, summary_totals, with_mean_duration
from flowweir.schema import (
    BIGINT,
    DATE,
    FLOW_RECORDS,
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
    TIMESTAMP,
    columns,
    types_of,
)
from flowweir.streaming.job import StreamJob

MONITOR_WINDOW = 15 * clock.MINUTE

SUMMARY_SUMS = columns(**types_of(FLOW_RECORDS, *SUMMARY_KEY), **SUMMARY_TOTALS)
WINDOW_SUMS = columns(
    day=DATE,
    window_start=TIMESTAMP,
    flows=BIGINT,
    attacks=BIGINT,
    total_bytes=BIGINT,
    bad_flows=BIGINT,
)


class LiveSummary(StreamJob):
    """Incrementally maintains the attack summary of valid flows, with the same result as a full rebuild.

    If ``summary_table`` is set, each batch also refreshes that warehouse table, using the daily run's schema.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, summary_table: str | None = None
    ):
        super().__init__(spark, job_dir)
        self.summary_table = summary_table
        self.flows = self._flow_ledger(*VALIDATED_COLUMNS, "attack_cat")
        self.summary = self._state("summary", SUMMARY_SUMS, "dataset_split")

    def select(self, flows: DataFrame) -> DataFrame:
        return valid_flows(flows).select(*self.flows.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_flows = fill_missing(self.flows.admit(batch_df, batch_id))
        self.summary.accumulate(summary_totals(new_flows), SUMMARY_KEY, batch_id)
        if self.summary_table:
            store_summary(self.result(), self.summary_table)

    def result(self) -> DataFrame:
        return with_mean_duration(self.summary.current()).select(*SUMMARY_COLUMNS)


class AttackMonitor(StreamJob):
    """Counts flows, attacks, bytes and invalid flows per 15-minute event-time window, including late arrivals."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.flows = self._flow_ledger("started_at", *VALIDATED_COLUMNS)
        self.windows = self._state("windows", WINDOW_SUMS, "day")

    def select(self, flows: DataFrame) -> DataFrame:
        return flows.filter(F.col("started_at").isNotNull()).select(*self.flows.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        by_window = self.flows.admit(batch_df, batch_id).groupBy(
            clock.utc_date("started_at").alias("day"),
            clock.time_bucket_start("started_at", MONITOR_WINDOW).alias("window_start"),
        )
        increments = by_window.agg(
            F.count("*").alias("flows"),
            F.count_if(is_attack()).alias("attacks"),
            F.sum(total_flow_bytes()).alias("total_bytes"),
            F.count_if(~is_valid()).alias("bad_flows"),
        )
        self.windows.accumulate(increments, ["day", "window_start"], batch_id)

    def result(self) -> DataFrame:
        attack_pct = percentage(F.col("attacks"), F.col("flows")).alias("attack_pct")
        return self.windows.current().select(
            "window_start", "flows", "attacks", attack_pct, "total_bytes", "bad_flows"
        )
