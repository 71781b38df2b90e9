"""Load the warehouse incrementally by delivery day, maintaining the summary without a full refresh."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import InputRefused
from flowweir.functions.clock import DAY, MICROS_PER_SECOND, time_bucket_index
from flowweir.operators.cleaning import (
    fill_missing_numbers,
    fill_missing_text,
    with_audit_timestamp,
)
from flowweir.operators.quality import valid_flows
from flowweir.reports.attacks import SUMMARY_TOTALS, summary_totals, with_mean_duration
from flowweir.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    FLOW_RECORDS,
    INT,
    SUMMARY_KEY,
    TIMESTAMP,
    columns,
    types_of,
)
from flowweir.sources.tables import create_small_dataframe
from flowweir.sources.warehouse import append_to_table, create_table, reload_table

log = logging.getLogger(__name__)

DAYS_PER_COMMIT = 31
EPOCH = date(1970, 1, 1)
MAX_TIMESTAMP_MICROS = 2**63 - 1

# Use days since the epoch because neither Python dates nor partition folder names cover Spark's full date range.
DELIVERY_DAY = {"day_number": INT, "load_day": DATE}
DAILY_FLOWS = columns(**DELIVERY_DAY, **types_of(FLOW_RECORDS), loaded_at=TIMESTAMP)
DAILY_SUMMARY = columns(
    **DELIVERY_DAY,
    **types_of(FLOW_RECORDS, *SUMMARY_KEY),
    flows_added=BIGINT,
    **SUMMARY_TOTALS,
    avg_duration=DOUBLE,
)
COMPLETED_LOADS = columns(
    **DELIVERY_DAY, records=BIGINT, id_checksum=BIGINT, completed_at=TIMESTAMP
)


@dataclass(frozen=True)
class DailyWarehouse:
    """Manages the tables for the daily incremental load within one catalog namespace.

    A delivery is all records received on one UTC day. ``daily_flows`` and ``summary_history`` have one
    partition per delivery, ``current_summary`` holds the latest aggregates, and ``completed_loads`` tracks
    completed deliveries. That table is written last and all other writes are idempotent, so an interrupted
    load resumes from the first incomplete delivery. Valid late-arriving flows for a completed day are not
    loaded: their count is logged and they are quarantined in ``late_flows``.
    """

    spark: SparkSession
    namespace: str

    def table(self, name: str) -> DataFrame:
        """Read one of the five warehouse tables by its unqualified name."""
        return self.spark.table(self._qualified(name))

    def load(
        self,
        records: DataFrame,
        before: date | None = None,
        days_per_commit: int = DAYS_PER_COMMIT,
    ) -> list[str]:
        """Load pending deliveries in date order and return their dates as strings.

        Completed days are never reloaded, so pass the day that is still receiving data as ``before`` to exclude it.
        A backlog is loaded in batches of ``days_per_commit`` days to avoid a separate scan for each day.
        """
        self._create_tables()
        saved_stats = set(
            self.table("completed_loads")
            .select("day_number", "records", "id_checksum")
            .collect()
        )
        completed = {row.day_number for row in saved_stats}
        stats = _collect_delivery_stats(records)
        pending = sorted(
            day
            for day in stats.keys() - completed
            if before is None or day < (before - EPOCH).days
        )
        last_loaded_day = max(completed, default=None)
        if pending and completed and pending[0] < last_loaded_day:
            raise InputRefused(
                f"the delivery of {stats[pending[0]].date} comes after a later one was loaded"
            )
        new_or_changed = {
            day
            for day, row in stats.items()
            if (day, row.records, row.id_checksum) not in saved_stats
        }
        if changed := sorted(completed & new_or_changed):
            self._report_late_flows(records, changed)
            self._mark_complete(stats, changed)
        for start in range(0, len(pending), days_per_commit):
            days = pending[start : start + days_per_commit]
            reload_table(
                _prepare_flows_for_days(records, days), self._qualified("daily_flows")
            )
            self._update_summaries(last_loaded_day, days)
            self._mark_complete(stats, days)
            log.info(
                "loaded the deliveries from %s to %s",
                stats[days[0]].date,
                stats[days[-1]].date,
            )
            last_loaded_day = days[-1]
        return [stats[day].date for day in pending]

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _create_tables(self) -> None:
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)",
            args={"name": self.namespace},
        )
        for name, schema in (
            ("daily_flows", DAILY_FLOWS),
            ("summary_history", DAILY_SUMMARY),
        ):
            create_table(
                self.spark,
                self._qualified(name),
                schema,
                ["day_number"],
                overwrite_by_partition=True,
            )
        create_table(self.spark, self._qualified("late_flows"), DAILY_FLOWS)
        create_table(self.spark, self._qualified("current_summary"), DAILY_SUMMARY)
        create_table(self.spark, self._qualified("completed_loads"), COMPLETED_LOADS)

    def _report_late_flows(self, records: DataFrame, days: Sequence[int]) -> None:
        """Quarantine late-arriving flows for completed days, skipping any in ``daily_flows`` or ``late_flows``."""
        existing_df = (
            self.table("daily_flows")
            .unionByName(self.table("late_flows"))
            .filter(F.col("day_number").isin(days))
        )
        previous_count = self.table("late_flows").count()
        late_df = _prepare_flows_for_days(records, days).join(
            existing_df, "flow_id", "left_anti"
        )
        if (
            added_count := append_to_table(
                late_df, self._qualified("late_flows")
            ).count()
            - previous_count
        ):
            log.warning(
                "%d flows of completed days were not loaded; see %s",
                added_count,
                self._qualified("late_flows"),
            )

    def _update_summaries(
        self, last_loaded_day: int | None, days: Sequence[int]
    ) -> None:
        """Write running totals for each day in the batch, starting from the summary for ``last_loaded_day``."""
        day = F.col("day_number")
        previous_df = (
            self.table("summary_history")
            .filter(day == last_loaded_day)
            .select(day, *SUMMARY_KEY, *SUMMARY_TOTALS)
        )
        daily_totals_df = summary_totals(
            self.table("daily_flows").filter(day.isin(days)), day
        )
        cumulative_df = (
            previous_df.unionByName(daily_totals_df)
            .withColumnRenamed("day_number", "added_on")
            .withColumn("day_number", F.explode(F.lit(list(days))))
            .filter(F.col("added_on") <= day)
            .groupBy(day, *SUMMARY_KEY)
            .agg(
                F.sum(
                    F.when(F.col("added_on") == day, F.col("flow_count")).otherwise(0)
                ).alias("flows_added"),
                *(F.sum(name).alias(name) for name in SUMMARY_TOTALS),
            )
        )
        history_df = reload_table(
            _with_load_day(with_mean_duration(cumulative_df)),
            self._qualified("summary_history"),
        )
        reload_table(
            history_df.filter(day == days[-1]), self._qualified("current_summary")
        )

    def _mark_complete(self, stats: Mapping[int, Row], days: Sequence[int]) -> None:
        loads_df = create_small_dataframe(
            self.spark, (stats[day].asDict() for day in days), COMPLETED_LOADS
        )
        append_to_table(
            with_audit_timestamp(_with_load_day(loads_df), "completed_at"),
            self._qualified("completed_loads"),
        )


def _day_number() -> Column:
    return time_bucket_index("received_at", DAY).cast("int").alias("day_number")


def _with_load_day(df: DataFrame) -> DataFrame:
    return df.withColumn("load_day", F.date_from_unix_date("day_number"))


def _collect_delivery_stats(records: DataFrame) -> dict[int, Row]:
    """Return each day's ``date``, plus its record count and flow ID checksum for change detection."""
    checksum = F.sum(F.hash("flow_id").cast("long")).alias("id_checksum")
    stats_df = records.groupBy(_day_number()).agg(
        F.count("*").alias("records"), checksum
    )
    dated_stats_df = stats_df.withColumn(
        "date", F.date_from_unix_date("day_number").cast("string")
    )
    return {row.day_number: row for row in dated_stats_df.collect()}


def _prepare_flows_for_days(records: DataFrame, days: Sequence[int]) -> DataFrame:
    """Prepare the valid flows for ``days``, which must be ascending. The range filter is pushed down to the scan."""
    micros_per_day = DAY * MICROS_PER_SECOND
    start = max(days[0] * micros_per_day, ~MAX_TIMESTAMP_MICROS)
    end = min((days[-1] + 1) * micros_per_day - 1, MAX_TIMESTAMP_MICROS)
    in_range = F.col("received_at").between(
        F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
    )
    batch_df = records.filter(in_range & _day_number().isin(days))
    flows = fill_missing_text(
        fill_missing_numbers(valid_flows(batch_df).distinct()), ["attack_cat"]
    )
    return with_audit_timestamp(
        _with_load_day(flows.select("*", _day_number())), "loaded_at"
    )
