"""Shared components for streaming jobs: query startup, checkpoint recovery and deduplication across batches."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowweir.errors import InputRefused
from flowweir.functions.clock import add_seconds, utc_date
from flowweir.schema import DATE, FLOW_RECORDS, columns, types_of
from flowweir.sources import storage
from flowweir.sources.batch_table import BatchLog, StateTable


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables in one directory and resume from it on restart."""

    # Names of the input tables, in the order their streams are passed to the job.
    inputs = ("flow_records",)

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark, self.folder = spark, job_dir

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. These filters and projections are pushed down to the scan."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent, as a batch can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '5 minutes', or with ``availableNow`` if omitted."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        # Without the checkpoint, batch IDs would restart at 0 and overwrite existing batches.
        if not storage.exists(self.spark, checkpoint_dir) and storage.glob_paths(
            self.spark, f"{self.folder}/*"
        ):
            raise InputRefused(
                f"{self.folder} is not empty but has no checkpoint; start in a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.select(*streams)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _log(
        self, name: str, schema: StructType, partition_col: str | None = None
    ) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema, partition_col)

    def _state(self, name: str, schema: StructType, partition_col: str) -> StateTable:
        return StateTable(self.spark, f"{self.folder}/{name}", schema, partition_col)

    def _flow_ledger(self, *extra_cols: str) -> "Ledger":
        schema = columns(
            **types_of(FLOW_RECORDS, "flow_id", "received_at", *extra_cols)
        )
        return Ledger(
            self.spark,
            f"{self.folder}/admitted_flows",
            schema,
            "flow_id",
            "received_at",
        )


@dataclass(frozen=True)
class Period:
    """The UTC dates covered by a set of rows, and their minimum and maximum timestamps in epoch microseconds."""

    days: frozenset[str]
    first: int | None
    last: int | None

    @classmethod
    def of(cls, df: DataFrame, time_col: str, margin: int = 0) -> "Period":
        """Compute the period covered by a timestamp column, padded by ``margin`` seconds on both sides."""
        lower_bound = add_seconds(time_col, -margin)
        upper_bound = add_seconds(time_col, margin)
        bounds = df.select(
            F.explode(
                F.sequence(
                    F.unix_date(utc_date(lower_bound)),
                    F.unix_date(utc_date(upper_bound)),
                )
            ).alias("day"),
            F.unix_micros(lower_bound).alias("first"),
            F.unix_micros(upper_bound).alias("last"),
        )
        distinct_days = F.collect_set(F.date_from_unix_date("day")).cast(
            "array<string>"
        )
        days, first, last = bounds.agg(
            distinct_days, F.min("first"), F.max("last")
        ).first()
        return cls(frozenset(days), first, last)

    def covers(self, time_col: str) -> Column:
        """Return a range predicate for this period, which Parquet statistics can resolve for most files."""
        return F.col(time_col).between(
            F.timestamp_micros(F.lit(self.first)), F.timestamp_micros(F.lit(self.last))
        )


class Ledger:
    """Deduplication store for the records a job has ingested, partitioned by UTC arrival ``day``.

    Duplicates share an arrival timestamp, so each batch is checked only against stored records from its own period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        time_col: str,
    ):
        self.columns = schema.names
        self.key = key
        self.time = time_col
        self.table = BatchLog(spark, path, columns(day=DATE, **types_of(schema)), "day")

    def first_arrivals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct records of a batch that did not appear in any earlier batch."""
        return (
            self._unseen(batch_df, Period.of(batch_df, self.time), batch_id)
            if batch_id
            else batch_df.distinct()
        )

    def record(self, new_records: DataFrame, batch_id: int) -> None:
        """Append a batch's deduplicated records, storing only the ledger's columns."""
        self.table.append(new_records.withColumn("day", utc_date(self.time)), batch_id)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch, append its new records and return them as read back from storage."""
        records = batch_df.select(*self.columns)
        if batch_id == 0:
            self.record(records.distinct(), batch_id)
            return self.table.batch(batch_id)
        period = Period.of(records, self.time)
        self.record(self._unseen(records, period, batch_id), batch_id)
        return self.table.batch(batch_id, period.days)

    def _unseen(self, batch_df: DataFrame, period: Period, batch_id: int) -> DataFrame:
        return batch_df.distinct().join(
            self.during(period, before=batch_id).select(self.key), self.key, "left_anti"
        )

    def during(self, period: Period, before: int | None = None) -> DataFrame:
        """Return the stored records that arrived within a period."""
        return self.table.history(period.days, before=before).filter(
            period.covers(self.time)
        )

    def records(self) -> DataFrame:
        """Return all stored records."""
        return self.table.history().select(*self.columns)
