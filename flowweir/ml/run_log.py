"""Append-only log of training runs, in the schema that ``reports.runs`` uses to compare them."""

import logging
import secrets
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.sources import storage
from flowweir.sources.tables import TABLES, read_table, create_small_dataframe

log = logging.getLogger(__name__)


def now() -> datetime:
    """Return the current UTC time, for run timestamps."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """A finished training run. Parameters are stored as strings; an undefined metric may be None.

    The id and end time are set at construction, so logging the run again produces the same rows.
    """

    experiment: str
    name: str
    started_at: datetime
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    run_id: int = field(default_factory=lambda: secrets.randbits(62))
    ended_at: datetime = field(default_factory=now)

    def head(self) -> dict:
        """Return the run's ``training_runs`` record."""
        return {
            "run_id": self.run_id,
            "experiment": self.experiment,
            "run_name": self.name,
            "run_status": "FINISHED",
            "started_at": self.started_at,
            "ended_at": self.ended_at,
        }

    def entries(self) -> Iterator[dict]:
        """Yield a ``run_entries`` record for each parameter and metric."""
        params = (
            ("param", name, {"text_value": str(value)})
            for name, value in self.params.items()
        )
        metrics = (
            ("metric", name, {"number_value": value})
            for name, value in self.metrics.items()
        )
        common_fields = {"run_id": self.run_id, "logged_at": self.ended_at}
        for entry_id, (kind, name, value) in enumerate(
            [*params, *metrics], self.run_id
        ):
            yield {
                "entry_id": entry_id,
                "entry_kind": kind,
                "entry_name": name,
                **value,
                **common_fields,
            }


@dataclass(frozen=True)
class RunLog:
    """A run log stored as ``training_runs`` and ``run_entries`` tables in one folder."""

    spark: SparkSession
    folder: str

    def append(self, *runs: Run) -> None:
        """Append finished runs, skipping any that are already stored, and log their ids.

        Entries are written first, so a failure never leaves a finished run without its entries.
        """
        existing_ids = self._stored_ids([run.run_id for run in runs])
        new_runs = [run for run in runs if run.run_id not in existing_ids]
        entry_records = [entry for run in new_runs for entry in run.entries()]
        run_records = [run.head() for run in new_runs]
        for name, records in (
            ("run_entries", entry_records),
            ("training_runs", run_records),
        ):
            create_small_dataframe(self.spark, records, TABLES[name]).write.parquet(
                f"{self.folder}/{name}.parquet", mode="append"
            )
        for run in runs:
            log.info("logged %s as run %d of %s", run.name, run.run_id, run.experiment)

    def _stored_ids(self, run_ids: list[int]) -> set[int]:
        if not storage.exists(self.spark, f"{self.folder}/training_runs.parquet"):
            return set()
        return {
            row.run_id
            for row in self.runs()
            .select("run_id")
            .filter(F.col("run_id").isin(run_ids))
            .collect()
        }

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        return read_table(self.spark, self.folder, "training_runs")

    def entries(self) -> DataFrame:
        """Return all recorded parameters and metrics."""
        return read_table(self.spark, self.folder, "run_entries")
