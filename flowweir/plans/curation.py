"""Curate a CSV delivery into the data lake, and run the daily pipeline that loads it into the warehouse."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import LoadMismatchError
from flowweir.functions.flows import in_split, is_attack
from flowweir.functions.numeric import zero_if_null
from flowweir.operators.cleaning import (
    count_row_occurrences,
    fill_missing,
    select_existing_columns,
    with_audit_timestamp,
)
from flowweir.operators.features import derive_features, feature
from flowweir.operators.quality import QualityReport, quality_counts, report_quality
from flowweir.plans.loading import load_flow_table, rebuild_summary
from flowweir.plans.retry import Retry
from flowweir.reports import deliveries
from flowweir.schema import CURATED_LAKE, SPLITS
from flowweir.sources.delivery import Delivery, read_delivery
from flowweir.sources.lake import overwrite_lake, read_parquet_folder
from flowweir.sources.storage import cached, require_safe_to_overwrite
from flowweir.sources.warehouse import replace_table

log = logging.getLogger(__name__)

LAKE_COLUMNS = tuple(CURATED_LAKE.names)
DAILY_RETRY = Retry(retries=2)
REPORTED_TYPES = 20


@dataclass(frozen=True)
class CurationResult:
    """The data written to the lake and the metrics of the curation run."""

    lake: DataFrame
    quality: QualityReport
    rows_per_split: Mapping[str, int]
    duplicates_removed: int
    attacks: int
    attack_types: Mapping[str, int]

    @property
    def rows(self) -> int:
        """The expected number of rows in the lake."""
        return sum(self.rows_per_split.values())

    @property
    def attack_pct(self) -> float | None:
        """The percentage of flows that are attacks, or None if there are no flows."""
        return 100 * self.attacks / self.rows if self.rows else None


def curate(flows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Fill missing values in validated flows, derive features, and add the same ``load_timestamp`` to every row."""
    return with_audit_timestamp(
        derive_features(fill_missing(flows)), "load_timestamp", loaded_at
    )


def curate_files(
    spark: SparkSession, train_path: str, test_path: str, lake_path: str
) -> CurationResult:
    """Build the curated lake from a train and a test CSV file."""
    return curate_delivery(read_delivery(spark, train_path, test_path), lake_path)


def curate_delivery(
    delivery: Delivery, lake_path: str, lake_columns: Sequence[str] = LAKE_COLUMNS
) -> CurationResult:
    """Deduplicate and validate a delivery, then overwrite the lake. The input is parsed and shuffled only once.

    Raises ``DataQualityError`` before anything is written if a flow violates a quality rule.
    """
    require_safe_to_overwrite(delivery.spark, lake_path, delivery.lines)
    with cached(count_row_occurrences(delivery.flows()).drop("other_fields")) as flows:
        run_metrics, attack_types = _collect_run_metrics(flows)
        quality_report = report_quality(run_metrics)
        quality_report.enforce()
        curation = CurationResult(
            lake=overwrite_lake(
                select_existing_columns(curate(flows), lake_columns), lake_path
            ),
            quality=quality_report,
            rows_per_split={
                split: run_metrics[split] for split in SPLITS if run_metrics[split]
            },
            duplicates_removed=run_metrics.read - quality_report.flows_checked,
            attacks=run_metrics.attacks,
            attack_types=attack_types,
        )
    log.info(
        "curated %s after removing %d duplicates",
        curation.rows_per_split,
        curation.duplicates_removed,
    )
    log.info(
        "attack rate %s%%; most frequent types %s",
        curation.attack_pct,
        curation.attack_types,
    )
    return curation


def _collect_run_metrics(flows: DataFrame) -> tuple[Row, dict[str, int]]:
    """Compute the run's counts and the most frequent attack types in a single pass over the flows."""
    counts_df = flows.groupBy(feature("attack_type")).agg(
        *quality_counts(),
        *(F.count_if(in_split(split)).alias(split) for split in SPLITS),
        F.sum("copies").alias("read"),
        F.count_if(is_attack()).alias("attacks"),
    )
    with cached(counts_df):
        run_metrics = counts_df.agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in counts_df.columns[1:])
        ).first()
        ranked_df = counts_df.select("attack_type", "flows_checked").orderBy(
            F.desc("flows_checked"), "attack_type"
        )
        return run_metrics, dict(ranked_df.take(REPORTED_TYPES))


def verify_lake(curation: CurationResult, lake_path: str) -> None:
    """Re-read the lake and raise ``LoadMismatchError`` unless each split has the expected row count."""
    lake_df = read_parquet_folder(
        curation.lake.sparkSession, lake_path, curation.lake.schema
    )
    actual_counts = dict(lake_df.groupBy("dataset_split").count().collect())
    if actual_counts != curation.rows_per_split:
        raise LoadMismatchError(
            f"the lake holds {actual_counts} in place of {curation.rows_per_split}"
        )


def run_daily_curation(
    delivery: Delivery,
    lake_path: str,
    flow_table: str,
    summary_table: str,
    retry: Retry = DAILY_RETRY,
) -> DataFrame:
    """Curate a delivery, verify the lake, reload the warehouse from it, and return the rebuilt summary.

    Every stage fully overwrites its output, so an interrupted run is safe to restart.
    A missing file or a failed data quality check aborts the run before anything is written.
    """
    delivery.require_splits()
    curation = retry.run(curate_delivery, delivery, lake_path)
    retry.run(verify_lake, curation, lake_path)
    retry.run(load_flow_table, delivery.spark, lake_path, flow_table, curation.rows)
    return retry.run(rebuild_summary, delivery.spark, flow_table, summary_table)


def record_damaged_lines(delivery: Delivery, table: str) -> DataFrame:
    """Replace a table with the delivery's malformed lines and their raw text, for the supplier to fix."""
    return replace_table(deliveries.damaged_lines(delivery), table)
