"""Streaming scoring with automatic model retraining on feature drift."""

import logging
import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowweir.errors import InsufficientSamplesError
from flowweir.ml.linear_model import MODEL_SCHEMA, LinearModel
from flowweir.ml.logistic import fit_balanced
from flowweir.ml.samples import (
    count_labels,
    select_labelled_samples,
    require_both_labels,
)
from flowweir.operators.reviews import latest_valid_reviews
from flowweir.reports.drift import (
    DECILE_PROFILE,
    PSI_DRIFT_THRESHOLD,
    compare_with_profile,
    decile_profile,
)
from flowweir.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    MODEL_FEATURES,
    STRING,
    TIMESTAMP,
    columns,
)
from flowweir.sources.batch_table import BATCH_ID
from flowweir.sources.tables import create_small_dataframe
from flowweir.streaming.job import Period, StreamJob

log = logging.getLogger(__name__)

# Significance level: the probability that a check reports sampling noise as drift.
FALSE_ALARM_RATE = 0.001
# Retraining uses the current model as a prior worth about this many reviewed flows, so a few cannot dominate the fit.
LIVE_MODEL_FLOWS = 1_000
# Loss curvature contributed by one flow near the decision boundary, along a standardised feature.
CURVATURE_PER_FLOW = 0.25

LIVE_SCORES = columns(
    day=DATE,
    flow_id=BIGINT,
    received_at=TIMESTAMP,
    model_id=BIGINT,
    probability=DOUBLE,
    prediction=INT,
)
# Each check covers the flows from first_batch onwards; days lists the dates on which they were received.
DRIFT_CHECKS = columns(
    feature=STRING,
    flows=BIGINT,
    psi=DOUBLE,
    drifted=BOOLEAN,
    first_batch=BIGINT,
    days=ArrayType(STRING),
)


class SelfRetrainingScorer(StreamJob):
    """Scores each flow once, using the model that is active when it arrives.

    The first batch sets the baseline profile that later batches are compared with. A feature has drifted if its
    population stability index (PSI) is high and the shift is statistically significant for the sample size. If the
    PSI is high but the shift is not significant, the flows are rechecked with the next batch, so small batches
    accumulate. A sample with no drift and at least twice the baseline's flows becomes the new baseline, so a small
    first batch does not limit sensitivity for long.

    On drift, the active model is retrained on all ingested flows that analysts have reviewed by then, using the
    reviewed labels and excluding withdrawn flows. The new model applies from the next batch, and the drifted traffic
    becomes the baseline. If either class has fewer than ``min_samples`` such flows, the model and baseline are kept
    and the next check retries. ``read_reviews`` is called on each attempt to pick up the latest reviews.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        first_model: LinearModel,
        read_reviews: Callable[[], DataFrame],
        first_new_id: int = 1,
        min_samples: int = 20,
    ):
        super().__init__(spark, job_dir)
        self.first_model = first_model
        self.read_reviews = read_reviews
        self.first_new_id = first_new_id
        self.min_samples = min_samples
        self.flows = self._flow_ledger(*MODEL_FEATURES)
        self.scores = self._log("scores", LIVE_SCORES, "day")
        self.models = self._log("models", MODEL_SCHEMA)
        self.profiles = self._log("profiles", DECILE_PROFILE)
        self.checks = self._log("drift_checks", DRIFT_CHECKS)

    def select(self, flows: DataFrame) -> DataFrame:
        return flows.select(*self.flows.columns)

    def live_model(self, batch_id: int | None = None) -> LinearModel:
        """Return the active model for the given batch, or for the next batch by default."""
        record = self.models.latest(before=batch_id).first()
        return self.first_model if record is None else LinearModel.from_record(record)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self.live_model(batch_id)
        new_flows = self.flows.admit(batch_df, batch_id)
        arrival_period = Period.of(new_flows, "received_at")
        if not arrival_period.days:
            return
        self.scores.append(
            model.score(new_flows, "day", "flow_id", "received_at"), batch_id
        )

        baseline = self.profiles.latest(before=batch_id).collect()
        if not baseline:
            self.profiles.append(decile_profile(new_flows), batch_id)
            return
        checked_flows, drift_results = self._check(baseline, arrival_period, batch_id)
        if any(result["drifted"] for result in drift_results):
            should_update_baseline = self._retrain(model, arrival_period, batch_id)
        else:
            should_update_baseline = (
                drift_results[0]["flows"] >= 2 * baseline[0].base_flows
            )
        if should_update_baseline:
            self.profiles.append(decile_profile(checked_flows), batch_id)

    def _check(
        self, baseline: list[Row], arrival_period: Period, batch_id: int
    ) -> tuple[DataFrame, list[dict]]:
        """Log per-feature drift results for this batch plus prior inconclusive ones; return the flows and results."""
        first_batch, days = batch_id, arrival_period.days
        previous_results = (
            self.checks.batch(batch_id - 1)
            .filter(F.col(BATCH_ID) > baseline[0].batch_id)
            .collect()
        )
        if any(row.psi > PSI_DRIFT_THRESHOLD for row in previous_results) and not any(
            row.drifted for row in previous_results
        ):
            first_batch, days = previous_results[0].first_batch, days.union(
                previous_results[0].days
            )
        flows = self.flows.table.history(days).filter(F.col(BATCH_ID) >= first_batch)

        drift_metrics = compare_with_profile(
            flows,
            create_small_dataframe(
                self.spark, map(Row.asDict, baseline), DECILE_PROFILE
            ),
        )
        drift_results = [
            row.asDict() | {"first_batch": first_batch, "days": sorted(days)}
            for row in drift_metrics.collect()
        ]
        for result in drift_results:
            result["drifted"] &= result["gap"] > _ks_critical_value(
                result["flows"], baseline[0].base_flows
            )
        self.checks.append(
            create_small_dataframe(self.spark, drift_results, DRIFT_CHECKS), batch_id
        )
        return flows, drift_results

    def _retrain(
        self, current_model: LinearModel, arrival_period: Period, batch_id: int
    ) -> bool:
        """Train and store a new model, and return whether there were enough labelled samples to do so."""
        reviews = self.read_reviews().filter(
            F.col("reviewed_at") <= F.timestamp_micros(F.lit(arrival_period.last))
        )
        labels = (
            latest_valid_reviews(reviews)
            .filter(~F.col("withdrawn"))
            .select("flow_id", "label")
        )
        try:
            # Fail fast on too few reviews, before reading any flows.
            require_both_labels(count_labels(labels), self.min_samples)
            samples = select_labelled_samples(
                self.flows.records().join(labels, "flow_id")
            )
            fitted_model, _ = fit_balanced(
                samples,
                self.min_samples,
                1 / (LIVE_MODEL_FLOWS * CURVATURE_PER_FLOW),
                current_model,
            )
        except InsufficientSamplesError as exc:
            log.warning("batch %d: traffic has drifted, but %s", batch_id, exc)
            return False
        new_model = replace(
            fitted_model,
            model_id=max(current_model.model_id + 1, self.first_new_id),
            model_name="retrained_on_drift",
        )
        self.models.append(
            create_small_dataframe(self.spark, [new_model.to_record()], MODEL_SCHEMA),
            batch_id,
        )
        log.info(
            "batch %d: traffic has drifted; model %d takes over",
            batch_id,
            new_model.model_id,
        )
        return True

    def result(self) -> DataFrame:
        return self.scores.history().drop("day")


def _ks_critical_value(sample_size: int, baseline_size: int) -> float:
    """Return the two-sample Kolmogorov-Smirnov critical value, Bonferroni-corrected for the number of features."""
    return math.sqrt(
        math.log(2 * len(MODEL_FEATURES) / FALSE_ALARM_RATE)
        * (1 / sample_size + 1 / baseline_size)
        / 2
    )
