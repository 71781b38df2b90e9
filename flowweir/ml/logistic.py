"""L2-regularised logistic regression, fitted with Newton's method over distributed aggregates.

Flow features are few but extremely heavy-tailed. On such data, a first-order solver like MLlib's needs
fifty to several hundred passes and can stop short of the optimum. Newton's method needs about ten
passes. In each pass, tasks compute a partial loss, gradient and Hessian, which Spark then sums.
Any number of models, such as a whole cross-validation grid, share the same passes.

The loss of an extreme outlier has a sharp bend that the local Hessian does not capture, so a step can be thousands of
times too long. Tasks therefore also evaluate these bends along the step, which allows a line search in a single pass.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.ml.linear_model import LinearModel, Term
from flowweir.ml.samples import (
    Scaling,
    balanced_weights,
    compute_sample_statistics,
    require_both_labels,
)
from flowweir.schema import LABELS, MODEL_FEATURES
from flowweir.sources.storage import cached

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
# A fit converges when the predicted decrease from the next step is below this fraction of the objective.
TOLERANCE = 1e-11
# One outlier can dominate a feature's curvature and make every predicted decrease negligible. Each step then cuts that
# curvature to about a third, so convergence also requires every curvature to keep this fraction of its previous value.
STEADY = 0.9
# A sample's loss can bend sharply within a step that changes its margin by more than this.
SHARP_MOVE = 4.0
# The step fractions that the line search evaluates, and the largest fraction allowed when backtracking.
STEP_SHARES = np.geomspace(2.0**-32, 1.0, 513)
LONGEST_RETRY = 0.9

NO_PRIOR = LinearModel(0.0, ())


@dataclass(frozen=True)
class Objective:
    """The objective of one fit: half the squared L2 norm of the weights, plus ``c`` times the weighted log loss.

    The intercept is not penalised. Samples whose ``fold`` is ``held_out_fold`` are excluded. With a ``prior``
    model, the weights are regularised towards that model's weights instead of zero.
    """

    scaling: Scaling
    class_weights: Mapping[int, float] = field(
        default_factory=lambda: dict.fromkeys(LABELS, 1.0)
    )
    c: float = 1.0
    held_out_fold: int | None = None
    prior: LinearModel = NO_PRIOR


class _OptimizerState:
    """The Newton solver state for one fit. The last coefficient is the intercept."""

    def __init__(self, objective: Objective, features: Sequence[str]):
        self.features = features
        self.held_out_fold = objective.held_out_fold
        self.centers = np.array([objective.scaling.centers[name] for name in features])
        self.spreads = np.array([objective.scaling.spreads[name] for name in features])
        self.class_weights = np.array(
            [objective.class_weights[label] for label in LABELS]
        )
        self.penalty = np.append(np.full(len(features), 1 / objective.c), 0.0)
        self.anchor = np.append(
            [objective.prior.slope(name) for name in features] * self.spreads, 0.0
        )
        self.best, self.step = np.zeros_like(self.penalty), np.zeros_like(self.penalty)
        self.best_value, self.slope, self.curvatures = (
            np.inf,
            np.zeros_like(self.best),
            np.zeros_like(self.best),
        )
        self.stretch = np.ones_like(self.best)
        self.finished = False

    def advance(self, sums: np.ndarray, bends: np.ndarray | None = None) -> None:
        """Given the sums at ``best + step``, accept the step and compute the next, or backtrack if it overshot.

        With ``bends``, backtracking shortens the step to the estimated minimum; otherwise it halves the step.
        If an outlier stalls a weight, that weight's step doubles each iteration until its gradient changes sign.
        """
        if not np.isfinite(sums).all():
            raise OverflowError(
                "the features are too large to fit a model in double precision"
            )
        candidate = self.best + self.step
        (loss,), loss_gradient, loss_hessian = np.split(sums, [1, 1 + len(candidate)])
        objective_value = loss + self.penalty @ (candidate - self.anchor) ** 2 / 2
        gradient = loss_gradient + self.penalty * (candidate - self.anchor)
        is_expanded = self.stretch > 1
        if (
            objective_value > self.best_value * (1 + TOLERANCE)
            or (gradient * self.slope < 0)[is_expanded].any()
        ):
            self.step *= (
                1 / self.stretch
                if is_expanded.any()
                else self._share_to_keep(gradient, bends)
            )
            self.stretch[:] = 1
            return
        loss_hessian = loss_hessian.reshape(len(candidate), -1)
        hessian = loss_hessian + np.diag(self.penalty)
        # Precondition the system to a unit diagonal, since unscaled byte counts would dominate the other entries.
        # An all-zero feature is excluded, which keeps its weight at exactly 0.
        scale = (np.diag(loss_hessian) > 0) / np.sqrt(np.diag(hessian))
        self.step = (
            -scale
            * np.linalg.lstsq(
                hessian * np.outer(scale, scale), gradient * scale, rcond=None
            )[0]
        )
        within_tolerance = -gradient @ self.step <= TOLERANCE * objective_value
        is_stalled = np.diag(hessian) < STEADY * self.curvatures
        self.stretch = np.where(within_tolerance & is_stalled, 2 * self.stretch, 1.0)
        self.step *= self.stretch
        self.best, self.best_value, self.slope, self.curvatures = (
            candidate,
            objective_value,
            gradient,
            np.diag(hessian),
        )
        self.finished = within_tolerance and not is_stalled.any()

    def _share_to_keep(
        self, end_gradient: np.ndarray, bends: np.ndarray | None
    ) -> float:
        """Estimate the step fraction at which the directional derivative is 0.

        ``bends`` is its increase due to outliers at each of ``STEP_SHARES``. The rest is assumed to grow linearly.
        """
        if bends is None:
            return 0.5
        start_slope = self.slope @ self.step
        end_slope = end_gradient @ self.step
        slopes = (
            start_slope
            + bends
            + STEP_SHARES * max(end_slope - start_slope - bends[-1], 0.0)
        )
        return min(np.interp(0.0, slopes, STEP_SHARES), LONGEST_RETRY)

    def model(self) -> LinearModel:
        """Return the best model found so far."""
        *weights, intercept = (
            self.best + self.step if self.finished else self.best
        ).tolist()
        terms = map(
            Term, self.features, self.centers.tolist(), self.spreads.tolist(), weights
        )
        return LinearModel(intercept, tuple(terms))


def fit_models(
    samples: DataFrame,
    objectives: Sequence[Objective],
    features: Sequence[str] = MODEL_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> list[LinearModel]:
    """Fit one model per objective. The samples are read once and cached in packed form across iterations."""
    states = [_OptimizerState(objective, features) for objective in objectives]
    active = states
    with cached(_pack_samples(samples, features)) as blocks:
        for _ in range(max_iterations):
            for index, sums, bends in _loss_sums(blocks, active).collect():
                active[index].advance(sums.toArray(), bends.toArray())
            active = [state for state in active if not state.finished]
            if not active:
                break
        else:
            log.warning(
                "%d of %d fits did not converge in %d iterations",
                len(active),
                len(states),
                max_iterations,
            )
    return [state.model() for state in states]


def _pack_samples(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pack each Arrow batch of samples into one binary ``block`` of doubles: labels, folds, then each feature.

    Serializing individual rows to Python costs several times more than aggregating them, so it is done only once.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.array(
                [column.to_numpy() for column in batch.columns], dtype=float
            )
            yield pa.record_batch({"block": [block.tobytes()]})

    fold = F.col("fold") if "fold" in samples.columns else F.lit(0)
    return samples.select("label", fold.alias("fold"), *features).mapInArrow(
        pack_batches, "block binary"
    )


def _loss_sums(blocks: DataFrame, states: Sequence[_OptimizerState]) -> DataFrame:
    """Aggregate ``sums`` (loss, gradient and Hessian at ``best + step``) and the line search ``bends`` per fit.

    Fits that differ only in their penalty share the work of filtering, standardising and weighting the samples.
    """
    num_fits = len(states)
    num_coefs = len(states[0].best)
    fit_groups = defaultdict(list)
    for index, state in enumerate(states):
        preprocessing_key = (
            state.held_out_fold,
            tuple(state.centers),
            tuple(state.spreads),
            tuple(state.class_weights),
        )
        fit_groups[preprocessing_key].append((index, state.best, state.step))

    # These closures reference only constants from this package, so executors need only NumPy and Arrow.
    def compute_sums(
        coefs: np.ndarray, signed_features: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        margins = coefs @ signed_features
        odds = np.exp(-np.abs(margins))
        loss = weights @ (np.maximum(-margins, 0) + np.log1p(odds))
        residuals = weights * np.where(margins < 0, 1, odds) / (1 + odds)
        hessian = (
            signed_features * (weights * odds / (1 + odds) ** 2)
        ) @ signed_features.T
        return np.concatenate([[loss], -(signed_features @ residuals), hessian.ravel()])

    def compute_slope_increases(
        margins: np.ndarray, deltas: np.ndarray, fractions: np.ndarray | float
    ) -> np.ndarray:
        return deltas * (
            np.exp(-np.logaddexp(0, margins))
            - np.exp(-np.logaddexp(0, margins + fractions * deltas))
        )

    def compute_bends(
        coefs: np.ndarray,
        step: np.ndarray,
        signed_features: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        deltas = step @ signed_features
        outliers = np.flatnonzero(np.abs(deltas) > SHARP_MOVE)
        margins = coefs @ signed_features[:, outliers]
        deltas = deltas[outliers]
        weights = weights[outliers]
        has_bend = compute_slope_increases(margins, deltas, 1.0) > 1
        return (
            compute_slope_increases(
                margins[has_bend], deltas[has_bend], STEP_SHARES[:, None]
            )
            @ weights[has_bend]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_fits, 1 + num_coefs + num_coefs**2))
        bends = np.zeros((num_fits, len(STEP_SHARES)))
        for block in (block for batch in batches for block in batch["block"]):
            (labels, folds), values = np.split(
                np.frombuffer(block.as_buffer()).reshape(num_coefs + 1, -1), [2]
            )
            for (
                held_out_fold,
                centers,
                spreads,
                class_weights,
            ), fits in fit_groups.items():
                train_mask = folds != (held_out_fold or -1)
                train_labels = labels[train_mask].astype(int)
                signs = 2.0 * train_labels - 1
                weights = np.take(class_weights, train_labels)
                signed_features = np.tile(signs, (num_coefs, 1))
                for row, feature, center, spread in zip(
                    signed_features,
                    values.compress(train_mask, axis=1),
                    centers,
                    spreads,
                ):
                    row *= (feature - center) / spread
                for index, coefs, step in fits:
                    sums[index] += compute_sums(coefs + step, signed_features, weights)
                    bends[index] += compute_bends(coefs, step, signed_features, weights)
        yield pa.record_batch(
            {"fit": range(num_fits), "sums": list(sums), "bends": list(bends)}
        )

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "fit bigint, sums array<double>, bends array<double>"
    )
    return partial_sums.groupBy("fit").agg(
        *(Summarizer.sum(array_to_vector(F.col(name))) for name in ("sums", "bends"))
    )


def fit_balanced(
    samples: DataFrame,
    min_samples: int = 1,
    c: float = 1.0,
    prior: LinearModel = NO_PRIOR,
) -> tuple[LinearModel, dict[int, int]]:
    """Fit the intrusion classifier with standardised features and balanced class weights.

    Returns the model and the sample count per label. Raises ``InsufficientSamplesError`` if a label has too few.
    """
    with cached(samples.select("label", *MODEL_FEATURES)) as inputs:
        scaling, label_counts = compute_sample_statistics(inputs)
        require_both_labels(label_counts, min_samples)
        objective = Objective(scaling, balanced_weights(label_counts), c, prior=prior)
        return fit_models(inputs, [objective])[0], label_counts
