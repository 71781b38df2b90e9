"""Grid search over the classifier's regularisation strength using stratified k-fold cross-validation."""

from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowweir.ml import metrics
from flowweir.ml.linear_model import LinearModel, compute_margins_per_model
from flowweir.ml.logistic import Objective, fit_models
from flowweir.ml.run_log import Run, RunLog, now
from flowweir.ml.samples import (
    Scaling,
    balanced_weights,
    select_labelled_samples,
    require_both_labels,
)
from flowweir.operators.splitting import StratifiedSampler, fold_sizes
from flowweir.schema import BIGINT, BOOLEAN, DOUBLE, INT, columns
from flowweir.sources.storage import cached
from flowweir.sources.tables import create_small_dataframe

FOLDS = 5
INVERSE_STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0)

TUNING_REPORT = columns(
    c=DOUBLE,
    fold=INT,
    flows=BIGINT,
    fold_flows=BIGINT,
    auc=DOUBLE,
    mean_auc=DOUBLE,
    chosen=BOOLEAN,
)


class GridCell(NamedTuple):
    """A candidate ``c`` and its held-out fold. ``fold`` is None for the model fitted on all folds."""

    c: float
    fold: int | None


def tune_regularization(
    flows: DataFrame,
    model_path: str,
    run_log: RunLog,
    key: str = "flow_id",
    candidates: Sequence[float] = INVERSE_STRENGTHS,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate each inverse regularisation strength ``c`` on the train split and save the best model.

    The saved model is fitted on the full split. Returns one row per candidate and fold, and logs one run per
    candidate. All fits, including those on the full split, share the same 10 to 20 passes over the data.
    """
    started_at = now()
    with cached(select_labelled_samples(flows, key, split="train")) as samples:
        sampler = StratifiedSampler(samples, key)
        label_counts = sampler.label_counts
        require_both_labels(label_counts, at_least=n_folds)
        folds_df = sampler.stratified_folds(n_folds)
        models = _fit_grid(folds_df, label_counts, candidates, n_folds)
        cv_metrics = _evaluate_held_out_folds(
            folds_df, {cell: model for cell, model in models.items() if cell.fold}
        )

    mean_auc = {
        c: fmean(row.auc for cell, row in cv_metrics.items() if cell.c == c)
        for c in candidates
    }
    best_c = min(candidates, key=lambda c: (-mean_auc[c], c))
    models[GridCell(best_c, None)].save(flows.sparkSession, model_path)
    runs = (
        Run(
            "regularization",
            f"c={c}",
            started_at,
            {"c": c, "folds": n_folds, "chosen": c == best_c},
            {"val_auc": auc},
        )
        for c, auc in mean_auc.items()
    )
    run_log.append(*runs)
    records = (
        {
            **cell._asdict(),
            "flows": sum(label_counts.values()),
            "fold_flows": row.positives + row.negatives,
            "auc": row.auc,
            "mean_auc": mean_auc[cell.c],
            "chosen": cell.c == best_c,
        }
        for cell, row in sorted(cv_metrics.items())
    )
    return create_small_dataframe(flows.sparkSession, records, TUNING_REPORT)


def _fit_grid(
    folds_df: DataFrame,
    label_counts: Mapping[int, int],
    candidates: Sequence[float],
    n_folds: int,
) -> dict[GridCell, LinearModel]:
    """For each candidate, fit one model per held-out fold and one on all folds, each with its own feature scaling."""
    holdouts = [None, *range(1, n_folds + 1)]
    training_sets = folds_df.withColumn("held_out", F.explode(F.lit(holdouts))).filter(
        "fold IS DISTINCT FROM held_out"
    )
    scalings = Scaling.fit_each(training_sets, "held_out")
    objectives = {}
    for fold in holdouts:
        train_counts = {
            label: count - fold_sizes(count, n_folds).get(fold, 0)
            for label, count in label_counts.items()
        }
        for c in candidates:
            objectives[GridCell(c, fold)] = Objective(
                scalings[fold], balanced_weights(train_counts), c, fold
            )
    return dict(zip(objectives, fit_models(folds_df, list(objectives.values()))))


def _evaluate_held_out_folds(
    folds_df: DataFrame, models: Mapping[GridCell, LinearModel]
) -> dict[GridCell, Row]:
    """Evaluate each model on its held-out fold."""
    cells = list(models)
    margins = compute_margins_per_model(
        folds_df, list(models.values()), "label", "fold"
    )
    held_out = margins.filter(
        F.col("fold") == F.get(F.lit([cell.fold for cell in cells]), "variant")
    )
    return {
        cells[row.variant]: row
        for row in metrics.evaluate(
            held_out, ["variant"], metrics.ALERT_MARGIN
        ).collect()
    }
