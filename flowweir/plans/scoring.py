"""Batch scoring, evaluation and champion/challenger promotion of saved models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from flowweir.errors import InsufficientSamplesError
from flowweir.functions.flows import in_split, is_labelled
from flowweir.ml import metrics
from flowweir.ml.linear_model import LinearModel, compute_margins_per_model
from flowweir.ml.logistic import fit_balanced
from flowweir.ml.registry import ModelRegistry, load_current_model
from flowweir.ml.run_log import Run, RunLog, now
from flowweir.ml.samples import select_labelled_samples
from flowweir.ml.unsupervised import AnomalyDetector
from flowweir.plans.trees import score_with_ensemble
from flowweir.schema import BIGINT, BOOLEAN, DOUBLE, STRING, columns
from flowweir.sources import storage
from flowweir.sources.lake import get_parquet_columns
from flowweir.sources.tables import create_small_dataframe
from flowweir.sources.warehouse import replace_table

EVALUATION_REPORT = columns(
    model_id=BIGINT,
    model_name=STRING,
    **dict.fromkeys(metrics.OUTCOMES, BIGINT),
    **dict.fromkeys(("accuracy", "f1", "auc"), DOUBLE),
)
ABLATION_REPORT = columns(feature=STRING, auc_full=DOUBLE, auc_without=DOUBLE)
PROMOTION_REPORT = columns(
    champion_id=BIGINT,
    train_flows=BIGINT,
    test_flows=BIGINT,
    champion_auc=DOUBLE,
    challenger_auc=DOUBLE,
    promoted=BOOLEAN,
)


def score_flows(
    flows: DataFrame, model: LinearModel, score_table: str, key: str = "flow_id"
) -> DataFrame:
    """Score the flows, overwrite ``score_table`` and return the written rows.

    Rows are deduplicated after scoring, so only the scores are shuffled rather than every feature column.
    """
    return replace_table(model.score(flows, key).distinct(), score_table)


def score_with_stored_model(
    flows: DataFrame, model_path: str, score_table: str, key: str = "flow_id"
) -> DataFrame:
    """Like ``score_flows``, but load a registry's current model or any supported saved model from ``model_path``."""
    spark = flows.sparkSession
    if storage.exists(spark, f"{model_path}/metadata"):
        scored = score_with_ensemble(flows, PipelineModel.load(model_path), key)
    elif "threshold" in get_parquet_columns(spark, model_path):
        scored = AnomalyDetector.load(spark, model_path).score(flows, key)
    else:
        scored = load_current_model(spark, model_path).score(flows, key)
    return replace_table(scored.distinct(), score_table)


def _evaluate_on_test_split(
    flows: DataFrame, models: Sequence[LinearModel]
) -> Mapping[int, Row]:
    """Compute test metrics in a single scan, keyed by model index. Empty if there are no labelled test flows."""
    test = flows.filter(in_split("test") & is_labelled())
    scored = compute_margins_per_model(test, models, "label")
    metrics_df = metrics.evaluate(
        scored, ["variant"], metrics.ALERT_MARGIN, banded=True, fan_out=len(models)
    )
    return {row.variant: row for row in metrics_df.collect()}


def evaluate_models(
    flows: DataFrame, models: Sequence[LinearModel], run_log: RunLog
) -> DataFrame:
    """Evaluate each model on the test split, log a run for it, and return one row per model."""
    started_at = now()
    records, runs = [], []
    for index, row in sorted(_evaluate_on_test_split(flows, models).items()):
        params = {
            "model_id": models[index].model_id,
            "model_name": models[index].model_name,
        }
        records.append(params | row.asDict())
        runs.append(
            Run(
                "saved-models",
                models[index].model_name,
                started_at,
                params,
                metrics.to_run_metrics(row),
            )
        )
    run_log.append(*runs)
    return create_small_dataframe(flows.sparkSession, records, EVALUATION_REPORT)


def feature_ablation(flows: DataFrame, model: LinearModel) -> DataFrame:
    """Compare the model's test ROC AUC with and without each feature's terms. The model is not refitted."""
    features = list(dict.fromkeys(term.feature for term in model.terms))
    test_metrics = _evaluate_on_test_split(
        flows, [model, *map(model.without, features)]
    )
    auc_by_variant = {index: row.auc for index, row in test_metrics.items()}
    records = (
        {
            "feature": name,
            "auc_full": auc_by_variant.get(0),
            "auc_without": auc_by_variant.get(index),
        }
        for index, name in enumerate(features, start=1)
    )
    return create_small_dataframe(flows.sparkSession, records, ABLATION_REPORT)


def retrain_and_promote(
    flows: DataFrame, registry: ModelRegistry, run_log: RunLog
) -> DataFrame:
    """Fit a challenger on the train split, register it as a new version, and return a one-row report.

    The challenger is promoted only if its test ROC AUC exceeds the current champion's.
    """
    started_at = now()
    champion = registry.current()
    challenger, label_counts = fit_balanced(
        select_labelled_samples(flows, split="train")
    )
    test_metrics = _evaluate_on_test_split(flows, [champion, challenger])
    if not test_metrics or test_metrics[0].auc is None:
        raise InsufficientSamplesError(
            "the test split needs flows of both labels to compare models"
        )

    aucs = {"champion_auc": test_metrics[0].auc, "challenger_auc": test_metrics[1].auc}
    params = {
        "champion_id": champion.model_id,
        "train_flows": sum(label_counts.values()),
        "test_flows": test_metrics[0].positives + test_metrics[0].negatives,
        "promoted": aucs["challenger_auc"] > aucs["champion_auc"],
    }
    registered = registry.add(challenger, params["promoted"])
    run_log.append(
        Run(
            "promotion",
            "challenger",
            started_at,
            {**params, "challenger_id": registered.model_id},
            aucs,
        )
    )
    return create_small_dataframe(
        flows.sparkSession, [{**params, **aucs}], PROMOTION_REPORT
    )
