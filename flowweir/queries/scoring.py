"""Queries that apply and compare the saved models."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.ml.linear_model import LinearModel, load_latest_saved_model, saved_models
from flowweir.ml.registry import ModelRegistry
from flowweir.plans import scoring
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import (
    empty_if_rejected,
    read_model_flows,
    make_temp_run_log,
    make_temp_table_name,
)
from flowweir.schema import BIGINT, DOUBLE, INT, columns
from flowweir.sources.storage import new_temp_path
from flowweir.sources.tables import read_flows

_TEST_FLOWS = (
    f"(SELECT * FROM {sql.FLOWS} WHERE dataset_split = 'test' AND label IN (0, 1))"
)


@empty_if_rejected(
    columns(
        flow_id=BIGINT,
        model_id=BIGINT,
        margin=DOUBLE,
        probability=DOUBLE,
        prediction=INT,
    )
)
def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flow with the latest saved model."""
    model = load_latest_saved_model(spark, data_dir)
    return scoring.score_flows(
        read_flows(spark, data_dir), model, make_temp_table_name(spark, "scored_flows")
    )


SCORE_FLOWS_SQL = f"""
SELECT flow_id, model_id, margin, probability, if(margin > 0, 1, 0) AS prediction FROM {sql.SCORED_FLOWS}
"""


@empty_if_rejected(columns(flow_id=BIGINT, probability=DOUBLE))
def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reload the latest saved model, then score every record with it."""
    model_path = new_temp_path(spark, "model")
    load_latest_saved_model(spark, data_dir).save(spark, model_path)
    return LinearModel.load(spark, model_path).score(
        read_flows(spark, data_dir), "flow_id"
    )


MODEL_ROUNDTRIP_SQL = f"SELECT flow_id, probability FROM flow_records JOIN {sql.SCORED_FLOWS} USING (flow_id)"


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the test split."""
    return scoring.evaluate_models(
        read_model_flows(spark, data_dir),
        saved_models(spark, data_dir),
        make_temp_run_log(spark),
    )


_MARGINS = f"""(SELECT model.id AS model_id, model.name AS model_name, label, {sql.MARGIN} AS score
    FROM (SELECT *, unnest({sql.MODELS}) AS model FROM {_TEST_FLOWS}))"""
EVALUATE_SAVED_MODELS_SQL = f"""
SELECT model_id, model_name, {sql.confusion("score > 0")}, (tp + tn) / count(*) AS accuracy, {sql.F1} AS f1,
    {sql.AUC} AS auc
FROM {sql.with_midrank(_MARGINS, "model_id")}
GROUP BY 1, 2
"""


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved models and return the metrics written to the run log."""
    log = make_temp_run_log(spark)
    scoring.evaluate_models(
        read_model_flows(spark, data_dir), saved_models(spark, data_dir), log
    )
    metrics_df = (
        log.entries().filter("entry_kind = 'metric'").join(log.runs(), "run_id")
    )
    return metrics_df.select("run_name", "run_status", "entry_name", "number_value")


RUN_LOG_SQL = f"""
SELECT model_name AS run_name, 'FINISHED' AS run_status,
    unnest(['test_accuracy', 'test_precision', 'test_recall', 'test_f1', 'roc_auc']) AS entry_name,
    unnest([accuracy, {sql.ratio_or_zero("tp", "tp + fp")}, {sql.ratio_or_zero("tp", "tp + fn")}, f1, auc])
        AS number_value
FROM ({EVALUATE_SAVED_MODELS_SQL})
"""


@empty_if_rejected(scoring.ABLATION_REPORT)
def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest saved model's test AUC with and without each feature."""
    return scoring.feature_ablation(
        read_model_flows(spark, data_dir), load_latest_saved_model(spark, data_dir)
    )


_ABLATED = f"""(
    SELECT dropped, label, model.intercept
        + coalesce(list_sum([{sql.CONTRIBUTION} FOR t IN model.terms IF t.feature IS DISTINCT FROM dropped]), 0)
        AS score
    FROM (SELECT *, unnest(list_append(list_distinct([t.feature FOR t IN model.terms]), NULL)) AS dropped
        FROM (SELECT *, unnest({sql.MODELS}[:1]) AS model FROM {_TEST_FLOWS})))"""
FEATURE_ABLATION_SQL = f"""
WITH area AS (SELECT dropped, {sql.AUC} AS auc FROM {sql.with_midrank(_ABLATED, "dropped")} GROUP BY dropped)
SELECT feature, (SELECT auc FROM area WHERE dropped IS NULL) AS auc_full,
    (SELECT auc FROM area WHERE dropped = feature) AS auc_without
FROM (SELECT DISTINCT t.feature FROM (SELECT unnest({sql.MODELS}[1].terms) AS t))
"""


@empty_if_rejected(scoring.PROMOTION_REPORT)
def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the classifier, promote it if it beats the latest saved model on the test split, and report the result."""
    registry = ModelRegistry(spark, new_temp_path(spark, "registry"))
    registry.adopt(saved_models(spark, data_dir))
    return scoring.retrain_and_promote(
        read_model_flows(spark, data_dir), registry, make_temp_run_log(spark)
    )
