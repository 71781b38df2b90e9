"""Model training queries. Each returns an empty DataFrame if there are too few flows or classes to fit a model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.functions.flows import in_split, is_attack
from flowweir.ml.linear_model import COEFFICIENT_SCHEMA
from flowweir.ml.unsupervised import cluster_behaviours
from flowweir.plans import anomalies, baseline, loading, training, trees, tuning
from flowweir.queries.common import (
    empty_if_rejected,
    read_distinct_flows,
    read_model_flows,
    make_temp_run_log,
    make_temp_table_name,
)
from flowweir.schema import (
    BASELINE_FEATURES,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    MODEL_FEATURES,
    SPLITS,
    STRING,
    columns,
)
from flowweir.sources.delivery import read_landed_delivery
from flowweir.sources.storage import new_temp_path
from flowweir.sources.warehouse import replace_table

SCORED_TEST_SPLIT = columns(
    flow_id=BIGINT, label=INT, probability=DOUBLE, prediction=INT
)


def _load_flow_table(spark: SparkSession, data_dir: str) -> str:
    flow_table = make_temp_table_name(spark, "flows")
    loading.reload_flows(
        read_model_flows(spark, data_dir).filter(in_split(*SPLITS)), flow_table
    )
    return flow_table


@empty_if_rejected(
    columns(
        flow_id=BIGINT, label=INT, subset=STRING, probability=DOUBLE, prediction=INT
    )
)
def train_intrusion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic regression classifier, and return the scored fit and validation flows."""
    flow_table = _load_flow_table(spark, data_dir)
    return training.train_classifier(
        spark, flow_table, new_temp_path(spark, "model")
    ).scored


@empty_if_rejected(training.RUN_REPORT)
def tracked_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return the sample counts and metrics logged for the run."""
    return training.run_tracked_training(
        spark,
        _load_flow_table(spark, data_dir),
        new_temp_path(spark, "model"),
        make_temp_run_log(spark),
        retry=replace(training.TRAINING_RETRY, delay=0),
    )


@empty_if_rejected(COEFFICIENT_SCHEMA)
def classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the classifier on the full train split and return its scaling parameters and coefficients."""
    return training.refit_classifier(
        read_model_flows(spark, data_dir), new_temp_path(spark, "model")
    ).coefficient_table(spark)


@empty_if_rejected(tuning.TUNING_REPORT)
def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation ROC AUCs for five regularisation strengths, marking the selected one."""
    return tuning.tune_regularization(
        read_model_flows(spark, data_dir),
        new_temp_path(spark, "model"),
        make_temp_run_log(spark),
    )


@empty_if_rejected(
    columns(flow_id=BIGINT, label=INT, subset=STRING, probability=DOUBLE)
)
def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline on five unscaled features and return the scored fit and holdout flows."""
    feature_table = make_temp_table_name(spark, "features")
    flows = read_distinct_flows(spark, data_dir, *BASELINE_FEATURES, "label")
    replace_table(flows.filter(F.col("label").isNotNull()), feature_table)
    return baseline.train_baseline(
        spark, feature_table, make_temp_run_log(spark), key="flow_id"
    ).scored


@empty_if_rejected(baseline.CHAIN_REPORT)
def baseline_chain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline pipeline, from CSV ingestion to logging the holdout ROC AUC, and return its metrics."""
    return baseline.run_baseline_chain(
        read_landed_delivery(spark, data_dir),
        new_temp_path(spark, "features"),
        make_temp_table_name(spark, "features"),
        make_temp_run_log(spark),
    )


@empty_if_rejected(SCORED_TEST_SPLIT)
def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return the scored test split."""
    flows = read_model_flows(spark, data_dir)
    return trees.train_ensemble(
        flows,
        trees.random_forest(),
        new_temp_path(spark, "model"),
        make_temp_run_log(spark),
    )


@empty_if_rejected(SCORED_TEST_SPLIT)
def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return the scored test split."""
    flows = read_model_flows(spark, data_dir)
    return trees.train_ensemble(
        flows,
        trees.boosted_trees(),
        new_temp_path(spark, "model"),
        make_temp_run_log(spark),
    )


@empty_if_rejected(
    columns(flow_id=BIGINT, category=STRING, predicted=STRING, confidence=DOUBLE)
)
def train_attack_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass classifier and return the true and predicted category of each test split attack."""
    flows = read_model_flows(spark, data_dir, "attack_cat")
    return trees.train_category_classifier(
        flows, new_temp_path(spark, "model"), make_temp_run_log(spark)
    )


@empty_if_rejected(columns(flow_id=BIGINT, cluster_id=INT, distance=DOUBLE))
def cluster_attack_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attack flows into ten clusters without using their attack categories."""
    return cluster_behaviours(
        read_distinct_flows(spark, data_dir, "label", *MODEL_FEATURES).filter(
            is_attack()
        )
    )


@empty_if_rejected(
    columns(
        flow_id=BIGINT,
        dataset_split=STRING,
        label=INT,
        anomaly_score=DOUBLE,
        threshold=DOUBLE,
        flagged=BOOLEAN,
    )
)
def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score train and test flows with an anomaly detector fitted only on normal training traffic."""
    return anomalies.detect_anomalies(
        read_model_flows(spark, data_dir), new_temp_path(spark, "model")
    )
