"""Test tree ensembles on held-out data and compare unsupervised models with NumPy reference results."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowweir.ml.run_log import RunLog
from flowweir.ml.unsupervised import RIDGE, AnomalyDetector
from flowweir.plans import anomalies, trees
from flowweir.queries import training as queries
from flowweir.queries.common import read_model_flows
from flowweir.schema import MODEL_FEATURES
from tests import exact
from tests.builders import to_pandas_by_flow_id, flow, collect_sorted_rows, write_tables
from tests.odd_data import generate_edge_case_tables


def get_logged_metrics(run_log):
    return dict(
        collect_sorted_rows(
            run_log.entries().where("entry_kind = 'metric'"),
            "entry_name",
            "number_value",
        )
    )


def standardise_log_features(flows, fit_mask):
    logs = np.log1p(flows[list(MODEL_FEATURES)].clip(lower=0))
    return (logs - logs[fit_mask].mean()) / logs[fit_mask].std(ddof=0).where(
        logs[fit_mask].nunique() > 1, 1
    )


@pytest.mark.parametrize(
    ("learner", "least_area"),
    [(trees.random_forest, 0.86), (trees.boosted_trees, 0.87)],
)
def test_ensemble_meets_minimum_holdout_auc_and_can_be_reloaded(
    spark, medium_dir, tmp_path, learner, least_area
):
    flows = read_model_flows(spark, medium_dir)
    run_log = RunLog(spark, f"{tmp_path}/runs")
    scored = to_pandas_by_flow_id(
        trees.train_ensemble(flows, learner(), f"{tmp_path}/model", run_log)
    )
    assert scored.index.equals(
        exact.read_distinct_flows(medium_dir).query("dataset_split == 'test'").index
    )
    auc = exact.roc_auc(scored.label, scored.probability)
    assert auc >= least_area and get_logged_metrics(run_log)[
        "roc_auc"
    ] == pytest.approx(auc)
    rescored = PipelineModel.load(f"{tmp_path}/model").transform(
        flows.where("dataset_split = 'test'")
    )
    probabilities = rescored.select(
        "flow_id", vector_to_array(rescored.probability)[1].alias("probability")
    )
    assert to_pandas_by_flow_id(probabilities).probability.equals(scored.probability)


def test_random_forest_is_unaffected_by_row_order_and_extra_test_flows(spark, tmp_path):
    records = generate_edge_case_tables()["flow_records"]
    extra = [
        flow(50_000 + n, dataset_split="test", label=1, sbytes=10**12)
        for n in range(200)
    ]
    variants = {"plain": records, "changed": extra + records[::-1]}
    folders = [
        write_tables(tmp_path / name, flow_records=flows)
        for name, flows in variants.items()
    ]
    first, second = (
        to_pandas_by_flow_id(queries.train_random_forest(spark, folder)).probability
        for folder in folders
    )
    assert first.nunique() > 10 and first.equals(second[first.index])


def test_category_classifier_meets_minimum_accuracy_and_recall(
    spark, medium_dir, tmp_path
):
    flows = read_model_flows(spark, medium_dir, "attack_cat")
    run_log = RunLog(spark, f"{tmp_path}/runs")
    classified = to_pandas_by_flow_id(
        trees.train_category_classifier(flows, f"{tmp_path}/model", run_log)
    )
    is_correct = classified.category == classified.predicted
    logged_metrics = get_logged_metrics(run_log)
    assert (
        logged_metrics["test_accuracy"] == pytest.approx(is_correct.mean())
        and is_correct.mean() >= 0.68
    )
    assert logged_metrics["test_mean_recall"] == pytest.approx(
        is_correct.groupby(classified.category).mean().mean()
    )
    assert (
        logged_metrics["test_mean_recall"] >= 0.5
        and classified.confidence.between(1 / 9, 1).all()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.train_random_forest,
        queries.train_boosted_trees,
        queries.train_attack_type_classifier,
        queries.cluster_attack_flows,
        queries.anomaly_scores,
    ],
)
def test_identical_features_produce_identical_predictions(spark, tmp_path, query):
    features = {"dur": float("nan"), "sbytes": None, "sload": float("inf")}
    splits = ("train", "train", "test")
    categories = ("DoS", "DoS", "Worms", "Worms")
    flows = [
        flow(n, label=n % 2, dataset_split=splits[n % 3], attack_cat=categories[n % 4])
        | features
        for n in range(12)
    ]
    predictions = query(spark, write_tables(tmp_path, flow_records=flows))
    assert (
        predictions.drop("flow_id", "label", "category", "dataset_split")
        .dropna()
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_clusters_are_compact_and_centroid_distances_match_numpy(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    clustered = to_pandas_by_flow_id(queries.cluster_attack_flows(spark, data_dir))
    attacks = exact.read_distinct_flows(data_dir).query("label == 1")
    points = standardise_log_features(attacks, attacks.label == 1)
    centroids = points.groupby(clustered.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(10))
    assert clustered.distance.to_numpy() == pytest.approx(
        distances[range(len(points)), clustered.cluster_id], abs=1e-9
    )
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    assert (clustered.distance**2).sum() <= (
        0.4 if folder == "medium_dir" else 0.5
    ) * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_anomaly_scores_are_distances_from_normal_training_flows(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    scored = to_pandas_by_flow_id(
        anomalies.detect_anomalies(read_model_flows(spark, data_dir), str(tmp_path))
    )
    flows = exact.read_distinct_flows(data_dir).query(
        "dataset_split in ('train', 'test')"
    )
    fit_mask = (flows.dataset_split == "train") & (flows.label == 0)
    points = np.arcsinh(standardise_log_features(flows, fit_mask).to_numpy())
    precision = np.linalg.inv(
        points[fit_mask].T @ points[fit_mask] / fit_mask.sum()
        + RIDGE * np.eye(len(MODEL_FEATURES))
    )
    assert scored.anomaly_score.to_numpy() == pytest.approx(
        np.sqrt((points @ precision * points).sum(axis=1))
    )
    assert (
        scored.flagged[fit_mask].mean()
        <= 0.05
        <= (scored.anomaly_score >= scored.threshold)[fit_mask].mean()
    )
    rescored = to_pandas_by_flow_id(
        AnomalyDetector.load(spark, str(tmp_path)).score(
            read_model_flows(spark, data_dir), "flow_id"
        )
    )
    assert rescored.loc[scored.index].equals(scored[rescored.columns])


def test_anomaly_scores_detect_attacks_without_training_on_them(spark, medium_dir):
    scored = to_pandas_by_flow_id(queries.anomaly_scores(spark, medium_dir)).query(
        "dataset_split == 'test'"
    )
    assert exact.roc_auc(scored.label, scored.anomaly_score) >= 0.7


def test_anomaly_score_increases_with_flow_size_and_flags_outliers(spark, medium_dir):
    normal_flows = read_model_flows(spark, medium_dir).where(
        "dataset_split = 'train' AND label = 0"
    )
    large_flows = normal_flows.withColumn(
        "sbytes", F.explode(F.lit([10**9, 10**11, 10**13, 10**15]))
    )
    scored = (
        AnomalyDetector.fit(normal_flows)
        .score(large_flows, "flow_id", "sbytes")
        .toPandas()
    )
    assert (
        np.diff(scored.pivot(index="flow_id", columns="sbytes", values="anomaly_score"))
        > 0
    ).all()
    assert scored.flagged[scored.sbytes == 10**15].all()
