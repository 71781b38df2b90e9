"""Tests for logistic regression against NumPy reference fits, and for the training jobs."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flowweir.errors import MissingInputError, InsufficientSamplesError
from flowweir.ml import logistic
from flowweir.ml.linear_model import LinearModel, Term
from flowweir.ml.logistic import Objective, fit_models
from flowweir.ml.registry import ModelRegistry
from flowweir.ml.run_log import Run, RunLog, now
from flowweir.ml.samples import Scaling, balanced_weights, select_labelled_samples
from flowweir.operators.splitting import StratifiedSampler
from flowweir.plans import baseline, loading, scoring, training, tuning
from flowweir.plans.retry import Retry
from flowweir.queries import scoring as scoring_queries, training as queries
from flowweir.queries.common import read_model_flows
from flowweir.queries.samples import random_split, stratified_split
from flowweir.reports.runs import compare_runs
from flowweir.schema import BASELINE_FEATURES, MODEL_FEATURES
from flowweir.sources.delivery import read_landed_delivery, read_delivery_folder
from tests import exact
from tests.builders import (
    to_pandas_by_flow_id,
    fail_on_call,
    flow,
    make_df,
    collect_sorted_rows,
    table,
    write_csv,
    write_tables,
)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run_log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "runs"))


def make_separable_flows(count=40):
    splits = ("train", "train", "test", "test")
    return [
        flow(n, label=n % 2, sttl=60 + n % 2 * 150 + n, dataset_split=splits[n % 4])
        for n in range(count)
    ]


def make_heavy_tailed_flows(spark):
    # Synthetic data: two gigabyte-scale outliers, plus typical flows that each represent 300 rows.
    rng = np.random.default_rng(5)
    labels = np.arange(2_000) % 2
    copies = np.full(2_000, 300)
    packets = np.ceil(rng.lognormal(2, 1.5, (2_000, 2)))
    byte_counts = np.round(
        packets * rng.uniform(100, 1_000, (2_000, 2)) * (1 + labels[:, None] / 2)
    )
    packets[:2] = rng.integers(1_000_000, 4_000_000, (2, 2))
    byte_counts[:2], labels[:2], copies[:2] = 1_400 * packets[:2], 0, 1
    schema = "kind long, spkts double, dpkts double, sbytes double, dbytes double, label int, copies int"
    columns = np.arange(2_000), *packets.T, *byte_counts.T, labels, copies
    return table(spark, schema, zip(*(column.tolist() for column in columns)))


def replicate_flows(flows):
    first_id = F.col("kind") * 1_000
    return flows.withColumn(
        "flow_id", F.explode(F.sequence(first_id, first_id + F.col("copies") - 1))
    )


def test_scaling_uses_population_stddev_and_round_trips_through_storage(
    spark, tmp_path
):
    samples = table(spark, "a double, b double", [(1.0, 0.1), (3.0, 0.1)] * 3)
    scaling = Scaling.fit(samples, ["a", "b"])
    assert (
        set(collect_sorted_rows(scaling.apply(samples))) == {(-1, 0), (1, 0)}
        and scaling.spreads["b"] == 1
    )
    scaling.save(spark, str(tmp_path))
    assert Scaling.load(spark, str(tmp_path)) == scaling
    assert balanced_weights({0: 3, 1: 1}) == {0: 2 / 3, 1: 2}


def test_classifier_matches_reference_on_fit_subset(spark, data_dir):
    scored = to_pandas_by_flow_id(queries.train_intrusion_classifier(spark, data_dir))
    flows = exact.filter_labelled(exact.read_distinct_flows(data_dir), "train")
    assert scored.index.equals(flows.index) and (
        scored.subset == "validation"
    ).sum() == math.ceil(len(flows) / 5)
    assert scored.subset.equals(
        to_pandas_by_flow_id(stratified_split(spark, data_dir)).subset
    )
    margins = exact.fit_balanced_classifier(flows[scored.subset == "fit"])(flows)
    assert scored.probability.to_numpy() == pytest.approx(
        exact.sigmoid(margins), abs=1e-6
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_baseline_matches_reference_on_unscaled_features(spark, data_dir):
    scored = to_pandas_by_flow_id(queries.train_baseline_model(spark, data_dir))
    flows = exact.read_distinct_flows(data_dir).query("label in (0, 1)")
    assert scored.index.equals(flows.index) and (
        scored.subset == "holdout"
    ).sum() == math.ceil(3 * len(flows) / 10)
    assert scored.subset.equals(
        to_pandas_by_flow_id(random_split(spark, data_dir)).subset
    )
    inputs = flows[list(BASELINE_FEATURES)].to_numpy()
    fit_mask = (scored.subset == "fit").to_numpy()
    params = exact.fit_logistic_regression(
        inputs[fit_mask], flows.label.to_numpy()[fit_mask], np.ones(fit_mask.sum())
    )
    assert scored.probability.to_numpy() == pytest.approx(
        exact.sigmoid(inputs @ params[:-1] + params[-1]), abs=1e-5
    )


@pytest.mark.parametrize("outlier", [1e12, 1e18])
def test_fit_converges_with_extreme_outlier_and_constant_feature(spark, outlier):
    rows = [
        *((float(n % 50), 4e9, int(n % 50 + n % 7 * 5 > 40)) for n in range(350)),
        (outlier, 4e9, 1),
    ]
    features = ["sbytes", "dbytes"]
    samples = table(spark, "sbytes double, dbytes double, label int", rows).coalesce(1)
    (model,) = fit_models(
        samples, [Objective(Scaling.unscaled(features))], features, 200
    )
    values, _, labels = map(np.array, zip(*rows))
    slope, intercept = exact.fit_logistic_regression(
        values[:-1, None], labels[:-1], np.ones(350)
    )
    probabilities = [row.probability for row in model.score(samples).collect()]
    assert probabilities == pytest.approx(
        exact.sigmoid(slope * values + intercept), abs=1e-4
    )


@pytest.mark.parametrize("outlier", [1e13, 1e15, 1e18])
def test_optimizer_reaches_minimum_loss_with_outlier_in_any_feature(small_dir, outlier):
    flows = exact.read_distinct_flows(small_dir).query("label in (0, 1)")
    inliers = flows[list(BASELINE_FEATURES)].to_numpy()
    labels = flows.label.to_numpy()

    def compute_loss_sums(inputs, labels, params):
        design = (
            np.column_stack([inputs, np.ones(len(inputs))]) * (2 * labels - 1)[:, None]
        )
        p_correct = exact.sigmoid(design @ params)
        p_incorrect = exact.sigmoid(-design @ params)
        hessian = (design.T * p_correct * p_incorrect) @ design
        return np.concatenate(
            [
                [np.logaddexp(0, -design @ params).sum()],
                -p_incorrect @ design,
                hessian.ravel(),
            ]
        )

    unconstrained_params = exact.fit_logistic_regression(
        inliers, labels, np.ones(len(labels))
    )
    for feature_mask, label in itertools.product(
        np.eye(len(BASELINE_FEATURES)), (0, 1)
    ):
        # The outlier adds no loss at the optimum. If the feature's weight would misclassify it, that weight is 0.
        masked_inputs = (
            inliers
            if (unconstrained_params[:-1] @ feature_mask > 0) == label
            else inliers * (1 - feature_mask)
        )
        min_loss = compute_loss_sums(
            masked_inputs,
            labels,
            exact.fit_logistic_regression(masked_inputs, labels, np.ones(len(labels))),
        )[0]
        samples = np.vstack([inliers, outlier * feature_mask]), np.append(labels, label)
        optimizer = logistic._OptimizerState(
            Objective(Scaling.unscaled(BASELINE_FEATURES)), BASELINE_FEATURES
        )
        for _ in itertools.takewhile(
            lambda _: not optimizer.finished, range(baseline.MAX_ITERATIONS)
        ):
            optimizer.advance(
                compute_loss_sums(*samples, optimizer.best + optimizer.step)
            )
        assert optimizer.finished and compute_loss_sums(
            *samples, optimizer.best + optimizer.step
        )[0] == pytest.approx(min_loss, rel=1e-4)


def test_fit_converges_in_few_passes_on_heavy_tailed_data(spark, monkeypatch):
    flows = make_heavy_tailed_flows(spark)
    features = ["spkts", "dpkts", "sbytes", "dbytes"]
    passes = fail_on_call(monkeypatch, logistic, "_loss_sums")
    (model,) = fit_models(
        replicate_flows(flows), [Objective(Scaling.unscaled(features))], features, 20
    )
    assert len(passes) <= 12
    flows_pdf = flows.toPandas()
    inputs = flows_pdf[features].to_numpy()
    params = exact.fit_logistic_regression(
        inputs, flows_pdf.label.to_numpy(), flows_pdf.copies.to_numpy()
    )
    probabilities = [row.probability for row in model.score(flows).collect()]
    assert probabilities == pytest.approx(
        exact.sigmoid(inputs @ params[:-1] + params[-1]), abs=1e-5
    )


def test_fit_reads_each_sample_once(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    samples = table(
        spark,
        "dur double, label int",
        [(float(n % 9), int(n % 9 + n % 4 > 5)) for n in range(90)],
    )
    fit_models(
        samples.mapInArrow(count_rows, samples.schema),
        [Objective(Scaling.unscaled(["dur"]))],
        ["dur"],
    )
    assert rows_read.value == 90


def test_published_coefficients_are_fitted_on_full_train_split(spark, data_dir):
    terms = (
        queries.classifier_coefficients(spark, data_dir).toPandas().set_index("term")
    )
    flows = exact.filter_labelled(exact.read_distinct_flows(data_dir), "train")
    features = terms.loc[list(MODEL_FEATURES)]
    inputs = flows[list(MODEL_FEATURES)]
    margins = (
        inputs - features.center
    ) / features.spread @ features.coefficient + terms.coefficient["intercept"]
    assert margins.to_numpy() == pytest.approx(
        exact.fit_balanced_classifier(flows)(flows), rel=1e-5, abs=1e-5
    )
    assert features.center.to_numpy() == pytest.approx(inputs.mean().to_numpy())
    assert (features.coefficient[inputs.nunique() == 1] == 0).all()


def test_tracked_metrics_match_scored_flows(spark, medium_dir):
    (metrics,) = queries.tracked_training_run(spark, medium_dir).collect()
    scored = to_pandas_by_flow_id(queries.train_intrusion_classifier(spark, medium_dir))
    train = scored[scored.subset == "fit"]
    validation = scored[scored.subset == "validation"]
    assert (metrics.train_samples, metrics.val_samples) == (len(train), len(validation))
    assert (metrics.total_samples, metrics.attack_samples) == (
        len(scored),
        scored.label.sum(),
    )
    assert [metrics.tn, metrics.fp, metrics.fn, metrics.tp] == list(
        validation.groupby(["label", "prediction"]).size()
    )
    assert metrics.train_accuracy == pytest.approx(
        (train.label == train.prediction).mean()
    )
    assert metrics.val_auc == pytest.approx(
        exact.roc_auc(validation.label, validation.probability)
    )
    assert metrics.val_auc >= 0.73


def test_only_finished_runs_are_appended_to_run_log(
    spark, namespace, tmp_path, run_log, monkeypatch
):
    def run():
        model_path = str(tmp_path / "model")
        return training.run_tracked_training(
            spark, f"{namespace}.flows", model_path, run_log, retry=Retry(1, delay=0)
        )

    loading.reload_flows(make_df(spark, make_separable_flows()), f"{namespace}.flows")
    fail_on_call(monkeypatch, training, "measure_training", 1, 3, 4)
    run()
    with pytest.raises(OSError, match="simulated"):
        run()
    run()
    comparison = compare_runs(run_log.runs(), run_log.entries())
    assert (
        collect_sorted_rows(comparison, "run_status", "total_samples", "val_auc")
        == [("FINISHED", 20, 1.0)] * 2
    )
    assert collect_sorted_rows(run_log.entries().groupBy("entry_kind").count()) == [
        ("metric", 12),
        ("param", 18),
    ]

    loading.reload_flows(
        make_df(spark, [flow(1, dataset_split="test")]), f"{namespace}.flows"
    )
    with pytest.raises(InsufficientSamplesError, match="no train rows"):
        run()


def test_failed_log_write_leaves_no_finished_run(run_log, monkeypatch):
    fail_on_call(monkeypatch, DataFrameWriter, "parquet", 2)
    with pytest.raises(OSError, match="simulated"):
        run_log.append(Run("trial", "stopped", now(), {"model": "a"}, {"roc_auc": 0.5}))
    run_log.append(Run("trial", "done", now(), {"model": "b"}, {"roc_auc": None}))
    assert collect_sorted_rows(
        compare_runs(run_log.runs(), run_log.entries()), "model_type", "roc_auc"
    ) == [("b", None)]


def test_retried_run_logging_is_idempotent(
    spark, namespace, tmp_path, run_log, monkeypatch
):
    def append_then_fail_once(log, *runs):
        monkeypatch.undo()
        log.append(*runs)
        if not attempts:
            attempts.append(runs)
            raise OSError("simulated outage")

    attempts, flow_table = [], f"{namespace}.flows"
    loading.reload_flows(make_df(spark, make_separable_flows()), flow_table)
    monkeypatch.setattr(RunLog, "append", append_then_fail_once)
    report = training.run_tracked_training(
        spark, flow_table, f"{tmp_path}/model", run_log, Retry(1, delay=0)
    )
    assert attempts and collect_sorted_rows(
        run_log.runs(), "run_id"
    ) == collect_sorted_rows(report, "run_id")
    assert run_log.entries().count() == 15


def test_validation_split_without_flow_ids_is_independent_of_order_and_partitioning(
    spark, namespace, tmp_path
):
    flows = [flow(None, label=n % 2, sttl=n % 2 * 20 + n % 70) for n in range(200)]
    validation_margins = []
    for input_df in (
        make_df(spark, flows).coalesce(1),
        make_df(spark, flows[::-1]).repartition(5),
    ):
        loading.reload_flows(input_df, f"{namespace}.flows")
        scored = training.train_classifier(
            spark, f"{namespace}.flows", f"{tmp_path}/model"
        ).scored
        validation_margins.append(
            to_pandas_by_flow_id(scored.where("subset = 'validation'")).margin.to_dict()
        )
    assert len(validation_margins[0]) == 40 and validation_margins[0] == pytest.approx(
        validation_margins[1]
    )


def test_baseline_chain_excludes_samples_whose_label_overflows_int32(
    spark, tmp_path, namespace, run_log
):
    labels = [n % 2 for n in range(38)] + ["Inf", "1.9"] + ["3000000000", "-1e30"] * 5
    write_csv(
        tmp_path / "flows.csv",
        "dur,label",
        *(f"{n},{label}" for n, label in enumerate(labels)),
    )
    delivery = read_delivery_folder(spark, str(tmp_path))
    metrics = baseline.run_baseline_chain(
        delivery, f"{tmp_path}/features", f"{namespace}.features", run_log
    )
    assert collect_sorted_rows(
        metrics, "feature_rows", "attack_samples", "fit_samples", "holdout_samples"
    ) == [(50, 20, 28, 12)]


def test_baseline_chain_can_be_rerun(
    spark, medium_dir, tmp_path, namespace, run_log, monkeypatch
):
    def run():
        delivery = read_landed_delivery(spark, medium_dir)
        return baseline.run_baseline_chain(
            delivery, f"{tmp_path}/features", f"{namespace}.features", run_log
        ).first()

    fail_on_call(monkeypatch, baseline, "publish_features", 2)
    first_result = run()
    with pytest.raises(OSError, match="simulated"):
        run()
    assert run() == first_result and first_result.roc_auc >= 0.63
    assert first_result.holdout_samples == math.ceil(
        3 * (first_result.fit_samples + first_result.holdout_samples) / 10
    )
    logged_runs = collect_sorted_rows(
        compare_runs(run_log.runs(), run_log.entries()), "model_type", "roc_auc"
    )
    assert logged_runs == [("logistic_regression", first_result.roc_auc)] * 2


def test_single_class_holdout_logs_zero_auc(spark, namespace, run_log):
    keys = table(spark, "row_id long, label int", [(1, 0), (2, 0), (3, 0)])
    fit_key = collect_sorted_rows(
        StratifiedSampler(keys, "row_id").random_split().where("subset = 'fit'")
    )[0][0]
    flows = make_df(spark, [flow(key, label=int(key == fit_key)) for key in (1, 2, 3)])
    flows.write.saveAsTable(f"{namespace}.features")
    assert (
        baseline.train_baseline(
            spark, f"{namespace}.features", run_log, "flow_id"
        ).roc_auc
        == 0
    )


def test_cross_validation_matches_per_fold_reference_fits(
    spark, odd_dir, tmp_path, run_log
):
    flows = read_model_flows(spark, odd_dir)
    report = tuning.tune_regularization(flows, f"{tmp_path}/model", run_log).toPandas()
    samples = select_labelled_samples(flows, "flow_id", split="train")
    folds_pdf = to_pandas_by_flow_id(
        StratifiedSampler(samples, "flow_id").stratified_folds(5)
    )
    assert len(report) == 25 and run_log.runs().count() == 5
    for cv_result in report.itertuples():
        held_out = folds_pdf[folds_pdf.fold == cv_result.fold]
        margins = exact.fit_balanced_classifier(
            folds_pdf[folds_pdf.fold != cv_result.fold], cv_result.c
        )(held_out)
        assert (cv_result.flows, cv_result.fold_flows) == (
            len(folds_pdf),
            len(held_out),
        )
        assert cv_result.auc == pytest.approx(exact.roc_auc(held_out.label, margins))
    best_c = report.groupby("c").auc.mean().idxmax()
    assert set(report.c[report.chosen]) == {best_c}
    saved_model_scores = to_pandas_by_flow_id(
        LinearModel.load(spark, f"{tmp_path}/model").score(samples, "flow_id")
    )
    assert saved_model_scores.margin.to_numpy() == pytest.approx(
        exact.fit_balanced_classifier(folds_pdf, best_c)(folds_pdf), abs=1e-6
    )


def test_cross_validation_converges_in_few_passes_on_heavy_tailed_data(
    spark, tmp_path, run_log, monkeypatch
):
    flows = replicate_flows(make_heavy_tailed_flows(spark)).withColumn(
        "dataset_split", F.lit("train")
    )
    flows = flows.withColumns(
        {name: F.lit(0.0) for name in MODEL_FEATURES if name not in flows.columns}
    )
    passes = fail_on_call(monkeypatch, logistic, "_loss_sums", 30)
    assert tuning.tune_regularization(flows, f"{tmp_path}/model", run_log).count() == 25
    assert len(passes) <= 20


def test_models_fitted_together_match_independent_fits(spark):
    rows = [(float(n % 9), int(n % 9 + n % 4 > 5), 1 + n // 45) for n in range(90)]
    samples = table(spark, "dur double, label int, fold int", rows).repartitionByRange(
        2, "fold"
    )
    unscaled = Scaling.unscaled(["dur"])
    scaled = Scaling({"dur": 4.0}, {"dur": 2.5})
    objectives = [
        Objective(unscaled, held_out_fold=1),
        Objective(unscaled, held_out_fold=2),
        Objective(scaled, held_out_fold=1),
        Objective(unscaled, {0: 1.0, 1: 3.0}, held_out_fold=1),
        Objective(unscaled, c=0.01, held_out_fold=1),
    ]
    for objective, model in zip(
        objectives, fit_models(samples, objectives, ["dur"]), strict=True
    ):
        values, labels, _ = map(
            np.array, zip(*(row for row in rows if row[2] != objective.held_out_fold))
        )
        inputs = (
            values[:, None] - objective.scaling.centers["dur"]
        ) / objective.scaling.spreads["dur"]
        params = exact.fit_logistic_regression(
            inputs,
            labels,
            np.vectorize(objective.class_weights.get)(labels),
            objective.c,
        )
        assert [model.terms[0].weight, model.intercept] == pytest.approx(
            params, abs=1e-6
        )


def test_challenger_is_evaluated_on_test_split(spark, medium_dir):
    (result,) = scoring_queries.retrain_and_promote(spark, medium_dir).collect()
    flows = exact.read_distinct_flows(medium_dir)
    train = exact.filter_labelled(flows, "train")
    test = exact.filter_labelled(flows, "test")
    champion = scoring_queries.evaluate_saved_models(spark, medium_dir).first()
    assert (result.champion_id, result.champion_auc) == (
        champion.model_id,
        champion.auc,
    )
    assert (result.train_flows, result.test_flows) == (len(train), len(test))
    assert result.challenger_auc == pytest.approx(
        exact.roc_auc(test.label, exact.fit_balanced_classifier(train)(test))
    )
    assert result.promoted == (result.challenger_auc > result.champion_auc)


def test_only_better_model_is_promoted_and_all_versions_are_retained(
    spark, tmp_path, run_log, monkeypatch
):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    flows = make_df(spark, make_separable_flows())
    with pytest.raises(MissingInputError):
        registry.current()
    inverted_model = LinearModel(0.0, (Term("sttl", 0.0, 1.0, -1.0),), model_id=3)
    registry.adopt([inverted_model, LinearModel(0.0, (), model_id=7)])

    fail_on_call(monkeypatch, ModelRegistry, "_append", 1)
    with pytest.raises(OSError, match="simulated"):
        scoring.retrain_and_promote(flows, registry, run_log)
    assert registry.current() == inverted_model
    assert [
        scoring.retrain_and_promote(flows, registry, run_log).first().promoted
        for _ in range(2)
    ] == [True, False]
    assert registry.current().model_id == 8
    assert (
        collect_sorted_rows(registry.versions(), "model_id") == [(3,), (7,), (8,), (9,)]
        and run_log.runs().count() == 2
    )


@pytest.mark.parametrize(
    ("query", "attacks"),
    [
        (queries.train_intrusion_classifier, 1),
        (queries.tracked_training_run, 1),
        (queries.tune_regularization, 4),
        (queries.train_attack_type_classifier, 4),
        (queries.classifier_coefficients, 0),
        (queries.train_baseline_model, 0),
        (queries.train_random_forest, 0),
    ],
)
def test_returns_no_rows_with_insufficient_attack_samples(
    spark, tmp_path, query, attacks
):
    flows = [flow(n, label=int(n < attacks), attack_cat="DoS") for n in range(12)]
    assert query(spark, write_tables(tmp_path, flow_records=flows)).collect() == []
