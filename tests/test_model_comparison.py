"""Tests for multi-model evaluation: exact metrics on edge-case scores, shuffle volume and rows held per task."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from flowweir.ml import metrics
from flowweir.ml.linear_model import LinearModel, Term, compute_margins_per_model
from flowweir.ml.run_log import RunLog
from flowweir.operators import bands
from flowweir.plans import scoring
from flowweir.queries import scoring as queries
from flowweir.schema import MODEL_FEATURES
from flowweir.session import shuffle_partitions
from tests import exact
from tests.builders import flow, make_df, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8_000


def get_plan_operators(node) -> list:
    """Return the operators of an executed plan, excluding reused subtrees."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_plan_operators(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_plan_operators(node.plan())
    children = [
        nodes.apply(i)
        for nodes in (node.children(), node.subqueries())
        for i in range(nodes.size())
    ]
    return [
        node,
        *(operator for child in children for operator in get_plan_operators(child)),
    ]


@pytest.fixture
def operators(monkeypatch):
    """Return a function that finds operators by name prefix in the latest model evaluation plan."""
    evaluate, results = metrics.evaluate, []

    def evaluate_spy(*args, **kwargs):
        results.append(evaluate(*args, **kwargs))
        return results[-1]

    def find_operators(prefix: str) -> list:
        nodes = get_plan_operators(results[-1]._jdf.queryExecution().executedPlan())
        return [node for node in nodes if node.nodeName().startswith(prefix)]

    monkeypatch.setattr(metrics, "evaluate", evaluate_spy)
    return find_operators


@pytest.fixture
def counters(operators):
    """Return a function that reads a SQL metric from each operator matching a name prefix."""
    return lambda prefix, metric_name: [
        node.metrics().apply(metric_name).value() for node in operators(prefix)
    ]


def test_flows_are_read_once_and_each_score_is_shuffled_once(
    spark, medium_dir, counters
):
    flow_count = len(
        exact.filter_labelled(exact.read_distinct_flows(medium_dir), "test")
    )
    model_count = queries.evaluate_saved_models(spark, medium_dir).count()
    assert (
        flow_count
        < sum(counters("Exchange", "shuffleRecordsWritten"))
        < flow_count * (1 + model_count * 1.1)
    )
    assert len(counters("Scan", "numOutputRows")) == 1


def test_ablation_does_not_increase_rows_per_task(
    spark, medium_dir, operators, counters
):
    flow_count = len(
        exact.filter_labelled(exact.read_distinct_flows(medium_dir), "test")
    )
    assert queries.feature_ablation(spark, medium_dir).count() == len(MODEL_FEATURES)
    task_counts = [
        exchange.outputPartitioning().numPartitions()
        for exchange in operators("Exchange")
    ]
    score_count, ranking_tasks = max(
        zip(counters("Exchange", "shuffleRecordsWritten"), task_counts)
    )
    assert score_count / ranking_tasks <= flow_count / shuffle_partitions(spark)
    # The aggregate below the range shuffle runs twice (first for sampling), so its row count metric is doubled.
    *row_counts, doubled_count = sorted(counters("HashAggregate", "numOutputRows"))
    assert max(*row_counts, doubled_count / 2) <= flow_count


@pytest.mark.parametrize(
    ("partitions", "fan_out", "tasks"),
    [(8, 0, 8), (8, 12, 96), (48, 12, 200), (300, 12, 300)],
)
def test_task_count_scales_with_fan_out_without_triggering_sort_shuffle(
    spark, configure, capsys, partitions, fan_out, tasks
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    bands.partition_by_buckets(
        table(spark, "score double", [(1.0,)]), [], "score", 0.0, fan_out
    ).explain()
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("labels", "areas"),
    [((), (None, None)), ((1, None), (None, None)), ((0, 1), (1.0, 0.5))],
)
def test_ablation_auc_requires_both_classes(spark, labels, areas):
    flows = [
        flow(n, dataset_split="test", dur=n or None, label=label)
        for n, label in enumerate(labels)
    ]
    model = LinearModel(0.0, (Term("dur", 0.0, 1.0, 1.0), Term("dur", 1.0, 0.0, 2.0)))
    assert collect_sorted_rows(
        scoring.feature_ablation(make_df(spark, flows * 2), model)
    ) == [("dur", *areas)]


@pytest.mark.parametrize("count", [0, 1, 40, 6_000])
def test_score_bucketing_does_not_change_metrics(spark, count):
    rng = random.Random(4)
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e308,
    ]
    generators = {
        "spread": lambda: rng.gauss(0, 1),
        "rounded": lambda: round(rng.gauss(0, 1), 2),
        "hot": lambda: rng.choice([0.25, rng.gauss(0, 1)]),
        "narrow": lambda: 7 + rng.random() * 1e-13,
        "awkward": lambda: rng.choice([*edge_cases, rng.gauss(0, 1)]),
        "unscored": lambda: None,
        None: lambda: 3.0,
    }
    rows = [
        (group, generators[group](), rng.randrange(2))
        for group in rng.choices(list(generators), k=count)
    ]
    scored = table(
        spark, "g string, score double, label int", rows + rows[::3]
    ).repartition(3)
    unbucketed, bucketed = (
        metrics.evaluate(scored, ["g"], metrics.ALERT_MARGIN, use_buckets)
        for use_buckets in (False, True)
    )
    assert collect_sorted_rows(bucketed) == collect_sorted_rows(unbucketed)


def test_evaluates_edge_case_flows_and_models(spark, tmp_path):
    cases = [
        (1, 3.0, 1),
        (1, 3.0, 1),
        (2, None, 1),
        (3, math.nan, 0),
        (4, 2.0, 0),
        (5, 9.0, None),
        (6, 9.0, 2),
    ]
    flows = [
        flow(flow_id, dataset_split="test", dur=dur, label=label)
        for flow_id, dur, label in cases
    ]
    models = [
        LinearModel(
            -1.0,
            (Term("dur", 0.0, 0.0, 1.0), Term("no such feature", 0.0, 1.0, 5.0)),
            model_id=1,
        ),
        LinearModel(0.0, (), model_id=2),
        LinearModel(1.0, (Term("dur", 0.0, 1.0, None),), model_id=3),
    ]
    run_log = RunLog(spark, str(tmp_path))
    report = scoring.evaluate_models(
        make_df(spark, [*flows, flow(7, dataset_split=None)]), models, run_log
    )
    actual = collect_sorted_rows(report, "model_id", *metrics.OUTCOMES, "auc")
    assert actual == [(1, 1, 1, 1, 2, 0.75), (2, 2, 0, 3, 0, 0.5), (3, 2, 0, 3, 0, 0.5)]
    assert (
        collect_sorted_rows(scoring.evaluate_models(make_df(spark, flows), [], run_log))
        == []
    )


@pytest.mark.parametrize("hot", ["0.5D", "double('nan')", "NULL"])
def test_skewed_scores_are_balanced_across_partitions(spark, hot):
    df = spark.range(0, 48_000, 1, 16).selectExpr(
        "id % 2 AS g", f"if(id % 3 = 0, {hot}, id / 48000) AS score"
    )
    sizes = (
        bands.partition_by_buckets(df, ["g"], "score", 0.0)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(sizes) == 8 and max(size for _, size in sizes) < 10_000


def test_margin_and_bucketing_codegen_stays_below_jit_limit(spark, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(bands.MAX_BOUNDARIES),
        }
    )
    model = LinearModel(
        0.0, tuple(Term(name, 1.0, 2.0, 3.0) for name in MODEL_FEATURES)
    )
    scored = compute_margins_per_model(make_df(spark, [flow(1)]), [model], "label")
    bands.partition_by_buckets(scored, ["variant"], "score", 0.0).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < HUGE_METHOD_LIMIT
    )
