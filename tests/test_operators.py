"""Compare distributed operators with plain Python reference results on multi-partition DataFrames."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowweir.ml import metrics
from flowweir.operators import graph, ordered, splitting
from flowweir.operators.joins import Salting, salted_lookup_join
from flowweir.sources.batch_table import BatchLog
from tests.builders import fail_on_call, collect_sorted_rows, table
from tests.exact import roc_auc

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), i, rng.choice([None, -2, 1, 5]))
        for i in range(400)
    ]
    expected = []
    for group, position, _ in rows:
        values = [
            (i, x) for row_group, i, x in rows if row_group == group and x is not None
        ]
        preceding = [x for i, x in values if i < position]
        expected.append(
            (
                position,
                sum(preceding),
                sum(x for _, x in values),
                max(preceding, default=None),
            )
        )
    values = table(spark, "g string, at int, x int", rows).withColumn("y", F.col("x"))
    totals = ordered.running_totals(values, ["g"], ["at"], sums=["x"], maxima=["y"])
    assert (
        collect_sorted_rows(totals, "at", "x_before", "x_total", "y_before") == expected
    )


def test_skewed_group_is_balanced_across_partitions(spark):
    totals = ordered.running_totals(
        spark.range(8_000).withColumn("g", F.col("id") < 0), ["g"], ["id"], sums=["id"]
    )
    sizes = totals.groupBy(F.spark_partition_id()).agg(F.count("id_before")).collect()
    assert len(sizes) == 8 and max(size for _, size in sizes) < 2_000


@pytest.mark.parametrize("count", [1, 2, 20, 101])
def test_percentiles_use_nearest_rank(spark, count):
    values = sorted(float(n * n % 17) for n in range(count))
    distribution = ordered.value_distribution(
        table(spark, "value double", zip(values)), []
    )
    actual = distribution.agg(*map(ordered.at_percentile, (1, 50, 95, 100))).first()
    assert list(actual) == [
        values[math.ceil(percent * count / 100) - 1] for percent in (1, 50, 95, 100)
    ]


def test_roc_auc_gives_ties_half_weight(spark):
    rng = random.Random(2)
    rows = [
        ("many", rng.choice([0.5, rng.random()]), rng.randrange(2)) for _ in range(300)
    ]
    _, scores, labels = map(np.array, zip(*rows))
    rows += [
        ("few", 0.1, 0),
        ("few", 0.5, 0),
        ("few", 0.5, 1),
        ("few", 0.9, 1),
        ("one class", 0.2, 0),
    ]
    metrics_df = metrics.evaluate(
        table(spark, "g string, score double, label int", rows), ["g"]
    )
    few, many, one_class = metrics_df.orderBy("g").collect()
    assert (few.auc, few.tn, few.fp, few.fn, few.tp, few.precision, few.recall) == (
        0.875,
        2,
        0,
        1,
        1,
        1.0,
        0.5,
    )
    assert many.auc == pytest.approx(roc_auc(labels, scores), abs=1e-12)
    assert (one_class.auc, one_class.accuracy, one_class.f1) == (None, 1.0, 0.0)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(6_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS k"
    )
    lookup_df = spark.range(100).selectExpr("id AS k", "id * 2 AS detail")
    assert collect_sorted_rows(
        salted_lookup_join(df, lookup_df, ["k"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


def test_only_hot_keys_are_salted(spark):
    df = spark.range(6_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS k")
    salting = Salting.measure(df, ["k"])
    assert (
        salting.scatter(df)
        .groupBy(*salting.join_key)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )
    assert salting.replicate(df.select("k").distinct()).count() == 4_000 + 8


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = [(f"c{n}", f"c{n + 1}")[:: 1 if n % 2 else -1] for n in range(300)]
    star = [("hub", f"leaf{n}") for n in range(1_500)]
    edges = table(
        spark,
        "src string, dst string",
        [*chain, *star, ("", "x"), ("x", ""), ("alone", "alone")],
    )
    components = (
        graph.connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_rows(components.drop("component")) == [
        ("", 2),
        ("c0", 301),
        ("hub", 1_501),
    ]


def test_shortest_hops_follows_directed_edges_to_any_depth(spark):
    chain = [(f"n{n}", f"n{n + 1}") for n in range(12)]
    edges = table(
        spark,
        "src string, dst string",
        [*chain, ("n12", "n0"), ("b", "n0"), ("a", "n0"), ("before", "a")],
    )
    reached = graph.shortest_hops(
        edges, table(spark, "node string", [("b",), ("a",), ("a",)])
    )
    assert set(collect_sorted_rows(reached)) == {
        ("a", 0, "a"),
        ("b", 0, "b"),
        *((f"n{n}", n + 1, "a") for n in range(13)),
    }


@pytest.mark.parametrize("both_ways", [False, True])
def test_shortest_hops_is_exact_and_converges_quickly_on_long_chains(
    spark, monkeypatch, both_ways
):
    edges = [
        *((n, (n + 1) % 701) for n in range(701)),
        *((n, 1_000 + n) for n in range(0, 8, 3)),
        (2_000, 5),
    ]
    edges += [edge[::-1] for edge in edges] if both_ways else []
    expected, frontier = {}, {0: 0, 2_000: 2_000}
    for hops in itertools.takewhile(lambda _: frontier, itertools.count()):
        expected |= {node: (hops, origin) for node, origin in frontier.items()}
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in expected
        ]
        frontier = dict(sorted(candidates, reverse=True))

    iterations = fail_on_call(monkeypatch, BatchLog, "append")
    reached = graph.shortest_hops(
        table(spark, "src int, dst int", edges),
        table(spark, "node int", [(0,), (2_000,)]),
    )
    assert {
        node: (hops, origin) for node, hops, origin in reached.collect()
    } == expected
    assert graph.PATH_DOUBLING_THRESHOLD < len(iterations) < 30


def test_layered_graph_traversal_runs_few_jobs_per_hop_and_writes_each_node_once(
    spark, monkeypatch, count_jobs
):
    depth = 24
    edges = [
        (src, dst)
        for src in range(3 * depth)
        for dst in range(3 * depth + 3)
        if dst // 3 == src // 3 + 1
    ]
    edges_df = table(spark, "src int, dst int", edges)
    origins_df = table(spark, "node int", [(0,)])
    reached = []
    writes = fail_on_call(monkeypatch, BatchLog, "append")
    assert (
        count_jobs(
            lambda: reached.extend(graph.shortest_hops(edges_df, origins_df).collect())
        )
        <= 6 * depth
    )
    assert sorted(reached) == [
        (0, 0, 0),
        *((node, node // 3, 0) for node in range(3, 3 * depth + 3)),
    ]
    assert writes[0][0].history().count() == len(reached)


def test_pagerank_with_hub_matches_power_iteration(spark):
    size = 1_200
    edges = [
        *((0, n, 1 + n % 3) for n in range(1, size)),
        (1, 2, 5),
        (2, 0, 1),
        (2, 1, 3),
    ]
    adjacency = np.zeros((size, size))
    for src, dst, weight in edges:
        adjacency[src, dst] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(size, 1 / size)
    for _ in range(4):
        expected = 0.15 / size + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = table(
        spark,
        "src string, dst string, weight long",
        ((str(a), str(b), weight) for a, b, weight in edges),
    )
    ranks = dict(graph.pagerank(edges_df, iterations=4).collect())
    assert ranks == pytest.approx(
        {str(node): rank for node, rank in enumerate(expected)}, rel=1e-9
    )


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ({0: 37_000, 1: 45_332}, {0: 7_400, 1: 9_067}),
        ({0: 2, 1: 3}, {0: 0, 1: 1}),
        ({1: 1}, {1: 1}),
    ],
)
def test_stratified_split_has_exact_sizes(spark, counts, quotas):
    df = spark.range(sum(counts.values())).withColumn(
        "label", (F.col("id") >= counts.get(0, 0)).cast("int")
    )
    sampler = splitting.StratifiedSampler(df, "id")
    assert sampler.label_counts == counts
    split_df = sampler.stratified_split()
    validation_counts = split_df.groupBy("label").agg(
        F.count_if(F.col("subset") == "validation")
    )
    assert dict(validation_counts.collect()) == quotas


def test_random_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    def get_holdout_ids(df, seed=splitting.SEED):
        split_df = splitting.StratifiedSampler(
            df.withColumn("label", F.col("id") % 2), "id", seed
        ).random_split()
        return {row.id for row in split_df.collect() if row.subset != "fit"}

    holdout_ids = get_holdout_ids(spark.range(2_001))
    assert (
        len(holdout_ids) == 601 and 250 < sum(key < 1_000 for key in holdout_ids) < 350
    )
    assert (
        get_holdout_ids(spark.range(2_000, -1, -1).repartition(5))
        == holdout_ids
        != get_holdout_ids(spark.range(2_001), seed=1)
    )


def test_fold_sizes_differ_by_at_most_one_per_label(spark):
    df = spark.range(110).withColumn("label", (F.col("id") < 7).cast("int"))
    sizes = Counter(
        collect_sorted_rows(
            splitting.StratifiedSampler(df, "id").stratified_folds(5), "label", "fold"
        )
    )
    assert [sizes[key] for key in itertools.product((0, 1), range(1, 6))] == [
        21,
        21,
        21,
        20,
        20,
        2,
        2,
        1,
        1,
        1,
    ]


def test_folds_are_unchanged_by_repeated_bucket_splitting(spark, monkeypatch):
    df = spark.range(3_000).withColumn("label", F.col("id") % 2)
    expected = collect_sorted_rows(
        splitting.StratifiedSampler(df, "id").stratified_folds(5)
    )
    monkeypatch.setattr(splitting, "BUCKET_BITS", 3)
    assert (
        collect_sorted_rows(splitting.StratifiedSampler(df, "id").stratified_folds(5))
        == expected
    )
