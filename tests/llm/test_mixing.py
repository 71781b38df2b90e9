"""Tests for source mixing: targets against a reference implementation, plus balancing and rounding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowweir.llm import queries
from flowweir.llm.corpus import TABLES, read_corpus
from flowweir.llm.mixing import apply_mix, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_df,
    prose,
    with_conflicting_columns,
    split_words,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_reference_targets(corpus: list, plan: list) -> None:
    rows_by_source = defaultdict(list)
    for document, row in zip(corpus, plan, strict=True):
        assert row.size == len(
            split_words(document.text)
        ) and 0 <= row.copies <= 3 * bool(row.size)
        rows_by_source[document.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mix_meets_targets_and_replicates_edge_case_documents(spark, as_if_large):
    sources = ["big"] * 150 + ["Z", "é", "😀", "Ａ"] * 8 + ["tiny"]
    rows = [
        (prose(seed, 20 + seed % 50), source) for seed, source in enumerate(sources)
    ]
    rows += [
        *((text, None) for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        (prose(0, 20_000), "long"),
    ]
    corpus = make_df(
        spark,
        TABLES["documents"],
        ((n, text, None, source, None) for n, (text, source) in enumerate(rows)),
    )
    corpus = with_conflicting_columns(corpus, "size", "copies", "weight", "key", "row")
    plan = queries.plan_production_mix(corpus)
    assert_meets_reference_targets(
        collect_sorted_by_id(corpus), collect_sorted_by_id(plan)
    )
    expected = [
        document
        for document, row in zip(
            collect_sorted_by_id(corpus), collect_sorted_by_id(plan)
        )
        for _ in range(row.copies)
    ]
    assert collect_sorted_by_id(apply_mix(corpus, plan)) == expected


def test_exponential_tilting_preserves_mean_and_is_deterministic(spark):
    rng = random.Random(0)
    log_means = {"short": 4.0, "middling": 4.5, "long": 5.0}
    rows = [
        (n, name, int(rng.lognormvariate(log_means[name], 0.8)) + 1)
        for n, name in enumerate(list(log_means) * 400)
    ]
    corpus = make_df(spark, DOC_SIZES_SCHEMA, rows)
    weights = make_df(spark, WEIGHTS_SCHEMA, zip(log_means, (4.0, 2.0, 2.0)))
    plan, repartitioned_plan = (
        collect_sorted_by_id(plan_mix(df, weights, preserve=[F.log("size")]))
        for df in (corpus, corpus.repartition(7))
    )
    assert [row.copies for row in plan] == [row.copies for row in repartitioned_plan]

    sizes, rates = np.array([(row.size, row.rate) for row in plan]).T
    corpus_mean, mix_mean = (
        np.average(np.log(sizes), weights=tokens) for tokens in (sizes, sizes * rates)
    )
    assert mix_mean == pytest.approx(corpus_mean, abs=0.02)
    assert rates.max() == 3 and all(abs(row.copies - row.rate) < 1 for row in plan)
    slopes = []
    for source_index in range(3):
        source_sizes = sizes[source_index::3]
        source_rates = rates[source_index::3]
        assert source_sizes @ source_rates == pytest.approx(
            plan[source_index].target, rel=1e-5
        )
        coef, residual, *_ = np.polyfit(
            np.log(source_sizes[source_rates < 3]),
            np.log(source_rates[source_rates < 3]),
            1,
            full=True,
        )
        slopes.append(coef[0])
        assert residual < 1e-9
    assert slopes[0] > 0.1 and slopes == pytest.approx([slopes[0]] * 3)


def test_handles_duplicates_nulls_unweighted_sources_and_empty_input(spark):
    corpus = make_df(
        spark,
        DOC_SIZES_SCHEMA,
        [*[(1, "a", 10)] * 4, (None, "a", 10), (2, "a", None), (3, "unweighted", 30)],
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("a", 1.0), ("absent", 5.0)])
    plan = plan_mix(corpus, weights, preserve=[F.lit(None)]).collect()
    assert Counter((row.source, row.size, row.copies) for row in plan) == {
        ("a", 10, 2): 3,
        ("a", 10, 1): 2,
        ("a", 0, 0): 1,
        ("unweighted", 30, 0): 1,
    }
    assert plan_mix(corpus.limit(0), weights).collect() == []


def test_source_mix_query_meets_targets_within_tolerance(spark, medium_dir):
    plan = collect_sorted_by_id(queries.source_mix(spark, medium_dir))
    assert_meets_reference_targets(
        collect_sorted_by_id(read_corpus(spark, medium_dir, "documents")), plan
    )
    assert all(row.taken == row.size * row.copies for row in plan)
