"""Tests for text statistics, the quality classifier and the outlier rules."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowweir.llm import gaussians, queries
from flowweir.llm.corpus import TABLES, read_corpus
from flowweir.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from flowweir.llm.quality_rules import OutlierRule, apply_quality_rules
from flowweir.llm.text_statistics import (
    COUNT_COLUMNS,
    DIMENSION,
    compute_text_counts,
    transform,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def extract_features(texts: list[str]) -> np.ndarray:
    return transform(compute_text_counts(pa.array(texts)))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaab   \n\r#é😀\0", max_size=60) | st.text("a \n", max_size=60),
        min_size=1,
        max_size=5,
    )
)
@example([text or "" for text in EDGE_CASE_TEXTS] * 2)
def test_text_counts_match_reference_implementation(texts):
    counts = compute_text_counts(pa.array(["before", *texts])[1:])
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )
    assert np.isfinite(transform(counts)).all()


def test_chi_square_quantiles_match_tabulated_values():
    assert gaussians.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert gaussians.chi_square_quantile(0.999, 10) == pytest.approx(29.588, abs=1e-3)


def test_scores_match_reference_quadratic_discriminant(spark):
    # Use arbitrary labels so the classes overlap and the scores do not saturate at 0 or 1.
    texts = [prose(seed, 40) for seed in range(60)]
    labels = np.arange(60) % 3 > 0
    corpus = make_documents(spark, texts)
    model = fit_quality_model(
        corpus,
        make_df(spark, LABELS_SCHEMA, enumerate(labels.astype(int))),
        pooling=0.2,
        ridge=0.1,
    )
    features = extract_features(texts)
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    weighted_densities = []
    for label, class_cov in enumerate(covariances):
        shrunk_cov = (
            0.8 * class_cov
            + 0.2 * (covariances[0] + 2 * covariances[1]) / 3
            + 0.1 * np.eye(DIMENSION)
        )
        centered = features - features[labels == label].mean(axis=0)
        density = (
            np.exp(-(centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1) / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
        weighted_densities.append(density * ((labels == label).sum() + 1))
    assert [
        row.score for row in collect_sorted_by_id(score_quality(corpus, model))
    ] == pytest.approx(weighted_densities[1] / sum(weighted_densities))


def test_classifier_handles_edge_case_texts_and_noisy_labels(spark):
    texts = [
        *map(prose, range(20)),
        *map(junk, range(20)),
        prose(99, 50_000),
        junk(1, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, texts), "score", "quality", "features"
    )
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    noisy_labels = [
        (0, 1),
        (None, 0),
        (1, None),
        (2, 7),
        (40, 0),
        (40, 1),
        (42, 1),
        (999, 0),
    ]
    model, noisy_model = (
        fit_quality_model(corpus, make_df(spark, LABELS_SCHEMA, rows))
        for rows in (labels, labels + noisy_labels)
    )
    scored_rows = collect_sorted_by_id(score_quality(corpus, model))
    assert scored_rows == collect_sorted_by_id(score_quality(corpus, noisy_model))
    assert [row.predicted for row in scored_rows[:46]] == [1] * 20 + [0] * 20 + [
        1,
        0,
        0,
        0,
        0,
        1,
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    filtered_df = drop_low_quality(corpus.union(corpus), model)
    assert collect_sorted_by_id(filtered_df) == [
        row
        for row in collect_sorted_by_id(corpus.union(corpus))
        if scored_rows[row.doc_id].predicted
    ]


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    corpus = make_documents(spark, [prose(1), junk(2), None])
    labels_df = make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1)])
    scored_df = score_quality(corpus, fit_quality_model(corpus, labels_df))
    assert [row.score for row in collect_sorted_by_id(scored_df)] == pytest.approx(
        [0.75, 0.75, 0]
    )
    assert (
        score_quality(
            corpus.limit(0), fit_quality_model(corpus.limit(0), labels_df.limit(0))
        ).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = read_corpus(spark, medium_dir, "labels")
    scored_rows = collect_sorted_by_id(queries.quality_scores(spark, medium_dir))
    is_correct = [
        scored_rows[row.doc_id].predicted == row.quality
        for row in labels_df.collect()
        if scored_rows[row.doc_id].held_out
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.98

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert (
        collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path)))
        == scored_rows
    )


def test_outliers_are_detected_per_group(spark):
    uppercase_texts = [junk(4 * seed) for seed in range(40)]
    pipe_delimited_text = junk(2)
    groups = [
        ("en", "web", map(prose, range(40)), True),
        (
            "en",
            "web",
            [*uppercase_texts[:8], junk(1), *[pipe_delimited_text] * 100],
            False,
        ),
        ("en", None, uppercase_texts, True),
        ("en", None, [prose(1)], False),
        (None, "en", map(prose, range(100, 160)), True),
        ("rare", "web", [prose(77), prose(78, 50_000)], True),
        ("rare", "web", [pipe_delimited_text, junk(3), *EDGE_CASE_TEXTS[:5]], False),
    ]
    rows = [
        (text, lang, source, should_keep)
        for lang, source, texts, should_keep in groups
        for text in texts
    ]
    corpus = make_df(
        spark,
        TABLES["documents"],
        ((doc_id, *row[:3], None) for doc_id, row in enumerate(rows)),
    )
    results = collect_sorted_by_id(
        apply_quality_rules(
            with_conflicting_columns(
                corpus, "place", "features", "kept", "n_words", "group"
            )
        )
    )
    assert [row.kept for row in results] == [row[3] for row in rows]
    assert [row[1:6] for row in results] == [plain_counts(row[0]) for row in rows]
    assert [row.base_failed for row in results] == [False] * (len(rows) - 6) + [
        True
    ] * 6


def test_mahalanobis_distances_match_reference_concentration_steps(spark, monkeypatch):
    monkeypatch.setattr("flowweir.llm.quality_rules.FEW_GROUPS", 1)
    texts = [*map(prose, range(160)), *(junk(4 * seed + 1) for seed in range(40))]
    rule = OutlierRule(by=())
    features = extract_features(texts)
    consistency_factor = 0.6 / gaussians.chi_square_cdf(
        gaussians.chi_square_quantile(0.6, DIMENSION), DIMENSION + 2
    )
    squared_distances = np.square(features - np.median(features, axis=0)).sum(axis=1)
    for _ in range(20):
        support = features[squared_distances.argsort()[:120]]
        centered = features - support.mean(axis=0)
        precision = np.linalg.inv(
            consistency_factor * np.cov(support.T, bias=True) + np.eye(DIMENSION)
        )
        squared_distances = (centered @ precision * centered).sum(axis=1)
    results = collect_sorted_by_id(
        apply_quality_rules(make_documents(spark, texts), rule)
    )
    assert [row.distance for row in results] == pytest.approx(
        np.sqrt(squared_distances), rel=0.01, abs=0.05
    )


def test_small_corpus_falls_back_to_base_rules(spark):
    corpus = make_df(
        spark,
        TABLES["documents"],
        [(None, junk(1), None, None, None), *[(1, "short", "en", "a", 5)] * 2],
    )
    results = collect_sorted_by_id(apply_quality_rules(corpus))
    assert [(row.doc_id, row.kept, row.distance) for row in results] == [
        (1, False, None)
    ] * 2 + [(None, True, None)]
    assert apply_quality_rules(corpus.limit(0)).collect() == []


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, medium_dir):
    results_df = queries.quality_verdicts(spark, medium_dir).join(
        read_corpus(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        results_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.02
