"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowweir.llm import queries
from flowweir.llm.minhash import MinHash
from flowweir.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from flowweir.operators.joins import Salting
from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    make_unique_words,
    prose,
    with_conflicting_columns,
)


def brute_force_duplicate_clusters(
    texts: list[str | None],
) -> list[tuple[int, int, int, bool]]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for left, right in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    passage = make_unique_words("p", 100)
    long_text = prose(1, 20_000)
    base_words = make_unique_words("s", 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One two", "one  TWO", "one two three", "É a", "é a"),
        # Sharing 30 of 40 shingles exactly meets the Jaccard threshold; 30 of 41 falls below it.
        *(
            make_unique_words("a", 34),
            make_unique_words("a", 44),
            make_unique_words("b", 34),
            make_unique_words("b", 45),
        ),
        long_text,
        f"{long_text} and one more thing",
        # A transitive chain in which only adjacent texts are near-duplicates.
        *(" ".join(base_words[start : start + 100]) for start in range(0, 300, 12)),
        *(
            f"{passage} {make_unique_words(f'own{i}-', rng.randint(8, 80))}"
            for i in range(80)
        ),
        *[prose(2)] * 80,
        # Edited copies without their original, many of them near the threshold.
        *(
            " ".join(
                word + f"-{copy}" * (rng.random() < 0.03) for word in base_words[::-1]
            )
            for copy in range(150)
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("words", [10, 44, 1_000])
def test_signature_match_rate_estimates_jaccard_similarity(words):
    minhash = MinHash()
    prefix_length = 4 + (words - 4) // 2
    texts = [
        make_unique_words(f"{pair}-", count)
        for pair in range(200)
        for count in (words, prefix_length)
    ]
    signatures = minhash.signatures(*minhash.sets(pa.array(texts)))
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("shingles", [4, 12, 40, 200, 2_000])
def test_pairs_at_threshold_share_enough_lsh_buckets(shingles):
    minhash = MinHash()
    lengths = (shingles + 4, shingles * 3 // 4 + 4)
    texts = [
        make_unique_words(f"{pair}-", count)
        for pair in range(200_000 // (shingles + 40))
        for count in lengths
    ]
    signatures = minhash.signatures(*minhash.sets(pa.array(texts))).reshape(
        -1, minhash.band_size, minhash.bands
    )
    assert (signatures[::2] == signatures[1::2]).all(axis=1).sum(
        axis=1
    ).min() >= minhash.least_shared


def test_clusters_match_brute_force(spark):
    texts = make_edge_case_texts()
    corpus = with_conflicting_columns(
        make_documents(spark, texts), "kept", "digest", "class", "centre", "shingles"
    )
    assert list(
        map(tuple, collect_sorted_by_id(cluster_near_duplicates(corpus)))
    ) == brute_force_duplicate_clusters(texts)


def test_finds_duplicates_dissimilar_to_bucket_centre_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("flowweir.llm.joins.BROADCAST_ROWS", 0)
    # With a single-hash signature, the passage itself becomes the centre of the only bucket.
    minhash = MinHash(bands=1, band_size=1, least_shared=1)
    passage = make_unique_words("p", 100)
    pairs = (
        [f"{passage} {make_unique_words(f'{pair}-', count)}" for count in (60, 70)]
        for pair in range(40)
    )

    def shares_passage_bucket(pair: list[str]) -> bool:
        return (
            len(
                set(
                    minhash.signatures(
                        *minhash.sets(pa.array([passage, *pair]))
                    ).ravel()
                )
            )
            == 1
        )

    texts = [passage, *itertools.chain(*filter(shares_passage_bucket, pairs))]
    corpus = with_conflicting_columns(make_documents(spark, texts), "_salt", "row")
    deduplicated = drop_near_duplicates(corpus, minhash=minhash)
    assert len(texts) > 4 and collect_sorted_by_id(deduplicated) == [
        row for row in collect_sorted_by_id(corpus) if row.doc_id == 0 or row.doc_id % 2
    ]


def test_deduplicates_by_text_when_rows_share_an_id(spark):
    text_a = make_unique_words("a", 30)
    text_b = make_unique_words("b", 30)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (3, text_b),
        (3, "short"),
        (3, text_b),
        (None, text_a),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            spark.createDataFrame(rows, "doc_id long, text string"), "kept", "rows"
        )
    )
    expected = [(1, text_a), (3, text_b), (3, "short"), (4, None), (None, text_a)]
    assert sorted(map(tuple, deduplicated.collect()), key=str) == [
        (*row, "theirs", "theirs") for row in expected
    ]


def test_distinct_templated_documents_are_not_compared_pairwise(spark, monkeypatch):
    original_measure = Salting.measure
    row_counts_by_join_key = {}

    def measure_spy(rows, key):
        salting = original_measure(rows, key)
        row_counts_by_join_key.setdefault(key[0], salting.row_count)
        return salting

    monkeypatch.setattr(Salting, "measure", measure_spy)
    texts = [
        f"{make_unique_words('p', 100)} {make_unique_words(f'{i}-', 20 + i % 8)}"
        for i in range(2_000)
    ]
    assert cluster_near_duplicates(make_documents(spark, texts)).filter(
        "kept"
    ).count() == len(texts)
    assert row_counts_by_join_key["shingle"] == 0 and row_counts_by_join_key[
        "centre"
    ] <= MinHash.bands * len(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = prose(3)
    rows = [
        (5, text),
        (5, text),
        *[(9, f"{text} more")] * 2,
        (None, text),
        (None, None),
    ]
    corpus = make_df(spark, "doc_id long, text string", rows)
    clusters = [
        (row.doc_id, row.component_id, row.kept)
        for row in collect_sorted_by_id(cluster_near_duplicates(corpus))
    ]
    assert (
        clusters == [(5, 5, True)] * 2 + [(9, 5, False)] * 2 + [(None, None, True)] * 2
    )
    assert cluster_near_duplicates(corpus.limit(0)).collect() == []


def test_duplicate_classes_query_matches_reference_sql(spark, medium_dir):
    with connect(medium_dir) as connection:
        connection.register(
            "documents", pq.read_table(f"{medium_dir}/documents.parquet")
        )
        expected = connection.sql(queries.DUPLICATE_CLASSES_SQL).to_arrow_table()
    assert_same_rows(queries.duplicate_classes(spark, medium_dir).toArrow(), expected)
