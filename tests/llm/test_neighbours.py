"""Tests for prefix-forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from flowweir.llm import queries
from flowweir.llm.corpus import read_corpus
from flowweir.llm.neighbours import (
    ForestSearch,
    measure_recall,
    find_nearest_neighbours,
)
from flowweir.llm.prefix_forest import PrefixForest
from tests.llm.corpora import collect_sorted_by_id, make_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    points: np.ndarray, query_ids
) -> list[tuple[int, int, int, float]]:
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in distances.argsort(kind="stable").tolist()
            if vec_id != query_id
        ][:10]
        rows += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 24))[np.arange(count) % 40] + 0.2 * rng.normal(
        size=(count, 24)
    )


@pytest.mark.parametrize(
    "shape", ["sphere", "clusters", "far from the origin", "all scales"]
)
def test_maintains_recall_across_data_distributions(shape):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3_000, 24))
    points = {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clusters": make_clustered_vectors(3_000),
        "far from the origin": noise + 1e4,
        "all scales": noise * rng.lognormal(sigma=2, size=(3_000, 1)),
    }[shape]
    forest = PrefixForest(np.arange(3_000), points, 32, 0)
    query_ids = range(0, 3_000, 61)
    hashes = forest.hash_strings(points).T
    neighbours = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in forest.search(
            query_id, points[query_id], hashes[query_id], 10, 0.98
        )[0]
    }
    assert (
        np.mean(
            [
                (row[0], row[2]) in neighbours
                for row in brute_force_neighbours(points, query_ids)
            ]
        )
        >= 0.97
    )


def test_search_computes_few_distances_on_clustered_data():
    class AccessCountingArray(np.ndarray):
        measured = 0

        def __getitem__(self, indices):
            AccessCountingArray.measured += len(indices)
            return np.asarray(self)[indices]

    points = make_clustered_vectors(8_000)
    forest = PrefixForest(np.arange(8_000), points, 32, 0)
    forest.points = points.view(AccessCountingArray)
    forest.search(0, points[0], forest.hash_strings(points[:1])[:, 0], 10, 0.98)
    assert 10 <= AccessCountingArray.measured < 400


def test_merged_segments_and_blocks_match_brute_force_with_ties(spark):
    points = make_clustered_vectors(900)
    points[::3] = points[0]
    vectors = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist())),
        "segment",
        "score",
        "query_id",
    )
    query_vectors = vectors.filter("vec_id % 50 = 0")
    exact = find_nearest_neighbours(
        vectors,
        query_vectors,
        10,
        ForestSearch(recall=1, trees=2, segment_rows=200, block_queries=8),
    )
    assert sorted(map(tuple, exact.collect())) == brute_force_neighbours(
        points, range(0, 900, 50)
    )
    assert (
        measure_recall(
            find_nearest_neighbours(
                vectors, query_vectors, search=ForestSearch(segment_rows=200)
            ),
            exact,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        *[(1, [4.0, 4.0])] * 30,
        (2, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = make_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    neighbours = sorted(map(tuple, find_nearest_neighbours(vectors, vectors).collect()))
    assert neighbours == [
        (0, 1, 2, 0.0),
        (0, 2, 1, 5.0),
        (1, 1, 0, 5.0),
        (1, 2, 2, 5.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 5.0),
    ]
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert find_nearest_neighbours(vectors, vectors.limit(0)).collect() == []


def test_nearest_embeddings_query_has_90_percent_recall_and_exact_distances(
    spark, medium_dir
):
    points = np.array(
        [
            row.embedding
            for row in collect_sorted_by_id(
                read_corpus(spark, medium_dir, "embeddings"), "vec_id"
            )
        ]
    )
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(points, range(0, len(points), 100))
    }
    neighbours = queries.nearest_embeddings(spark, medium_dir).collect()
    assert (
        len(neighbours) == len(expected)
        and np.mean([(row.query_id, row.vec_id) in expected for row in neighbours])
        >= 0.9
    )
    distances = [
        math.dist(points[row.query_id], points[row.vec_id]) for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(distances, rel=1e-12)
