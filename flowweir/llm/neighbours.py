"""Approximate nearest neighbour search by Euclidean distance, using LSH forests.

Rows are hash-partitioned by id into segments of bounded size, which avoids skew even if a third of the vectors
are identical. Each segment has its own forest. Queries run against every segment in bounded blocks, and only
each query's top-k results per segment are shuffled and merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowweir.llm.prefix_forest import PrefixForest

NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSearch:
    """Search settings. Each true neighbour is found with probability at least ``recall``, on any data (1 is exact).

    More ``trees`` reach the target recall with fewer distance computations. A task holds about ``segment_rows``
    vectors, with 12 bytes of index per vector per tree, and about ``block_queries`` queries.
    """

    recall: float = 0.98
    trees: int = 96
    segment_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: ForestSearch = ForestSearch(),
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id`` and exact distance ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id and
    returns all candidates if there are fewer than ``k``. Ties go to the smaller id. Rows are excluded if their id
    is null, or their vector is null, empty, zero or has a null or non-finite component. Only vectors of the same
    dimension are compared. Results are deduplicated by id, keeping the minimum distance.
    """
    num_segments = max(1, math.ceil(vectors.count() / search.segment_rows))
    num_blocks = max(1, math.ceil(queries.count() / search.block_queries))
    index_df = _filter_valid_vectors(vectors).withColumns(
        {
            "segment": _hash_partition_id(num_segments),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_df = _filter_valid_vectors(queries).withColumns(
        {
            "segment": _explode_partition_ids(num_segments),
            "block": _hash_partition_id(num_blocks),
        }
    )
    query_df = query_df.withColumnsRenamed({"vec_id": "query_id", "embedding": "query"})

    def search_cogroup(segment: pa.Table, block: pa.Table) -> pa.Table:
        return _search_segment(segment, block, k, search)

    group_keys = ["dimension", "segment", "block"]
    cogrouped = index_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(
        search_cogroup, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimension"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _search_segment(
    segment: pa.Table, block: pa.Table, k: int, search: ForestSearch
) -> pa.Table:
    if not segment.num_rows or not block.num_rows:
        return NEIGHBOUR_SCHEMA.empty_table()
    segment = segment.sort_by("vec_id")
    ids = segment["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    queries = _to_matrix(block["query"])
    forest = PrefixForest(
        ids, _to_matrix(segment["embedding"]), search.trees, search.seed
    )
    # Over-fetch by the number of duplicate ids so they cannot displace other neighbours from the top k.
    fetch_count = k + int((np.diff(ids) == 0).sum())
    hashed_queries = zip(query_ids, queries, forest.hash_strings(queries).T)
    neighbour_ids, distances = zip(
        *(forest.search(*query, fetch_count, search.recall) for query in hashed_queries)
    )
    columns = [
        np.repeat(query_ids, list(map(len, neighbour_ids))),
        np.concatenate(neighbour_ids),
        np.concatenate(distances),
    ]
    min_scores = (
        pa.table(columns, NEIGHBOUR_SCHEMA)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "min")])
    )
    return min_scores.select(["query_id", "vec_id", "score_min"]).rename_columns(
        NEIGHBOUR_SCHEMA.names
    )
