"""Stable sharding using weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from the hash of the row's key and
divided by the child's weight. The row goes to the child with the lowest score, as in CRUSH (Weil et al., 2006).
Children are thus selected in proportion to their weights. Scores do not depend on siblings, so rows only move
into, out of or within subtrees whose weights change.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.llm.texts import hash_uint64
from flowweir.operators.ordered import running_totals
from flowweir.sources.storage import checkpoint_table

LEVELS = ("region", "rack", "number")
NO_SHARD = -1


class Shard(NamedTuple):
    """A leaf of the hierarchy. If not ``in_service``, the shard is reserved: it has a weight but receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


class _Node(NamedTuple):
    seed: np.uint64
    weight: float
    children: tuple
    shard: int


def regular_layout(
    count: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> list[Shard]:
    """Build a layout of ``count`` equally weighted shards, filling racks and regions in order.

    The last region is padded with reserved shards. For any ``count``, adding a shard only moves rows to that shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            shard_id,
            f"region-{shard_id // shards_per_region}",
            f"rack-{shard_id // shards_per_rack}",
            in_service=shard_id < count,
        )
        for shard_id in range(math.ceil(count / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null is a valid key."""
    if not any(shard.in_service for shard in layout) or any(
        shard.weight <= 0 or shard.number < 0 for shard in layout
    ):
        raise ValueError(
            "a layout needs a shard in service, positive weights and numbers from 0"
        )
    regions = _build_subtrees(layout, LEVELS, "")

    @F.arrow_udf("int")
    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(
            _map_hashes_to_shards(regions, hashes.to_numpy().view(np.uint64))
        )

    return compute_shard_ids(F.xxhash64(key))


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the contiguous zero-based row number within the shard, ordered by key hash.

    Slots are computed over range partitions, so no task sorts an entire shard. Rows with the same key, including
    null, get the same shard and consecutive slots. Non-key columns are passed through.
    """
    sharded_df = df.select(
        F.struct(df.drop("shard", "slot")["*"]).alias("row"),
        shard_for_key(key, layout).alias("shard"),
        F.xxhash64(key).alias("order"),
        # Tiebreaker that lets duplicate keys be split across range partitions.
        F.monotonically_increasing_id().alias("arrival"),
        F.lit(1).alias("rows"),
    )
    numbered_df = running_totals(
        checkpoint_table(sharded_df), ["shard"], ["order", "arrival"], sums=["rows"]
    )
    return numbered_df.select("row.*", "shard", F.col("rows_before").alias("slot"))


def write_shards(
    df: DataFrame, layout: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard, using a single shuffle.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    sort_keys = [F.col("shard"), F.xxhash64(key)]
    sharded_df = df.withColumn("shard", shard_for_key(key, layout))
    sharded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy("shard").parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str
) -> tuple[_Node, ...]:
    if not levels:
        return ()
    get_name, nodes = attrgetter(levels[0]), []
    for name, group in groupby(sorted(shards, key=get_name), get_name):
        members, node_path = list(group), f"{parent_path}/{name}"
        seed = np.uint64(xxhash.xxh64_intdigest(node_path.encode()))
        weight = sum(shard.weight for shard in members)
        shard_id = members[0].number if members[0].in_service else NO_SHARD
        nodes.append(
            _Node(
                seed, weight, _build_subtrees(members, levels[1:], node_path), shard_id
            )
        )
    return tuple(nodes)


def _draw(node: _Node, hashes: np.ndarray) -> np.ndarray:
    uniform = ((hash_uint64(hashes ^ node.seed) >> np.uint64(12)) + 0.5) / 2**52
    return -np.log(uniform) / node.weight


def _traverse_tree(node: _Node, hashes: np.ndarray) -> np.ndarray:
    shard_ids = np.full(len(hashes), node.shard, np.int32)
    if node.children and len(hashes):
        child_indices = np.argmin(
            [_draw(child, hashes) for child in node.children], axis=0
        )
        for index, child in enumerate(node.children):
            shard_ids[child_indices == index] = _traverse_tree(
                child, hashes[child_indices == index]
            )
    return shard_ids


def _map_hashes_to_shards(regions: Sequence[_Node], hashes: np.ndarray) -> np.ndarray:
    """Map each key hash to an in-service shard using rejection sampling.

    When a row maps to a reserved shard, a new sample is drawn for that region only and added to its score. This
    Poisson thinning reduces the region's effective weight to exactly its in-service weight and leaves all other
    scores unchanged.
    """
    region_hashes = np.tile(hashes, (len(regions), 1))
    region_scores = np.array([_draw(region, hashes) for region in regions])
    shard_ids = np.full(len(hashes), NO_SHARD, np.int32)
    unassigned_rows = np.arange(len(hashes))
    while len(unassigned_rows):
        region_indices = region_scores[:, unassigned_rows].argmin(axis=0)
        for index, region in enumerate(regions):
            rows = unassigned_rows[region_indices == index]
            shard_ids[rows] = _traverse_tree(region, region_hashes[index, rows])
            region_hashes[index, rows] = hash_uint64(region_hashes[index, rows])
            region_scores[index, rows] += _draw(region, region_hashes[index, rows])
        unassigned_rows = unassigned_rows[shard_ids[unassigned_rows] == NO_SHARD]
    return shard_ids
