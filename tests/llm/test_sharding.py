"""Tests for hierarchical hash sharding: balance, stability, slot assignment and output files."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from flowweir.llm import queries
from flowweir.llm.corpus import read_corpus
from flowweir.llm.sharding import (
    Shard,
    assign_shards,
    regular_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    with_conflicting_columns,
)

NUM_KEYS = 60_000


def get_shard_assignments(spark, *layouts) -> np.ndarray:
    """Return an array of shard IDs with one row per layout and one column per key."""
    columns = [
        shard_for_key("id", layout).alias(str(index))
        for index, layout in enumerate(layouts)
    ]
    shards_df = spark.range(0, NUM_KEYS, 1, 2).select(columns)
    return np.array([column.to_numpy() for column in shards_df.toArrow().columns])


def test_adding_shards_preserves_balance_and_only_moves_rows_to_new_shards(spark):
    shard_counts = [1, 2, 3, 4, 5, 15, 16, 17, 18, 40, 41]
    assignments = get_shard_assignments(spark, *map(regular_layout, shard_counts))
    for num_shards, before, after in zip(shard_counts, assignments, assignments[1:]):
        assert (after[before != after] >= num_shards).all()
    for num_shards, shard_ids in zip(shard_counts, assignments):
        assert np.bincount(shard_ids) == pytest.approx(
            [NUM_KEYS / num_shards] * num_shards, rel=0.1
        )


def test_increasing_shard_weight_only_moves_rows_to_upweighted_subtrees(spark):
    layout = regular_layout(32)
    before, after = get_shard_assignments(
        spark, layout, [layout[0]._replace(weight=5.0), *layout[1:]]
    )
    assert (after == 0).mean() == pytest.approx(5 / 36, rel=0.05)
    same_region = before // 16 == after // 16
    same_rack = before // 4 == after // 4
    assert (after[~same_region] < 16).all()
    assert (after[same_region & ~same_rack] < 4).all()
    assert (after[same_rack & (before != after)] == 0).all()


@pytest.mark.parametrize(
    "layout",
    [[], [Shard(0, "a", "b", in_service=False)], [Shard(0, "a", "b", weight=0)]],
)
def test_rejects_layout_without_usable_shards(layout):
    with pytest.raises(ValueError, match="layout"):
        shard_for_key("id", layout)


def test_slots_are_contiguous_with_duplicate_and_null_keys(spark, as_if_large):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)] + ["x"] * 200),
        *[(7, "again")] * 100,
        *[(None, None)] * 5,
    ]
    corpus = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "shard",
        "slot",
        "row",
        "order",
        "_block",
    )
    assigned_rows = assign_shards(corpus, regular_layout(3)).collect()
    assert Counter(
        (row.doc_id, row.text, row.order) for row in assigned_rows
    ) == Counter((*row, "theirs") for row in rows)
    shard_sizes = Counter(row.shard for row in assigned_rows)
    assert {(row.shard, row.slot) for row in assigned_rows} == {
        (shard, n) for shard in shard_sizes for n in range(shard_sizes[shard])
    }
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == len(
        {row.doc_id for row in assigned_rows}
    )
    assert assign_shards(corpus.limit(0), regular_layout(3)).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path, as_if_large):
    corpus = make_documents(spark, map(prose, range(100)))
    layout = regular_layout(3)
    write_shards(corpus, layout, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_rows = [
        (file.parent.name, text)
        for file in files
        for text in pq.read_table(file)["text"].to_pylist()
    ]
    assigned_rows = assign_shards(corpus, layout).orderBy("shard", "slot").collect()
    assert written_rows == [(f"shard={row.shard}", row.text) for row in assigned_rows]


def test_manifest_lists_each_document_once(spark, medium_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus(spark, medium_dir, "documents").collect()
    }
    slots_by_shard = defaultdict(list)
    for row in queries.shard_manifest(spark, medium_dir).collect():
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 16,
            zlib.crc32(text),
            "key",
        )
        assert row.grown_shard in (row.shard, 40)
        slots_by_shard[row.shard].append(row.slot)
    assert not texts and sorted(slots_by_shard) == list(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
