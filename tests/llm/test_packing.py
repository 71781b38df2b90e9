"""Tests for sequence packing against the tokenizer and a reference Karmarkar-Karp differencing implementation."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowweir.llm import queries
from flowweir.llm.corpus import read_corpus
from flowweir.llm.packing import (
    TokenSlice,
    assemble_sequences,
    pack_windows,
    partition_by_differencing,
    pack_documents,
)
from flowweir.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    with_conflicting_columns,
)


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [" ", "\n", "'s", "'", "<|endoftext|>", "Σ", "́", "12", "é", "Ab", "!.", " "]
    )

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_same_token_ids()


@pytest.mark.parametrize("remembered_words", [1, 300])
def test_cache_collisions_and_evictions_do_not_change_token_ids(
    ids_of, remembered_words
):
    encoder = Encoder(Tokenizer.from_file(tokenizer_file()).to_str(), remembered_words)
    for text in map(prose, [*range(20), *range(20)]):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1].tolist()
        )


def test_low_memory_mode_produces_same_pieces(spark):
    corpus = make_documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(30))])
    default_pieces, low_memory_pieces = (
        sorted(queries.pack_production_documents(corpus, low_memory=enabled).collect())
        for enabled in (False, True)
    )
    assert default_pieces == low_memory_pieces


@pytest.mark.parametrize("count", [1, 2, 5, 12])
def test_differencing_loads_match_reference_implementation(count):
    lengths = random.Random(count).sample(range(1, 10**9), 40)
    partitions = [[0] * (count - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    windows = partition_by_differencing(
        [TokenSlice(piece, 0, length) for piece, length in enumerate(lengths)], count
    )
    assert (
        sorted(sum(token_slice.length for token_slice in window) for window in windows)
        == partitions[0]
    )


def test_adds_windows_until_pieces_fit_or_padding_limit_is_reached():
    assert [len(window) for window in pack_windows([6, 6, 6], 10, max_padding=0.5)] == [
        1,
        1,
        1,
    ]
    windows = pack_windows([51] * 200, 100, max_padding=0.01)
    assert len(windows) <= 103 and all(
        sum(token_slice.length for token_slice in window) <= 100 for window in windows
    )
    token_counts = Counter(
        (token_slice.piece, token_slice.skipped + i)
        for window in windows
        for token_slice in window
        for i in range(token_slice.length)
    )
    assert token_counts == {(piece, i): 1 for piece in range(200) for i in range(51)}


def test_pieces_reconstruct_documents_regardless_of_partitioning(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        *(prose(seed, seed) for seed in range(150)),
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, texts), "ids", "start", "group", "copy"
    )
    input_dfs = corpus, corpus.repartition(5)
    packed = [
        pack_documents(df, tokenizer_file(), 2, 256, group_pieces=100)
        for df in input_dfs
    ]
    pieces = sorted(packed[0].collect())
    assert pieces == sorted(packed[1].collect())
    reconstructed = defaultdict(bytes)
    for piece in pieces:
        assert (piece.start * 4, piece.length * 4) == (
            len(reconstructed[piece.doc_id]),
            len(piece.ids),
        )
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: ids_of(text).tobytes() for doc_id, text in enumerate(texts)
    }
    assert np.mean(sequence_lengths(pieces, 256)) > 0.98 * 256

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed[0], 7, 256).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids[piece.offset * 4 :].startswith(piece.ids)
        for piece in pieces
    )
    assert all(
        row.ids[sum(row.lengths) * 4 :] == b"\7\0\0\0" * (256 - sum(row.lengths))
        for row in sequences.values()
    )


def test_packs_duplicate_rows_and_null_ids_and_handles_empty_input(spark, ids_of):
    corpus = make_df(
        spark, "doc_id long, text string", [(1, "again")] * 300 + [(None, None)]
    )
    pieces = pack_documents(corpus, tokenizer_file(), 2, 64, group_pieces=50).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, len(ids_of("again"))): 300,
        (None, 1): 1,
    }
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100
    assert pack_documents(corpus.limit(0), tokenizer_file(), 2).collect() == []


def test_packed_pieces_query_covers_all_tokens_within_padding_limit(
    spark, medium_dir, ids_of
):
    expected = {
        row.doc_id: ids_of(row.text)
        for row in read_corpus(spark, medium_dir, "documents").collect()
    }
    pieces = sorted(queries.packed_pieces(spark, medium_dir).collect())
    token_counts = Counter()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert np.mean(sequence_lengths(pieces, 4096)) >= 0.99 * 4096
