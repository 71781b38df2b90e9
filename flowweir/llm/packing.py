"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are tokenised once and split at the sequence length. A single shuffle hash-partitions the pieces into
groups of a fixed expected size, regardless of source or length, and each group is packed independently.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.llm.expressions import sanitize_text
from flowweir.llm.texts import limit_arrow_batch_size, release_memory, slices
from flowweir.llm.tokens import Encoder

TOKEN_ID_BYTES = 4
# Used only to estimate the number of pieces in a corpus.
TYPICAL_BYTES_PER_TOKEN = 4
# Each distinct word is looked up once per slice, so larger slices encode faster.
ENCODED_BYTES = 16 << 20
LOW_MEMORY_WORDS = 500_000
LOW_MEMORY_SLICE_BYTES = 2 << 20

PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, copy long"
PACKED_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class TokenSlice(NamedTuple):
    """A slice of ``length`` tokens from a piece, starting at offset ``skipped``."""

    piece: int
    skipped: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    max_padding: float = 0.01,
    group_pieces: int = 2048,
    low_memory: bool = False,
) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into sequences of at most ``capacity`` tokens, and return one row per piece.

    A document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece stores
    ``length`` tokens from ``start`` as little-endian 32-bit integers in ``ids``, and is placed at ``offset`` in
    ``sequence_id``. Padding is bounded by the fraction ``max_padding`` plus one sequence per group. Only the driver
    reads ``tokenizer_file``. ``low_memory`` gives the same result with less worker memory and more CPU time.

    A null or empty text encodes to just ``eos_id``. Every row is packed, including duplicates and rows with a
    null id. Other columns are ignored. For distinct rows, the result is independent of input partitioning.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    expected_pieces = 1 + F.floor(
        F.coalesce(F.octet_length("text"), F.lit(0))
        / (TYPICAL_BYTES_PER_TOKEN * capacity)
    )
    num_groups = math.ceil(
        (documents.agg(F.sum(expected_pieces)).first()[0] or 1) / group_pieces
    )
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    if low_memory:
        limit_arrow_batch_size(documents.sparkSession)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (
            Encoder(tokenizer_config, LOW_MEMORY_WORDS)
            if low_memory
            else Encoder(tokenizer_config)
        )
        occurrences = Counter()
        for batch in batches:
            for row_slice in slices(
                batch["text"], LOW_MEMORY_SLICE_BYTES if low_memory else ENCODED_BYTES
            ):
                yield _split_documents(
                    batch[row_slice], encoder, occurrences, eos_id, capacity
                )
                if low_memory:
                    release_memory()
        del encoder
        release_memory()

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _assign_sequences(pieces, key[0].as_py() << 32, capacity, max_padding)

    pieces = texts.mapInArrow(tokenise, PIECE_SCHEMA)
    keyed_pieces = pieces.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(num_groups))
    )
    return keyed_pieces.groupBy("group").applyInArrow(pack_group, PACKED_PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with padded ``ids`` and the piece ``lengths``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids, capacity * TOKEN_ID_BYTES, F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _split_documents(
    batch: pa.RecordBatch,
    encoder: Encoder,
    occurrences: Counter,
    eos_id: int,
    capacity: int,
) -> pa.RecordBatch:
    """Tokenise documents and split them at ``capacity``. Duplicate rows are numbered to spread them across groups."""
    ids, offsets = encoder.encode(batch["text"])
    eos_bytes = eos_id.to_bytes(TOKEN_ID_BYTES, "little")
    step = capacity * TOKEN_ID_BYTES
    rows = []
    for doc_id, start, end in zip(
        batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
    ):
        data = ids[start:end].astype("<u4", copy=False).tobytes() + eos_bytes
        row_key = doc_id, xxhash.xxh3_64_intdigest(data)
        occurrences[row_key] += 1
        for pos in range(0, len(data), step):
            rows.append(
                (
                    doc_id,
                    pos // TOKEN_ID_BYTES,
                    len(data) // TOKEN_ID_BYTES,
                    data[pos : pos + step],
                    occurrences[row_key],
                )
            )
    return _to_record_batch(rows, PIECE_SCHEMA)


def _to_record_batch(rows: Sequence[tuple], schema_ddl: str) -> pa.RecordBatch:
    arrow_types = {"long": pa.int64(), "binary": pa.binary()}
    fields = [
        (name, arrow_types[type_name])
        for name, type_name in map(str.split, schema_ddl.split(","))
    ]
    return pa.record_batch(list(zip(*rows)), pa.schema(fields))


def _assign_sequences(
    pieces: pa.Table, first_sequence_id: int, capacity: int, max_padding: float
) -> pa.Table:
    order = pc.sort_indices(
        pieces,
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")],
    )
    columns = (
        pieces[name].take(order).to_pylist()
        for name in ("doc_id", "start", "doc_tokens", "ids")
    )
    doc_ids, starts, doc_tokens, ids = columns
    windows = pack_windows(
        [len(data) // TOKEN_ID_BYTES for data in ids], capacity, max_padding
    )
    rows = []
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece, skipped, length in window:
            data = ids[piece][
                skipped * TOKEN_ID_BYTES : (skipped + length) * TOKEN_ID_BYTES
            ]
            rows.append(
                (
                    doc_ids[piece],
                    starts[piece] + skipped,
                    length,
                    doc_tokens[piece],
                    sequence_id,
                    offset,
                    data,
                )
            )
            offset += length
    return pa.Table.from_batches([_to_record_batch(rows, PACKED_PIECE_SCHEMA)])


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[TokenSlice]]:
    """Bin-pack pieces of at most ``capacity`` tokens into as few windows as differencing allows.

    The window count starts at its lower bound and increases while any window exceeds the capacity. Some
    inputs never pack well, such as pieces that are all just over half a window. If another window would push
    padding above ``max_padding``, the overflow is split off and moved to windows with spare capacity instead.
    """
    full_windows = [
        [TokenSlice(piece, 0, length)]
        for piece, length in enumerate(lengths)
        if length == capacity
    ]
    short_slices = [
        TokenSlice(piece, 0, length)
        for piece, length in enumerate(lengths)
        if length < capacity
    ]
    if not short_slices:
        return full_windows
    num_tokens = _count_window_tokens(short_slices)
    num_windows = math.ceil(num_tokens / capacity)
    while True:
        windows = partition_by_differencing(short_slices, num_windows)
        if max(map(_count_window_tokens, windows)) <= capacity:
            return full_windows + windows
        if 1 - num_tokens / ((num_windows + 1) * capacity) > max_padding:
            return full_windows + _rebalance_windows(windows, capacity)
        num_windows += 1


def partition_by_differencing(
    token_slices: Sequence[TokenSlice], num_windows: int
) -> list[list[TokenSlice]]:
    """Partition slices into at most ``num_windows`` windows of nearly equal load (Karmarkar and Karp, 1982).

    Each slice starts as its own partial partition. The two partitions with the largest load spread are merged,
    pairing the heaviest window of one with the lightest of the other, until one remains. A partition stores only
    its non-empty windows, as a heap of ``(load, slices)``, so merge cost is bounded by the smaller partition.
    """
    queue = [
        (
            -token_slice.length,
            index,
            token_slice.length,
            [(token_slice.length, [token_slice])],
        )
        for index, token_slice in enumerate(token_slices)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, index, max_load, left), (_, _, right_max_load, right) = heapq.heappop(
            queue
        ), heapq.heappop(queue)
        incoming, windows = sorted((left, right), key=len)
        num_empty = min(num_windows - len(windows), len(incoming))
        lightest = [(0, [])] * num_empty + [
            heapq.heappop(windows) for _ in range(len(incoming) - num_empty)
        ]
        max_load = max(max_load, right_max_load)
        for (load, window), (incoming_load, incoming_window) in zip(
            lightest, sorted(incoming, reverse=True)
        ):
            heapq.heappush(windows, (load + incoming_load, window + incoming_window))
            max_load = max(max_load, load + incoming_load)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, index, max_load, windows))
    return [window for _, window in queue[0][-1]]


def _count_window_tokens(window: Sequence[TokenSlice]) -> int:
    return sum(token_slice.length for token_slice in window)


def _rebalance_windows(
    windows: list[list[TokenSlice]], capacity: int
) -> list[list[TokenSlice]]:
    """Move each window's overflow to windows with spare capacity, taking from its longest slice first."""
    overflow: list[TokenSlice] = []
    for window in windows:
        window.sort(key=lambda token_slice: token_slice.length)
        _move_tokens(window, overflow, _count_window_tokens(window) - capacity)
    for window in sorted(windows, key=_count_window_tokens):
        _move_tokens(overflow, window, capacity - _count_window_tokens(window))
    return windows


def _move_tokens(
    source: list[TokenSlice], target: list[TokenSlice], num_tokens: int
) -> None:
    while num_tokens > 0 and source:
        piece, skipped, length = source.pop()
        num_moved = min(length, num_tokens)
        if num_moved < length:
            source.append(TokenSlice(piece, skipped, length - num_moved))
        target.append(TokenSlice(piece, skipped + length - num_moved, num_moved))
        num_tokens -= num_moved
