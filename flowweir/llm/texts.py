"""Tokenization and n-gram hashing over batches of texts, for Arrow UDFs running on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowweir.llm.expressions import sanitize_text

# Tasks process about this many bytes at a time to bound their temporary arrays. A single text is never split.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA, FIRST_MIX, SECOND_MIX = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, a batch reaches tens of megabytes, and each task holds several
    copies off-heap. The setting is not restored afterwards, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory from the Arrow and system allocators, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    starts = counts_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, with ``limit_arrow_batch_size``. It never receives nulls."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in slices(texts):
                yield func(texts[text_slice])
        release_memory()

    return apply_in_slices(sanitize_text(text))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integers or booleans per segment, with 0 for an empty segment. The segments must cover all values."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + count - 1`` into one array."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> np.uint64(30))) * FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * SECOND_MIX
    return values ^ (values >> np.uint64(31))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: spaces and the control characters from tab to carriage return."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    encoded = flat.dictionary_encode()
    is_word = pc.binary_length(flat).to_numpy() > 0
    counts = segment_sums(is_word, parts.offsets.to_numpy())
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        counts_to_bounds(counts),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def hash_ngrams(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word n-gram, in order, and the number of n-grams in each text.

    A text with fewer than ``ngram_size`` words yields one n-gram of all its words. A text with no words yields none.
    """
    word_hashes = hash_words(words.vocabulary)
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that n-grams do not cross into the next one.
    starts = counts_to_bounds(lengths + ngram_size)
    padded = np.zeros(starts[-1] + ngram_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += padded[offset : offset + len(ngram_hashes)]
    counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
    return hash_uint64(ngram_hashes[concat_ranges(starts[:-1], counts)]), counts
