"""Document-level text statistics and the derived feature vectors used by the quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from flowweir.llm.texts import (
    TokenizedTexts,
    counts_to_bounds,
    apply_text_udf,
    concat_ranges,
    segment_sums,
    split_words,
    hash_ngrams,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,"
REPEAT_NGRAM_SIZE = 5
SHORT_WORD_LENGTH = 3

# (numerator, denominator, typical ratio in prose, scale). The scale is a minor difference in arcsine units.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.0, 0.05),
    ("n_marks", "word_chars", 0.0, 0.05),
    ("n_capitals", "word_chars", 0.03, 0.07),
    ("n_digits", "word_chars", 0.0, 0.10),
    ("n_stops", "word_chars", 0.03, 0.05),
    ("n_short_words", "n_words", 0.4, 0.07),
    ("n_echoes", "n_words", 0.01, 0.05),
    ("n_repeat_words", "n_words", 0.0, 0.15),
    ("n_dup_lines", "n_lines", 0.0, 0.20),
)
USUAL_WORD_LENGTH, WORD_LENGTH_UNIT = 5, 0.10
# Additive smoothing towards typical prose, so that short texts do not produce extreme feature values.
PSEUDOCOUNTS = {"n_words": 10, "word_chars": 10 * USUAL_WORD_LENGTH, "n_lines": 2}

DIMENSION = len(RATIO_FEATURES) + 1
# Features are quantised to this step, so their sums and products are exact and independent of row order.
RESOLUTION = 1 / 64


def text_statistics(text: Column | str) -> Column:
    """Return a struct with the ``features`` vector and the counts below. Counts are 0 for null or empty text.

    - ``n_words``: words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in 5-grams that occur more than once in the text.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * DIMENSION
        features = pa.ListArray.from_arrays(offsets, transform(counts).ravel())
        return pa.StructArray.from_arrays(
            [*(counts[name] for name in COUNT_COLUMNS), features],
            [*COUNT_COLUMNS, "features"],
        )

    return apply_text_udf(
        compute_statistics,
        ", ".join(
            [*(f"{name} long" for name in COUNT_COLUMNS), "features array<double>"]
        ),
        text,
    )


def transform(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one feature vector per text: log mean word length and the variance-stabilised ``RATIO_FEATURES``."""
    mean_word_length = (counts["word_chars"] + PSEUDOCOUNTS["word_chars"]) / (
        counts["n_words"] + PSEUDOCOUNTS["n_words"]
    )
    features = [np.log(mean_word_length / USUAL_WORD_LENGTH) / WORD_LENGTH_UNIT]
    for numerator, denominator, prior, scale in RATIO_FEATURES:
        ratio = (counts[numerator] + prior * PSEUDOCOUNTS[denominator]) / (
            counts[denominator] + PSEUDOCOUNTS[denominator]
        )
        features.append(np.arcsin(np.sqrt(ratio)) / scale)
    return np.round(np.column_stack(features) / RESOLUTION) * RESOLUTION


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the word, character and line counts for each text in a batch."""
    words = split_words(texts)
    repeats_previous = np.append(np.diff(words.codes, prepend=-1) == 0, False)
    repeats_previous[words.bounds] = False
    return {
        "n_words": np.diff(words.bounds),
        "n_echoes": segment_sums(repeats_previous[:-1], words.bounds),
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: segment_sums(counts[words.codes], words.bounds)
            for name, counts in _compute_word_statistics(words.vocabulary).items()
        },
        **_count_lines(texts),
    }


def _compute_word_statistics(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute each distinct word's contribution to the text counts."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    characters = np.frombuffer(
        "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<U1"
    )
    code_points = characters.view(np.uint32)
    is_symbol, is_punctuation = (
        np.isin(code_points, list(map(ord, charset)))
        for charset in (SYMBOLS, PUNCTUATION)
    )
    masks = {
        "n_symbols": is_symbol,
        "n_stops": is_punctuation,
        "n_marks": ~(np.char.isalnum(characters) | is_symbol | is_punctuation),
        "n_capitals": np.char.isupper(characters),
        "n_digits": np.char.isdigit(characters),
    }
    bounds = counts_to_bounds(lengths)
    counts = {name: segment_sums(mask, bounds) for name, mask in masks.items()}
    return {
        "word_chars": lengths,
        "n_short_words": lengths <= SHORT_WORD_LENGTH,
        **counts,
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    hashes, counts = hash_ngrams(words, REPEAT_NGRAM_SIZE)
    hashes += np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    order = hashes.argsort()
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = concat_ranges(words.bounds[:-1], counts)[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct_lines = np.bincount(
        np.unique(text_indices << 32 | line_codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct_lines}
