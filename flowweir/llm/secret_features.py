"""Batch tokenization and feature extraction (token shape, context and file type) for the secret tagger.

A token is a run of letters, digits and ``_-+/``, or any other single non-whitespace character. Each text ends
with an empty sentinel token.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowweir.llm.texts import counts_to_bounds

# Bit flags for the character class of each byte. The first five can be combined within a token.
LOWER, UPPER, DIGIT, JOINER, FOREIGN, MARK, SPACE = (1 << bit for bit in range(7))
NUM_CHAR_CLASS_COMBINATIONS = MARK
BYTE_KINDS = np.full(256, MARK, np.uint8)
BYTE_KINDS[128:] = FOREIGN
BYTE_KINDS[list(string.ascii_lowercase.encode())] = LOWER
BYTE_KINDS[list(string.ascii_uppercase.encode())] = UPPER
BYTE_KINDS[list(string.digits.encode())] = DIGIT
BYTE_KINDS[list(b"_-+/")] = JOINER
BYTE_KINDS[list(string.whitespace.encode())] = SPACE

# Buckets for token length and for the number of character class transitions, defined by their lower bounds.
LENGTH_CLASSES = np.searchsorted([3, 6, 9, 13, 18, 26, 48], np.arange(49), side="right")
CHANGE_CLASSES = np.searchsorted([2, 4, 8], np.arange(9), side="right")
LENGTHS = LENGTH_CLASSES[-1] + 1
CHANGES = CHANGE_CLASSES[-1] + 1
NUM_WORD_SHAPES = NUM_CHAR_CLASS_COMBINATIONS * LENGTHS
NUM_SHAPES = NUM_WORD_SHAPES + 128

# Provider-specific key prefixes and context keywords that describe the following value. The first match wins.
CUE_PATTERNS = (
    r"^(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|AIza|A[KS]IA|npm_|hf_|pypi-|eyJ).{8}",
    r"(?i)(?:passw(?:or)?d|passphrase|passwort|contraseña|(?:^|[_-])(?:pwd|pass))$",
    r"(?i)(?:secret|token|credentials?|(?:api|access|secret|private|account|auth|signing)[_-]?key|(?:^|[_-])auth)$",
    r"^(?:Bearer|Basic)$",
    r"(?i)(?:^|[_-])key$",
    r"(?i)(?:^|[_-])(?:id|uuid|hash|sha\d*|md5|commit|checksum|digest|etag|version|order|serial|path|file|name|user)$",
    r"^//",
    r"^-----|-----$",
)
ANY_CUE_PATTERN = "|".join(f"(?:{cue})" for cue in CUE_PATTERNS)
CUE_WINDOW = 4

PROSE_FILE, SETTINGS_FILE, KEY_FILE = FILE_KINDS = range(3)


class Tokens(NamedTuple):
    """Token byte offsets, relative to each text. The tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``features`` has one column per token, containing feature indices less than ``feature_count``.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    feature_count: int


def extract_token_features(texts: pa.Array) -> Tokens:
    """Tokenize a non-empty batch of texts and extract the features of each token."""
    # Append a NUL byte to each text as its sentinel token.
    data = np.frombuffer(
        b"\0".join([*texts.cast(pa.large_binary()).to_pylist(), b""]), np.uint8
    )
    text_starts = counts_to_bounds(pc.binary_length(texts).to_numpy() + 1)
    char_classes = BYTE_KINDS[data]
    is_non_space = char_classes != SPACE
    in_word = char_classes < MARK
    is_boundary = np.concatenate([[True], ~(in_word[1:] & in_word[:-1]), [True]])
    starts = np.flatnonzero(is_boundary[:-1] & is_non_space)
    ends = np.flatnonzero(is_boundary[1:] & is_non_space) + 1
    bounds = np.searchsorted(starts, text_starts)

    buffers = pa.py_buffer(counts_to_bounds(ends - starts)), pa.py_buffer(
        data[is_non_space]
    )
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    shape, transition_bucket, cue = (
        feature.astype(np.int16)[encoded.indices.to_numpy()]
        for feature in _extract_vocabulary_features(encoded.dictionary)
    )
    adjacent_to_prev = np.concatenate([[False], starts[1:] == ends[:-1]]).astype(
        np.int16
    )
    adjacent_to_prev[bounds[:-1]] = adjacent_to_prev[bounds[1:] - 1] = 0
    file_type = np.repeat(_classify_file_types(texts), np.diff(bounds))

    def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead (behind if negative), padding with 0 at text boundaries."""
        shifted = np.roll(values, -offset)
        for i in range(abs(offset)):
            shifted[
                np.clip(
                    bounds[1:] - 1 - i if offset > 0 else bounds[:-1] + i,
                    bounds[:-1],
                    bounds[1:] - 1,
                )
            ] = 0
        return shifted

    adjacency = adjacent_to_prev * 2 + shift_within_text(adjacent_to_prev, 1)
    templates = [
        (shape * 4 + adjacency, NUM_SHAPES * 4),
        (shape * CHANGES + transition_bucket, NUM_SHAPES * CHANGES),
        (shape * len(FILE_KINDS) + file_type, NUM_SHAPES * len(FILE_KINDS)),
        (transition_bucket * 4 + adjacency, CHANGES * 4),
        (shift_within_text(shape, -1) * 2 + adjacent_to_prev, NUM_SHAPES * 2),
        (shift_within_text(shape * 2 + adjacent_to_prev, 1), NUM_SHAPES * 2),
        (shift_within_text(shape, -2), NUM_SHAPES),
        (shift_within_text(shape * 2 + adjacent_to_prev, 2), NUM_SHAPES * 2),
        *(
            (shift_within_text(cue, -lag), len(CUE_PATTERNS) + 1)
            for lag in range(CUE_WINDOW + 1)
        ),
    ]
    feature_offsets = counts_to_bounds([size for _, size in templates]).tolist()
    features = np.array(
        [values + offset for (values, _), offset in zip(templates, feature_offsets)],
        np.int16,
    )
    text_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return Tokens(
        starts - text_offsets,
        ends - text_offsets,
        bounds,
        features,
        feature_offsets[-1],
    )


def _extract_vocabulary_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shape, transition bucket and cue of each distinct token. Each punctuation mark is its own shape."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    starts = counts_to_bounds(lengths)[:-1]
    data = np.frombuffer(vocabulary.buffers()[2], np.uint8, lengths.sum())
    char_classes = BYTE_KINDS[data]
    class_mask = np.bitwise_or.reduceat(char_classes, starts).astype(np.int64)
    word_shape = class_mask * LENGTHS + LENGTH_CLASSES.take(lengths, mode="clip")
    shape = np.where(
        class_mask == MARK, NUM_WORD_SHAPES + data[starts].astype(np.int64), word_shape
    )

    is_transition = char_classes != np.roll(char_classes, 1)
    is_transition[starts] = False
    transition_bucket = CHANGE_CLASSES.take(
        np.add.reduceat(is_transition, starts, dtype=np.int64), mode="clip"
    )

    cue = np.zeros(len(vocabulary), np.int64)
    cue_indices = np.flatnonzero(pc.match_substring_regex(vocabulary, ANY_CUE_PATTERN))
    matches = [
        np.asarray(pc.match_substring_regex(vocabulary.take(cue_indices), pattern))
        for pattern in CUE_PATTERNS
    ]
    cue[cue_indices] = 1 + np.argmax(matches, axis=0)
    return shape, transition_bucket, cue


def _classify_file_types(texts: pa.Array) -> np.ndarray:
    """Classify each text as a private key file, a config file (multiline and mostly assignments) or prose."""
    n_newlines, n_equals, n_colons = (
        pc.count_substring(texts, char).to_numpy() for char in "\n=:"
    )
    has_private_key = np.asarray(pc.match_substring_regex(texts, "PRIVATE KEY-----"))
    is_config = (n_newlines > 0) & (2 * (n_equals + n_colons) > n_newlines + 1)
    return np.select(
        [has_private_key, is_config], [KEY_FILE, SETTINGS_FILE], PROSE_FILE
    ).astype(np.int16)
