"""Batch encoding of texts into token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowweir.llm.texts import counts_to_bounds, split_words, hash_words

TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
SLOTS_PER_WORD = 4
# Memory budget per cached word, including its ids. The cache is cleared sooner if entries average more than this.
BYTES_PER_WORD = 64
WORDS_PER_CALL = 256
# Words of printable ASCII and Latin-1 letters, whose byte length is unchanged by lowercasing and Unicode composition.
PLAIN_WORD_PATTERN = "^[!-~À-ÿ]+$"


class Encoder:
    """Encodes texts with a ``tokenizers`` definition, without special tokens, padding or truncation.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's ids do not depend on its context.
    In that case the ids of up to about ``remembered_words`` words are cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 500_000):
        self.remembered_words = remembered_words
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        word_suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        self.by_word = bool(word_suffix) and self._ids(" a \t\n\v\f\r b ") == self._ids(
            "a"
        ) + self._ids("b")
        token_to_id = self.tokenizer.get_vocab()
        self.token_lengths = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self.token_lengths[list(token_to_id.values())] = [
            len(token.removesuffix(word_suffix)) for token in token_to_id
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            id_lists = pa.array(map(self._ids, texts.to_pylist()), TOKEN_IDS_TYPE)
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = split_words(texts)
        id_lists = self._look_up(words.vocabulary.cast(pa.large_string())).take(
            words.codes
        )
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([""], pa.large_string()), pa.array(
            [[]], TOKEN_IDS_TYPE
        )
        self.places = np.zeros(SLOTS_PER_WORD * self.remembered_words, np.int32)

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding cache misses. A word evicted by a hash collision is re-encoded."""
        cache_bytes = self.known_words.nbytes + self.known_ids.nbytes
        if (
            max(len(self.known_words), cache_bytes // BYTES_PER_WORD)
            > self.remembered_words
        ):
            self._forget()
        slots = hash_words(vocabulary) % np.uint64(len(self.places))
        cache_indices = self.places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self.known_words.take(cache_indices), vocabulary)
        )
        is_plain = np.asarray(
            pc.match_substring_regex(vocabulary.take(misses), PLAIN_WORD_PATTERN)
        )
        for indices, encode in (
            (misses[is_plain], self._encode_together),
            (misses[~is_plain], self._encode_apart),
        ):
            words = vocabulary.take(indices)
            cache_indices[indices] = len(self.known_words) + np.arange(len(indices))
            batches = (
                words[start : start + WORDS_PER_CALL]
                for start in range(0, len(indices), WORDS_PER_CALL)
            )
            self.known_ids = pa.concat_arrays([self.known_ids, *map(encode, batches)])
            self.known_words = pa.concat_arrays([self.known_words, words])
        self.places[slots] = cache_indices
        return self.known_ids.take(cache_indices)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words as one string, which is twice as fast, or separately if token and word offsets do not align."""
        ids = np.array(
            self._ids(" ".join(words.to_numpy(zero_copy_only=False))), np.uint32
        )
        token_bounds = counts_to_bounds(self.token_lengths[ids])
        word_bounds = counts_to_bounds(pc.binary_length(words).to_numpy())
        offsets = token_bounds.searchsorted(word_bounds)
        if offsets[-1] != len(ids) or (token_bounds[offsets] != word_bounds).any():
            return self._encode_apart(words)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            counts_to_bounds(counts), np.array(encoding.ids, np.uint32)
        )
