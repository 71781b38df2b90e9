"""Word shingling and locality-sensitive hashing (LSH) with one-permutation MinHash."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from flowweir.llm.texts import (
    counts_to_bounds,
    apply_text_udf,
    segment_sums,
    hash_uint64,
    split_words,
    hash_ngrams,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class MinHash:
    """Computes shingle sets and LSH buckets. ASCII letters are lowercased, and each shingle has ``width`` words.

    Sets with Jaccard similarity J collide in a band with probability ``J ** band_size``, and a match is detected
    if they share at least ``least_shared`` buckets. With the defaults, the false negative rate is 3 in a million
    at J = 0.75 and 6 in a billion at J = 0.8. Bands are not independent for very small sets, which raises the rate
    to about 1 in 20,000 at J = 0.75. Requiring collisions in several of many bands filters out most documents
    that share only a passage.
    """

    width: int = 5
    bands: int = 48
    band_size: int = 4
    least_shared: int = 3

    def shingles(self, text: Column | str) -> Column:
        """Return the distinct shingles of the full text as 64-bit hashes."""

        def shingle_batch(texts: pa.Array) -> pa.Array:
            hashes, bounds = self.sets(texts)
            return pa.ListArray.from_arrays(
                bounds.astype(np.int32), hashes.view(np.int64)
            )

        return apply_text_udf(shingle_batch, "array<long>", text)

    def sketch(self, text: Column | str) -> Column:
        """Return the shingle set's size ``n_shingles``, its 128-bit ``digest`` and its ``buckets`` (one per band)."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            hashes, bounds = self.sets(texts)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in zip(bounds, bounds[1:])
            ]
            banded = self.signatures(hashes, bounds).reshape(
                len(texts), self.band_size, self.bands
            )
            buckets = hash_uint64(np.arange(self.bands, dtype=np.uint64))
            for row in range(self.band_size):
                buckets = hash_uint64(buckets ^ banded[:, row])
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.bands
            bucket_lists = pa.ListArray.from_arrays(
                offsets, buckets.ravel().view(np.int64)
            )
            return pa.StructArray.from_arrays(
                [np.diff(bounds), digests, bucket_lists],
                ["n_shingles", "digest", "buckets"],
            )

        return apply_text_udf(sketch_batch, SKETCH_SCHEMA, text)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in a flat array, along with the per-text bounds."""
        hashes, counts = hash_ngrams(split_words(pc.ascii_lower(texts)), self.width)
        bounds = counts_to_bounds(counts)
        for start, stop in zip(bounds, bounds[1:]):
            hashes[start:stop].sort()
        is_first = _run_starts(hashes, bounds)
        return hashes[is_first], counts_to_bounds(segment_sums(is_first, bounds))

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one signature per set by splitting the hash range into bins and taking the minimum of each.

        Each empty bin copies the value of the first originally non-empty bin in its probe sequence. Sequences are
        specific to each bin and shared by all sets (optimal densification; Shrivastava, 2017).
        """
        num_bins = self.bands * self.band_size
        bins = ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).view(
            np.int64
        )
        min_indices = np.flatnonzero(_run_starts(bins, bounds))
        cells = (
            np.searchsorted(bounds, min_indices, side="right") - 1,
            bins[min_indices],
        )
        minima = np.zeros((len(bounds) - 1, num_bins), np.uint64)
        filled = np.zeros((len(bounds) - 1, num_bins), bool)
        minima[cells], filled[cells] = hashes[min_indices], True

        probes = (
            hash_uint64(np.arange(num_bins * num_bins, dtype=np.uint64))
            .reshape(num_bins, num_bins)
            .argsort(axis=0)
        )
        rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe in probes:
            found = filled[rows, probe[empty_bins]]
            minima[rows[found], empty_bins[found]] = minima[
                rows[found], probe[empty_bins[found]]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return minima


def _run_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a text's segment or differ from the previous value."""
    mask = np.ones(len(values) + 1, bool)
    mask[1:-1] = values[1:] != values[:-1]
    mask[bounds] = True
    return mask[:-1]
