"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A sketch has one 16-bit register per bucket. Each register stores the bucket's minimum hash in floating-point form:
the number of leading zeros, then the mantissa bits that follow the first set bit.
"""

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cratecast.llm.batches import lengths_to_offsets, concat_ranges, split_words

NUM_BUCKETS = 256
MANTISSA_BITS = 10
# Matches the precision of a double, so `frexp` extracts the leading zeros and mantissa exactly.
HASH_BITS = 53
# Random register collision rate for equal-sized sets, from the paper, in units of 2 ** -MANTISSA_BITS.
RANDOM_COLLISION_RATE = 0.1699194871597391
# About one pair in a million is underestimated by this many standard deviations.
ESTIMATE_MARGIN_STDDEVS = 5
# Fractional part of the golden ratio in 64 bits, the standard odd multiplier for hashing.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers that mixes all their bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated 64-bit hashes of each text's word shingles, and each text's offset into them.

    Only ASCII letters are lowercased. A text with fewer than `shingle_size` words produces one shingle of all its
    words, and a blank text produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    n_words = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad each text so that its shingles do not extend into the next text.
    padded_offsets = lengths_to_offsets(n_words + shingle_size)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64
    )[words.codes]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += word_hashes[i : i + padded_offsets[-1]]

    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return (
        hashes[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence[:-1])[offsets],
    )


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a HyperMinHash sketch for each set, returning one row of registers per set.

    Small sets leave buckets empty, and empty LSH bands would make all short texts collide. These sets are densified
    by rehashing, doubling the number of seeds each round, until every bucket is filled. Filled buckets are not updated.
    """
    empty_sentinel = 2**HASH_BITS
    sizes = np.diff(offsets)
    min_hashes = np.full((len(sizes), NUM_BUCKETS), empty_sentinel, np.uint64)
    unfilled_rows = np.flatnonzero(sizes)
    for attempt in count():
        if not len(unfilled_rows):
            break
        seeds = splitmix64_mix(
            np.arange(2**attempt, 2 ** (attempt + 1), dtype=np.uint64) * GOLDEN_RATIO
        )
        seeded_hashes = splitmix64_mix(
            hashes[concat_ranges(offsets[unfilled_rows], sizes[unfilled_rows])]
            ^ seeds[:, None]
        )
        bucket_indices = np.repeat(
            np.arange(len(unfilled_rows)) * NUM_BUCKETS, sizes[unfilled_rows]
        ) + (seeded_hashes.view(np.int64) & (NUM_BUCKETS - 1))
        new_min_hashes = np.full(
            (len(unfilled_rows), NUM_BUCKETS), empty_sentinel, np.uint64
        )
        np.minimum.at(
            new_min_hashes.ravel(),
            bucket_indices.ravel(),
            seeded_hashes.ravel() >> (64 - HASH_BITS),
        )
        prev_min_hashes = min_hashes[unfilled_rows]
        min_hashes[unfilled_rows] = merged = np.where(
            prev_min_hashes == empty_sentinel, new_min_hashes, prev_min_hashes
        )
        unfilled_rows = unfilled_rows[(merged == empty_sentinel).any(axis=1)]
    fraction, exponent = np.frexp(min_hashes.clip(1, empty_sentinel - 1).astype(float))
    leading_zeros = HASH_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
    return (leading_zeros << MANTISSA_BITS | mantissa).astype(np.uint16)


def estimate_jaccard(
    match_counts: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from matching register counts, correcting for collisions caused by compression."""
    size_ratio = np.maximum(left_sizes, NUM_BUCKETS) / np.maximum(
        right_sizes, NUM_BUCKETS
    )
    collision_rate = (
        RANDOM_COLLISION_RATE
        * 2.0**-MANTISSA_BITS
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
    )
    return (match_counts / NUM_BUCKETS - collision_rate) / (1 - collision_rate)


def jaccard_estimate_lower_bound(similarity: float) -> float:
    """Return the estimate below which a pair is very unlikely to reach the given Jaccard similarity."""
    return (
        similarity
        - ESTIMATE_MARGIN_STDDEVS
        * math.sqrt(similarity * (1 - similarity) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )
