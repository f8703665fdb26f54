"""Subword lattice over a batch of texts, built with a suffix array and decoded by left-to-right edge relaxation."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratecast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_boundaries,
    to_buffers,
)

# Placeholder for out-of-vocabulary characters. It is a surrogate, so it never occurs in valid text.
UNKNOWN_CHAR = "\ud800"
# Number of low sort key bits that hold symbols; the higher bits identify the group of suffixes sharing a prefix.
KEY_BITS = 42
MAX_CACHED_PAIRS = 400_000


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)


class PieceLattice:
    """Segments texts into `pieces`, which must include UNKNOWN_CHAR and every character used by the other pieces.

    A unigram model selects the path with the highest sum of `scores`. A BPE model (`is_bpe`) selects the unique
    path on which every pair of adjacent pieces is reproduced by applying the merges, in score order, to their
    concatenation. This is equivalent to running BPE on the whole text.
    """

    def __init__(self, pieces: list[str], scores: list[float], is_bpe: bool) -> None:
        self._pieces = pieces
        self._scores = np.array(scores)
        self._by_merges = is_bpe
        self._score_of = dict(zip(pieces, scores, strict=True))
        self._lengths = np.array(list(map(len, pieces)))
        self._stays_apart = lru_cache(MAX_CACHED_PAIRS)(self._merge_pair)

        code_points = _to_code_points("".join(pieces))
        alphabet = np.unique(code_points)
        # Symbol 0 is reserved as the separator between texts.
        self._symbols = np.full(
            0x110000, np.searchsorted(alphabet, ord(UNKNOWN_CHAR)) + 1, np.int32
        )
        self._symbols[alphabet] = np.arange(len(alphabet)) + 1
        self._bits = len(alphabet).bit_length()
        self._stride = KEY_BITS // self._bits
        self._depth = -(-self._lengths.max() // self._stride) * self._stride

        # For each stride of each piece, compute the lowest and highest sort key of a suffix that starts with it.
        padded = np.zeros((len(pieces), self._depth), np.int64)
        padded[np.arange(self._depth) < self._lengths[:, None]] = self._symbols[
            code_points
        ]
        place_values = 1 << self._bits * np.arange(self._stride)[::-1]
        strides = padded.reshape(len(pieces), -1, self._stride)
        self._lowest, self._highest = (
            strides @ place_values,
            np.where(strides, strides, 2**self._bits - 1) @ place_values,
        )

    def segment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment non-empty texts, returning the piece ids in order, each piece's first code point and per-text offsets."""
        text_lengths = pc.utf8_length(texts).to_numpy()
        text_offsets = lengths_to_offsets(text_lengths + 1)
        positions = concat_ranges(text_offsets[:-1], text_lengths)
        code_points, symbols, position_in_text = np.zeros(
            (3, text_offsets[-1] + self._depth), np.int64
        )
        code_points[positions] = _to_code_points(
            to_buffers(texts)[0].tobytes().decode()
        )
        symbols[positions] = self._symbols[code_points[positions]]
        position_in_text[positions] = positions - np.repeat(
            text_offsets[:-1], text_lengths
        )

        starts, pieces = self._occurrences(symbols, positions)
        order = np.argsort(
            position_in_text[starts].astype(np.min_scalar_type(text_lengths.max())),
            kind="stable",
        )
        starts, pieces = starts[order], pieces[order]
        backpointers = self._relax(
            starts, pieces, run_boundaries(position_in_text[starts]), text_offsets
        )

        best_path = np.full(text_offsets[-1], -1)
        cursors = text_offsets[1:] - 1
        while len(cursors):
            pieces = backpointers[cursors]
            cursors = cursors - self._lengths[pieces]
            best_path[cursors] = pieces
            cursors = cursors[position_in_text[cursors] > 0]
        starts = np.flatnonzero(best_path >= 0)
        return (
            best_path[starts],
            code_points[starts],
            np.searchsorted(starts, text_offsets),
        )

    def _occurrences(
        self, symbols: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every match, found by binary search in the suffix array.

        The array is sorted a few symbols at a time, and refined only within the ranges that longer pieces still match.
        """
        keys_by_position = np.zeros(len(symbols) - self._stride + 1, np.int64)
        for offset in range(self._stride):
            keys_by_position = (
                keys_by_position << self._bits
                | symbols[offset : offset + len(keys_by_position)]
            )
        pieces = np.arange(len(self._pieces))
        suffix_group, piece_group, matches = 0, 0, []
        for level, depth in enumerate(range(0, self._depth, self._stride)):
            keys = suffix_group << KEY_BITS | keys_by_position[suffixes + depth]
            order = np.argsort(keys)
            keys, suffixes = keys[order], suffixes[order]
            range_starts = np.searchsorted(
                keys, piece_group << KEY_BITS | self._lowest[pieces, level]
            )
            counts = (
                np.searchsorted(
                    keys,
                    piece_group << KEY_BITS | self._highest[pieces, level],
                    "right",
                )
                - range_starts
            )
            is_complete = self._lengths[pieces] <= depth + self._stride
            matches.append(
                (
                    suffixes[
                        concat_ranges(range_starts[is_complete], counts[is_complete])
                    ],
                    np.repeat(pieces[is_complete], counts[is_complete]),
                )
            )

            is_partial_match = ~is_complete & (counts > 0)
            starts, first_indices, piece_group = np.unique(
                range_starts[is_partial_match], return_index=True, return_inverse=True
            )
            pieces = pieces[is_partial_match]
            group_sizes = counts[is_partial_match][first_indices]
            suffixes = suffixes[concat_ranges(starts, group_sizes)]
            suffix_group = np.repeat(np.arange(len(starts)), group_sizes)
        starts, pieces = zip(*matches, strict=True)
        return np.concatenate(starts), np.concatenate(pieces)

    def _relax(
        self,
        starts: np.ndarray,
        pieces: np.ndarray,
        step_bounds: np.ndarray,
        text_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the last piece on the best path to each position. Each step relaxes one position's edges in all texts."""
        backpointers = np.full(text_offsets[-1], -1)
        best_scores = np.full(text_offsets[-1], -np.inf)
        best_scores[text_offsets[:-1]] = 0
        for step_start, step_end in pairwise(step_bounds.tolist()):
            start = starts[step_start:step_end]
            piece = pieces[step_start:step_end]
            end = start + self._lengths[piece]
            if self._by_merges:
                pair_keys, inverse = np.unique(
                    backpointers[start] * len(self._pieces) + piece, return_inverse=True
                )
                should_update = np.fromiter(
                    map(self._stays_apart, pair_keys.tolist()), bool
                )[inverse]
            else:
                candidate_scores = best_scores[start] + self._scores[piece]
                should_update = candidate_scores > best_scores[end]
                best_scores[end[should_update]] = candidate_scores[should_update]
            backpointers[end[should_update]] = piece[should_update]
        return backpointers

    def _merge_pair(self, pair_key: int) -> bool:
        """Check whether BPE on two concatenated pieces reproduces them. The previous piece is -1 at the start of a text."""
        prev_piece, piece = divmod(pair_key, len(self._pieces))
        expected = (
            [self._pieces[prev_piece], self._pieces[piece]]
            if prev_piece >= 0
            else [self._pieces[piece]]
        )
        parts = list("".join(expected))
        get_score = self._score_of.get
        neg_inf = -np.inf
        scores = [get_score(left + right, neg_inf) for left, right in pairwise(parts)]
        while (best_score := max(scores, default=neg_inf)) > neg_inf:
            idx = scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(parts[idx - 1] + parts[idx], neg_inf)
            if idx < len(scores):
                scores[idx] = get_score(parts[idx] + parts[idx + 1], neg_inf)
        return parts == expected
