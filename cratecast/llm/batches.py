"""Executor-side helpers for Arrow record batches: size limits, buffer access and group boundaries."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Batches:
    """Split batches into chunks of at most `max_bytes` of text, not counting each chunk's last row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )[:-1]
        for start, end in pairwise(run_boundaries(row_offsets // max_bytes)):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch the input so that no group spans two batches. The input must be sorted by non-null `keys`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if pending and any(pending[-1][key][-1] != batch[key][0] for key in keys):
            yield pa.concat_batches(pending)
            pending = []
        if last_group_start := group_boundaries(batch, *keys)[-2]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def group_boundaries(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the `run_boundaries` of the given non-null key columns."""
    return run_boundaries(*columns_to_numpy(batch, *keys))


def run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def columns_to_numpy(
    batch: pa.RecordBatch | pa.Table, *columns: str
) -> list[np.ndarray]:
    """Convert the given non-null columns to NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: their cumulative sum with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null texts, and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of `data` between `offsets`, without copying the data."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the slices of `values` between `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return each list's offset into the flattened values, treating null lists as empty."""
    return lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order, each with its index into `vocabulary` and its source row."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        pc.list_parent_indices(word_lists).to_numpy()[is_non_empty],
    )
