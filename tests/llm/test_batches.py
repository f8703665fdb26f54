"""Test that the Arrow helpers preserve all rows and their order, regardless of batch boundaries."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cratecast.llm.batches import (
    split_batches,
    from_buffers,
    split_words,
    to_buffers,
    align_batches_to_groups,
)

no_deadline = settings(deadline=None)


@no_deadline
@given(
    st.lists(st.integers(0, 5)).map(sorted), st.lists(st.integers(0, 30)).map(sorted)
)
def test_aligned_batches_preserve_groups_and_order(keys, boundaries):
    table = pa.record_batch({"key": pa.array(keys, pa.int64())})
    batches = (
        table[start:end] for start, end in pairwise([0, *boundaries, len(keys) + 30])
    )
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(aligned))


@no_deadline
@given(st.lists(st.text("ab é", max_size=400)))
def test_split_batches_bounds_size_and_preserves_rows(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [chunk["text"].to_pylist() for chunk in split_batches([batch], 600)]
    assert sum(chunks, []) == texts
    assert all(chunk and len("".join(chunk[:-1]).encode()) < 600 for chunk in chunks)


@no_deadline
@given(st.lists(st.text("ab \t\né\u00a0")), st.integers(0, 3))
def test_buffer_round_trip_and_split_words_handle_sliced_arrays(texts, offset):
    sliced = pa.array(texts, pa.string())[offset:]
    assert (
        from_buffers(*to_buffers(sliced)).view(pa.string()).to_pylist()
        == texts[offset:]
    )
    words = split_words(sliced)
    expected = [
        (row, word.decode())
        for row, text in enumerate(texts[offset:])
        for word in text.encode().split()
    ]
    assert (
        list(
            zip(words.rows, words.vocabulary.take(words.codes).to_pylist(), strict=True)
        )
        == expected
    )
