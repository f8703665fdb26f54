"""Test that packed pieces reassemble into the token IDs produced by the reference tokenizer."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cratecast.llm.packing import (
    DocumentPiece,
    ContextTiers,
    assemble_sequences,
    fill_windows,
    pack_documents,
    build_step_groups,
)
from cratecast.llm.queries import PACKING_TOKENIZER, packed_pieces
from cratecast.llm.tokenization import (
    read_tokenizer,
    build_text_encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support import records, settings


def encode_with_reference_tokenizer(texts, name=PACKING_TOKENIZER):
    encodings = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def concat_contiguous_pieces(pieces, key_col, offset_col):
    """Concatenate the token IDs for each key, asserting that its pieces are contiguous."""
    ids_by_key = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == len(ids_by_key[piece[key_col]])
        ids_by_key[piece[key_col]] += np.frombuffer(piece["ids"], "<u4").tolist()
    return ids_by_key


def test_pieces_reconstruct_documents_and_sequences_regardless_of_partitioning(
    spark, small_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(row["text"] for row in table(small_dir, "documents")),
    ]

    def pack(df):
        return pack_documents(
            df,
            resolve_tokenizer_path(PACKING_TOKENIZER),
            end_id=50256,
            pool_bytes=200_000,
        )

    packed_df = pack(make_documents(spark, texts))
    pieces = records(packed_df.orderBy("doc_id", "start"))
    expected = {
        doc_id: [*ids, 50256]
        for doc_id, ids in enumerate(
            encode_with_reference_tokenizer([text or "" for text in texts])
        )
    }
    assert concat_contiguous_pieces(pieces, "doc_id", "start") == expected
    assert all(
        piece["doc_tokens"] == len(expected[piece["doc_id"]]) for piece in pieces
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            records(
                pack(make_documents(spark, texts).repartition(3)).orderBy(
                    "doc_id", "start"
                )
            )
            == pieces
        )

    sequences = concat_contiguous_pieces(pieces, "sequence_id", "offset")
    for row in assemble_sequences(packed_df).collect():
        padding = [0] * (row.window - row.n_tokens)
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == sequences.pop(row.sequence_id) + padding
        )
    assert not sequences


def test_sample_data_packs_with_low_padding_and_few_extra_splits(spark, medium_dir):
    pieces = packed_pieces(spark, medium_dir).toPandas()
    sequences = pieces.groupby("sequence_id").agg(
        {"length": "sum", "window": "max", "step_group": "max"}
    )
    assert (
        sequences.length <= sequences.window
    ).all() and sequences.window.max() == 1024
    assert (
        sequences.window.nunique() > 1
        and sequences.length.sum() > 0.995 * sequences.window.sum()
    )
    assert (pieces.start % 1024 > 0).sum() < 0.15 * pieces.doc_id.nunique()
    windows_by_step = sequences.groupby("step_group").window
    assert (
        windows_by_step.nunique().max() == 1
        and windows_by_step.sum().max() == ContextTiers().step_tokens
    )


@pytest.mark.parametrize("ids", [[], [None, 4, 4]])
def test_every_row_is_packed(spark, ids):
    packed_df = pack_documents(
        make_documents(spark, ["word"] * len(ids), ids),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=0,
    )
    assert [
        (row.doc_id, row.length) for row in packed_df.orderBy("doc_id").collect()
    ] == [(doc_id, 2) for doc_id in ids]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_fragment_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    encode = build_text_encoder(read_tokenizer(None, resolve_tokenizer_path(name)))
    parts = [*"   \n\t\u00a0\u2003\x1f'a7.é", "'s", "the", "<|endoftext|>"]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1000)]
        assert encode(pa.array(texts)).to_pylist() == encode_with_reference_tokenizer(
            texts, name
        )


def test_long_windows_are_backfilled_from_shorter_tiers():
    sequences_by_window = fill_windows(
        [13, 3, 4, 2, 2, 7], ContextTiers((2, 4, 8), step_tokens=8, max_padding=1)
    )
    lengths = {
        window: [
            [piece.length for piece in pieces] for pieces in sequences_by_window[window]
        ]
        for window in sequences_by_window
    }
    assert lengths == {2: [[2], [2]], 4: [[4]], 8: [[8], [7], [5, 3]]}


@example_settings(deadline=None)
@given(st.lists(st.integers(1, 70)))
def test_each_token_is_packed_once_and_at_most_one_window_is_underfilled(doc_lengths):
    sequences_by_window = fill_windows(
        doc_lengths, ContextTiers((4, 16, 32), max_padding=1)
    )
    sequences = [
        (window, pieces)
        for window in sequences_by_window
        for pieces in sequences_by_window[window]
    ]
    packed_tokens = [
        (row, start + i)
        for _, pieces in sequences
        for length, row, start in pieces
        for i in range(length)
    ]
    assert sorted(packed_tokens) == [
        (row, i) for row, length in enumerate(doc_lengths) for i in range(length)
    ]
    paddings = [
        (window - sum(piece.length for piece in pieces), window)
        for window, pieces in sequences
    ]
    assert all(0 <= padding <= (window == 32) for padding, window in paddings[:-1])


def test_step_groups_have_equal_attention_cost():
    sequences = [
        [DocumentPiece(length, 0, 0)] * (8 // length)
        for length in (8, 8, 4, 4, 2, 2, 1)
    ]
    costs = [
        sum(piece.length**2 for pieces in group for piece in pieces)
        for group in build_step_groups(sequences, 3)
    ]
    assert costs == [112, 112, 8]


def test_window_sizes_must_be_ascending():
    with pytest.raises(ValueError, match="rising"):
        ContextTiers((512, 256))
