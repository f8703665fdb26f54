"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from cratecast.llm import sentence_pieces, tokenization
from cratecast.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_encodings
from cratecast.llm.sentence_pieces import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    decode_pieces,
    encode_pieces,
)
from cratecast.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support import create_df, settings

USER_DEFINED_PIECE_TYPE = 4


def generate_random_texts(alphabet, count=150):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(count)]


def write_model(path, model_type, pieces):
    """Write a model file from (piece, score, type) tuples, without normalisation or byte pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, bytes([0x18, model_type]))
    )
    return str(path)


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokenization, "REMEMBERED_FRAGMENTS", 300)
    monkeypatch.setattr(sentence_pieces, "LATTICE_BYTES", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> ▁mark",
        " " * 70,
        generate_text(1, 50_000),
        *generate_random_texts("  \n=-.aeinrst01éя語😀\U000f0000"),
    ]
    texts += [row["text"] for row in table(small_dir, "documents")]
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "15"}):
        encoded = piece_encodings(spark, write_corpus(tmp_path, texts)).collect()
    assert {row.doc_id: row.ids for row in encoded} == dict(
        enumerate(model.encode([text or "" for text in texts]))
    )
    assert [texts[row.doc_id] for row in encoded if not row.lossless] == [
        "<s> <0x41> ▁mark"
    ]

    ids_df = create_df(
        spark, [(row.doc_id, row.ids) for row in encoded], "doc_id long, ids array<int>"
    ).coalesce(1)
    decoded = dict(
        decode_pieces(
            ids_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ).collect()
    )
    assert decoded == {
        doc_id: (text or "").replace("▁", " ") for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("method", [UNIGRAM, BPE])
def test_unigram_and_bpe_handle_unknown_characters(spark, tmp_path, method):
    rng = random.Random(2)
    words = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 7)))
        for _ in range(300)
    }
    pieces = [
        (piece, rng.uniform(-12, -2), NORMAL) for piece in sorted(words | set("abc▁"))
    ]
    path = write_model(
        tmp_path / "own.model",
        method,
        [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), *pieces],
    )
    texts = generate_random_texts("aaabbbccc  xé")
    model = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(make_documents(spark, texts), path).collect()
    assert {row.doc_id: row.ids for row in encoded} == dict(
        enumerate(model.encode(texts))
    )
    assert all(
        row.lossless == (model.decode(row.ids) == texts[row.doc_id]) for row in encoded
    )


def test_decode_handles_null_control_and_invalid_token_ids(spark):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    word_ids = model.encode("word")
    invalid_byte_id = model.piece_to_id("<0xFF>")
    cases = [
        None,
        [],
        [model.bos_id(), *word_ids, *word_ids, model.eos_id()],
        [invalid_byte_id],
        [None],
        [-5],
        [10**6],
    ]
    ids_df = create_df(
        spark, list(enumerate(cases)), "doc_id long, ids array<int>"
    ).coalesce(1)
    texts = [
        text
        for _, text in sorted(
            decode_pieces(
                ids_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
            ).collect()
        )
    ]
    assert texts == [
        "",
        "",
        "word word",
        "\ufffd",
        *[model.decode([model.unk_id()])] * 3,
    ]


@pytest.mark.parametrize("ids", [[], [None, 4, 4]])
def test_encodes_each_row_independently(spark, ids):
    encoded_df = encode_pieces(
        make_documents(spark, ["word"] * len(ids), ids),
        f"file://{resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)}",
    )
    assert [row.lossless for row in encoded_df.collect()] == [True] * len(ids)


def test_rejects_models_with_user_defined_pieces(spark, tmp_path):
    path = write_model(
        tmp_path / "own.model",
        BPE,
        [("<unk>", 0, UNKNOWN), ("<mask>", 0, USER_DEFINED_PIECE_TYPE)],
    )
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(make_documents(spark, []), path)
