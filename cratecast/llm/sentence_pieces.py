"""Batched encoding and decoding with a SentencePiece model file, without a shuffle.

The `sentencepiece` library is only used to read the vocabulary and apply the model's normalisation. `PieceLattice`
does the segmentation, and only runs on fragments that the task has not already cached.
"""

from collections import defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from cratecast.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches,
    from_buffers,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    run_boundaries,
    to_buffers,
)
from cratecast.llm.corpus import repartition_if_small, select_text_columns
from cratecast.llm.piece_lattice import UNKNOWN_CHAR, PieceLattice
from cratecast.llm.tokenization import FragmentEncoder, read_tokenizer

SPACE_MARK = "▁"
# Field numbers and enum values from SentencePiece's protobuf model format.
PIECES_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10
# Bytes of text per suffix array: large enough to amortise the search for all pieces, small enough for the CPU cache.
LATTICE_BYTES = 256 * 1024


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Return the SentencePiece token `ids` and a `lossless` round-trip flag for each (`doc_id`, `text`) row.

    The round trip is lossy if the model normalises the text or lacks some of its characters, or if the text contains
    SentencePiece's whitespace marker. A null or empty text gives an empty list of ids. Duplicate rows are preserved,
    texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    encode = partial(_encode_batches, _broadcast_model(documents, model_path))
    return repartition_if_small(select_text_columns(documents)).mapInArrow(
        encode, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return the decoded `text` for each (`doc_id`, `ids`) row.

    Null lists and control ids decode to the empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, _broadcast_model(encoded_df, model_path)),
        "doc_id long, text string",
    )


def _broadcast_model(df: DataFrame, path: str) -> Broadcast:
    spark = df.sparkSession
    content = read_tokenizer(spark, path)
    fields = _fields(content)
    piece_types = [
        (_fields(piece)[TYPE_FIELD] or [NORMAL])[0] for piece in fields[PIECES_FIELD]
    ]
    method = (_fields(b"".join(fields[TRAINER_FIELD]))[TYPE_FIELD] or [UNIGRAM])[-1]
    if method not in (UNIGRAM, BPE) or set(piece_types) - {
        NORMAL,
        UNKNOWN,
        CONTROL,
        BYTE,
    }:
        raise ValueError(
            f"{path} must be a unigram or BPE model without user-defined or unused pieces"
        )
    return spark.sparkContext.broadcast((content, np.array(piece_types), method))


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: varints as integers, all others as bytes."""
    pos, fields = 0, defaultdict(list)

    def read_varint() -> int:
        nonlocal pos
        pos += 1
        return (
            byte
            if (byte := message[pos - 1]) < 128
            else byte - 128 + (read_varint() << 7)
        )

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields


class _SentencePieceCodec:
    """Per-task encoder and decoder for a SentencePiece model."""

    def __init__(self, content: bytes, piece_types: np.ndarray, method: int) -> None:
        self._model = model = SentencePieceProcessor(model_proto=content)
        vocab = model.id_to_piece(list(range(len(piece_types))))
        normal_ids = np.flatnonzero(piece_types == NORMAL).tolist()
        pieces = [vocab[piece_id] for piece_id in normal_ids]
        scores = model.get_score(normal_ids)
        unknown_chars = [*sorted(set("".join(pieces)) - set(pieces)), UNKNOWN_CHAR]
        unknown_scores = [min(scores) - UNKNOWN_PENALTY] * len(unknown_chars)
        self._lattice = PieceLattice(
            pieces + unknown_chars, scores + unknown_scores, method == BPE
        )
        self._ids = np.array(
            normal_ids + [model.unk_id()] * len(unknown_chars), np.int32
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        # It is safe to split a text between two characters if no piece contains the byte pair at their boundary.
        can_split = np.ones((256, 256), bool)
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in pieces), np.uint8
        )
        can_split[piece_bytes[:-1], piece_bytes[1:]] = can_split[:, 0x80:0xC0] = False
        self._encode_normalised = FragmentEncoder(can_split, 1, self._encode_fragments)

        # Decoding table: the surface form of each id, followed by the forms used at the start of a text.
        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in vocab]
        initial_surfaces = [
            surface.removeprefix(b" " if model.normalize("a") != "a" else b"")
            for surface in surfaces
        ]
        for piece_id in np.flatnonzero(piece_types != NORMAL).tolist():
            is_byte = piece_types[piece_id] == BYTE
            surface = (
                bytes.fromhex(vocab[piece_id][3:5])
                if is_byte
                else model.decode([piece_id]).encode()
            )
            surfaces[piece_id] = initial_surfaces[piece_id] = surface
        self._surfaces = pa.array(surfaces + initial_surfaces)
        self._is_control = piece_types == CONTROL

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = self._encode_normalised(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.string())
        )
        ids = encoded.flatten().to_numpy()
        is_unknown = ids == self._model.unk_id()
        if not is_unknown.any():
            return encoded
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        offsets = list_offsets(encoded)
        keep_mask = np.concatenate(
            [[True], ~(is_unknown[1:] & is_unknown[:-1]), [True]]
        )
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        encoded = []
        for start, end in pairwise(
            run_boundaries(to_buffers(fragments)[1][:-1] // LATTICE_BYTES)
        ):
            pieces, code_points, offsets = self._lattice.segment(fragments[start:end])
            is_unknown = self._ids[pieces] == self._model.unk_id()
            ids_per_piece = np.where(
                is_unknown, 1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], code_points), 1
            )
            fallback_bytes = (
                code_points[is_unknown]
                .astype("<u4")
                .tobytes()
                .decode("utf-32-le")
                .encode()
            )
            ids = np.repeat(self._ids[pieces], ids_per_piece)
            ids[np.repeat(is_unknown, ids_per_piece)] = self._byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
            encoded.append(
                to_list_array(ids, lengths_to_offsets(ids_per_piece)[offsets])
            )
        return pa.concat_arrays(encoded)

    def decode(self, encoded: pa.ListArray) -> pa.BinaryArray:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(encoded)
        vocab_size = len(self._is_control)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._model.unk_id())
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        initial_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[initial_positions[initial_positions < offsets[1:]]] += vocab_size
        data, byte_offsets = to_buffers(self._surfaces.take(ids))
        return from_buffers(data, byte_offsets[offsets])


def _encode_batches(model: Broadcast, batches: Batches) -> Batches:
    codec = None
    for chunk in split_batches(batches, 2 * MEGABYTE):
        codec = codec or _SentencePieceCodec(*model.value)
        ids = codec.encode(chunk["text"])
        lossless = pc.equal(codec.decode(ids), chunk["text"].cast(pa.binary()))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": ids, "lossless": lossless}
        )


def _decode_batches(model: Broadcast, batches: Batches) -> Batches:
    codec = None
    for batch in batches:
        codec = codec or _SentencePieceCodec(*model.value)
        for start, end in pairwise(
            run_boundaries(list_offsets(batch["ids"])[:-1] // MEGABYTE)
        ):
            texts = [
                text.decode(errors="replace")
                for text in codec.decode(batch["ids"][start:end]).to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"][start:end], "text": texts})
