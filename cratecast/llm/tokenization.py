"""Shared tokenizer utilities: loading tokenizer files and caching the token ids of repeated text fragments."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cratecast.llm.batches import (
    from_buffers,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    run_boundaries,
    to_buffers,
)
from cratecast.sources import files

# The tokenizer is shipped to every executor, so larger files are rejected.
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
REMEMBERED_FRAGMENTS = 500_000
# Uncached fragments are concatenated into strings of about this size before being passed to `tokenizers`.
JOINED_BYTES = 2048
# Possible first bytes of a whitespace character in UTF-8.
WHITE_SPACE_STARTS = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

EncodeFn = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or any URI that Spark supports. Executors do not need a local copy."""
    content = (
        files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    )
    if len(content) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return content


class FragmentEncoder:
    """Encodes texts by splitting them into fragments and caching the token ids, since most fragments repeat.

    `split_table[a, b]` is true if splitting a text at the byte pair a, b leaves its tokens unchanged. The split is
    before the pair if `split_offset` is 0, and between the two bytes if it is 1. The cache is bounded: it keeps the
    fragments seen first, which include the frequent ones, and any others are re-encoded.
    """

    def __init__(
        self, split_table: np.ndarray, split_offset: int, encode_fragments: EncodeFn
    ) -> None:
        self._cuts = split_table.ravel()
        self._cut_at = split_offset
        self._encode_fragments = encode_fragments
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._cut_at : self._cut_at - 2] = self._cuts[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, from_buffers(data, boundaries)]
        ).dictionary_encode()
        uncached = dict_encoded.dictionary[num_cached:].view(pa.string())
        ids = (
            pa.concat_arrays([self._ids, self._encode_fragments(uncached)])
            if len(uncached)
            else self._ids
        )
        self._known, self._ids = (
            dict_encoded.dictionary[:REMEMBERED_FRAGMENTS],
            ids[:REMEMBERED_FRAGMENTS],
        )
        ids_by_fragment = ids.take(dict_encoded.indices[num_cached:])
        return to_list_array(
            ids_by_fragment.flatten(),
            list_offsets(ids_by_fragment)[np.searchsorted(boundaries, offsets)],
        )


def build_text_encoder(tokenizer_json: bytes) -> EncodeFn:
    """Build an encoder for non-null texts from a `tokenizers` JSON file. It does not add special tokens.

    Plain byte-level BPE always starts a new token at the space before a word, so it can use the fragment cache.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    if not _is_plain_byte_level(config):
        return encode_texts

    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    token_byte_lengths[list(config["model"]["vocab"].values())] = list(
        map(len, config["model"]["vocab"])
    )
    split_table = np.zeros((256, 256), bool)
    split_table[ord(" ")] = [byte not in WHITE_SPACE_STARTS for byte in range(256)]
    for token in config["added_tokens"]:
        token_byte_lengths[token["id"]] = len(token["content"].encode())
        split_table[ord(" "), token["content"].encode()[0]] = False

    def encode_fragments(fragments: pa.Array) -> pa.ListArray:
        data, offsets = to_buffers(fragments)
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        # The first fragment of a text may not start at a safe split point, in which case it must start a new chunk.
        chunk_boundaries = run_boundaries(
            np.cumsum(~split_table[first_bytes, second_bytes]),
            offsets[:-1] // JOINED_BYTES,
        )
        ids = encode_texts(
            from_buffers(data, offsets[chunk_boundaries]).view(pa.string())
        ).flatten()
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
        )

    return FragmentEncoder(split_table, 0, encode_fragments)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
