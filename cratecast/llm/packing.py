"""Pack documents into training sequences of several context lengths.

Documents are hash-partitioned by id into fixed-size pools, so a single shuffle mixes the sources, task memory is
bounded and the result does not depend on the input partitioning. Within each pool:

1. Split each document into chunks of the largest window size, and route the remainder to the smallest tier it fits.
2. Starting from the largest tier, open a window while the tier has pending pieces, and greedily fill it with the
   longest pending pieces that fit, from that tier or a smaller one.
3. Concatenate the pieces of underfilled windows and split them into windows of the largest size.
4. Distribute each tier's sequences into step groups with equal token counts and nearly equal attention cost.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cratecast.llm.batches import (
    MEGABYTE,
    ROW_BYTES,
    Batches,
    split_batches,
    group_boundaries,
    list_offsets,
    align_batches_to_groups,
)
from cratecast.llm.corpus import select_text_columns
from cratecast.llm.tokenization import read_tokenizer, build_text_encoder
from cratecast.session import clamp_task_count

POOL_BYTES = 4 * MEGABYTE
# Each task caches the words it has tokenized, so giving it many pools improves the cache hit rate.
POOLS_PER_TASK = 32
# The low bits of sequence and step group ids hold their index within the pool.
POOL_SHIFT = 32
ID_BYTES = 4

PLACEMENT_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_group",
)
PIECES_SCHEMA = f"doc_id long, {', '.join(f'{name} long' for name in PLACEMENT_COLUMNS)}, ids binary"


@dataclass(frozen=True)
class ContextTiers:
    """The context window sizes in ascending order, and the number of tokens per training step.

    The largest window allows up to `max_padding` padding tokens. Smaller windows are used only when exactly full.
    """

    windows: tuple[int, ...] = (128, 256, 512, 1024)
    step_tokens: int = 32_768
    max_padding: int = 4

    def __post_init__(self) -> None:
        if not self.windows or any(
            low >= high
            for low, high in pairwise((0, *self.windows, self.step_tokens + 1))
        ):
            raise ValueError(
                "windows must be positive, rising and no longer than a step"
            )


class DocumentPiece(NamedTuple):
    """A span of `length` tokens, beginning at token `start` of the document at index `row` in its pool."""

    length: int
    row: int
    start: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: ContextTiers = ContextTiers(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `end_id` to each, and assign every token to exactly one piece.

    Each output row is a piece, with its token `ids` as little-endian 32-bit integers, its `start` and `length` within
    the document's `doc_tokens` tokens, and its `offset` in sequence `sequence_id`, which has a `window` and a
    `step_group`.

    A null or empty text produces only `end_id`. Every row is packed, including duplicates and rows with a null id;
    ties in length are broken by id. Texts are never truncated, other columns are ignored, and empty input gives an
    empty result.
    """
    spark = documents.sparkSession
    texts = select_text_columns(documents)
    num_pools = (
        texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // pool_bytes + 1
    num_tasks = clamp_task_count(spark, math.ceil(num_pools / POOLS_PER_TASK))
    doc_hash = xxhash64("doc_id", when(isnull("doc_id"), col("text")))
    pooled = texts.withColumn("pool", pmod(doc_hash, lit(num_pools)))
    partitioned = pooled.repartitionById(
        num_tasks, (col("pool") % num_tasks).cast("int")
    )
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    pack_partition = partial(_pack_pools, tokenizer, end_id, tiers)
    return partitioned.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `ids` zero-padded to its `window` and the start `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces.ids, lit(b""), lambda acc, x: concat(acc, x)
    )
    return pieces.groupBy("sequence_id", "window", "step_group").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces.offset.alias("offsets"),
        rpad(
            concatenated_ids, (col("window") * ID_BYTES).cast("int"), lit(b"\0")
        ).alias("ids"),
    )


def fill_windows(
    doc_lengths: list[int], tiers: ContextTiers
) -> dict[int, list[list[DocumentPiece]]]:
    """Bin-pack documents with the given token counts and return the sequences, keyed by window size."""
    max_window = tiers.windows[-1]
    get_length = attrgetter("length")
    pending_by_window: dict[int, list[DocumentPiece]] = {
        window: [] for window in tiers.windows
    }
    pieces = (
        DocumentPiece(min(max_window, n - start), row, start)
        for row, n in enumerate(doc_lengths)
        for start in range(0, n, max_window)
    )
    for piece in sorted(pieces):
        pending_by_window[
            tiers.windows[bisect_left(tiers.windows, piece.length)]
        ].append(piece)

    sequences: dict[int, list[list[DocumentPiece]]] = {
        window: [] for window in tiers.windows
    }
    leftover_pieces: list[DocumentPiece] = []
    for window in reversed(tiers.windows):
        while pending_by_window[window]:
            sequence, free_space = [], window
            for pending in reversed(pending_by_window.values()):
                while num_fitting := bisect_right(pending, free_space, key=get_length):
                    sequence.append(pending.pop(num_fitting - 1))
                    free_space -= sequence[-1].length
            if free_space <= (tiers.max_padding if window == max_window else 0):
                sequences[window].append(sequence)
            else:
                leftover_pieces += sequence
    sequences[max_window] += _concat_and_split(leftover_pieces, max_window)
    return sequences


def _concat_and_split(
    pieces: list[DocumentPiece], window: int
) -> list[list[DocumentPiece]]:
    sequences, free_space = [], 0
    for length, row, start in pieces:
        while length:
            if not free_space:
                sequences.append([])
                free_space = window
            chunk_length = min(free_space, length)
            sequences[-1].append(DocumentPiece(chunk_length, row, start))
            length = length - chunk_length
            start = start + chunk_length
            free_space = free_space - chunk_length
    return sequences


def build_step_groups(
    sequences: list[list[DocumentPiece]], group_size: int
) -> list[list[list[DocumentPiece]]]:
    """Split sequences into cost-balanced groups of `group_size`, plus a final group for any remainder.

    A piece's attention cost is its length squared. Sequences are assigned in snake order, by descending cost.
    """
    sorted_by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    groups: list[list[list[DocumentPiece]]] = [
        [] for _ in range(len(sequences) // group_size)
    ]
    num_assigned = len(groups) * group_size
    for rank, sequence in enumerate(sorted_by_cost[:num_assigned]):
        round_idx, position = divmod(rank, len(groups))
        groups[-1 - position if round_idx % 2 else position].append(sequence)
    return groups + [sorted_by_cost[num_assigned:]] * (num_assigned < len(sequences))


def _compute_placements(
    doc_lengths: list[int], pool_id: int, tiers: ContextTiers
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's row index in the pool, followed by its PLACEMENT_COLUMNS values."""
    sequence_id = step_group = pool_id << POOL_SHIFT
    for window, sequences in fill_windows(doc_lengths, tiers).items():
        for group in build_step_groups(sequences, tiers.step_tokens // window):
            for sequence in group:
                offset = 0
                for length, row, start in sequence:
                    yield row, start, length, doc_lengths[
                        row
                    ], sequence_id, offset, window, step_group
                    offset += length
                sequence_id += 1
            step_group += 1


def _pack_pools(
    tokenizer: Broadcast, end_id: int, tiers: ContextTiers, batches: Batches
) -> Batches:
    encode = None
    for batch in align_batches_to_groups(split_batches(batches, MEGABYTE), "pool"):
        encode = encode or build_text_encoder(tokenizer.value)
        for pool_start, pool_end in pairwise(group_boundaries(batch, "pool")):
            pool = batch[pool_start:pool_end]
            encoded = encode(pool["text"])
            offsets = list_offsets(encoded)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), offsets[1:], end_id
            ).astype("<u4")
            offsets += np.arange(len(offsets))

            rows, *columns = np.array(
                list(
                    _compute_placements(
                        np.diff(offsets).tolist(), pool["pool"][0].as_py(), tiers
                    )
                )
            ).T
            placements = dict(zip(PLACEMENT_COLUMNS, columns, strict=True))
            spans = zip(
                (offsets[rows] + placements["start"]).tolist(),
                placements["length"].tolist(),
                strict=True,
            )
            piece_token_ids = [
                token_ids[start : start + length].tobytes() for start, length in spans
            ]
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(rows),
                    **placements,
                    "ids": piece_token_ids,
                }
            )
