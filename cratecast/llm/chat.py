"""Format conversations as training text with a loss mask, assembled column by column into one Arrow buffer."""

import hashlib
import re
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
)

from cratecast.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches,
    from_buffers,
    group_boundaries,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_buffers,
    align_batches_to_groups,
)
from cratecast.llm.corpus import text_or_empty
from cratecast.operators.ordering import SLICE_COLUMN, OrderedGroups
from cratecast.sources.scratch import materialize

TURNS_PER_PART = 4096
AUDITS_PER_BATCH = 10_000
PART_KEYS = ("anonymous", "number", "part")
CONTENT_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
FORMATTED_SCHEMA = f"conv_id long, part long, n_turns long, {CONTENT_SCHEMA}"
AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as `role_start`, the role, `role_end`, the text and `turn_end`.

    Roles and texts are escaped by inserting a backslash after the first character of each marker and each `reserved`
    string, and by doubling backslashes. Content therefore cannot be mistaken for a marker; `unescape` restores it.
    """

    role_start: str = "<|start_header_id|>"
    role_end: str = "<|end_header_id|>\n\n"
    turn_end: str = "<|eot_id|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )

    @property
    def control_strings(self) -> list[str]:
        """The markers and reserved strings that must not appear unescaped in a role or text."""
        return [
            marker.strip()
            for marker in (
                self.role_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escape(self, text: Column) -> Column:
        """The text with its control strings broken up."""
        control_pattern = "|".join(
            rf"\Q{control}\E" for control in self.control_strings
        )
        return regexp_replace(text, rf"(?=\\|{control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape` and return the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = (
            turn.removesuffix(self.turn_end).split(self.role_end)
            for turn in formatted_text.split(self.role_start)[1:]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows into `text`, `n_turns` and `loss_spans` per conversation.

    Loss spans are the code point ranges of the text from the template's loss roles. A conversation with more than
    `turns_per_part` turns is split into multiple rows with a zero-based `part`, and a very large one is processed by
    multiple tasks. `is_short` flags conversations with fewer than `turns_per_part` turns, which have a single part.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows are kept. A null role
    or text is treated as empty, and rows with a null `conv_id` form one conversation. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    is_turn_null = isnull("turn").alias("unnumbered")
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        is_turn_null,
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    ordered_groups = OrderedGroups.of(
        normalized_df, ["conv_id"], ["unnumbered", "turn", "role", "text"]
    ).with_position("position")
    ordered_groups = ordered_groups.with_column(
        "part", floor((col("position") - 1) / turns_per_part)
    )
    # Row numbering already put each normal-sized conversation in one partition; only oversized ones are reshuffled.
    parts_df = ordered_groups.whole
    if ordered_groups.sliced is not None:
        parts_df = parts_df.unionByName(
            ordered_groups.sliced.drop(SLICE_COLUMN).repartition("conv_id", "part")
        )
    prepared_df = parts_df.sortWithinPartitions("conv_id", "position").select(
        "conv_id",
        isnull("conv_id").alias("anonymous"),
        coalesce("conv_id", lit(0)).alias("number"),
        "part",
        col("role").isin(*template.loss_roles).alias("has_loss"),
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
    )
    is_short = (col("part") == 0) & (col("n_turns") < turns_per_part)
    return prepared_df.mapInArrow(
        partial(_format_chat_parts, template), FORMATTED_SCHEMA
    ).withColumn("is_short", is_short)


def _format_chat_parts(template: ChatTemplate, batches: Batches) -> Batches:
    for batch in align_batches_to_groups(split_batches(batches, MEGABYTE), *PART_KEYS):
        role_start, role_end, turn_end = (
            pa.repeat(marker, len(batch))
            for marker in (template.role_start, template.role_end, template.turn_end)
        )
        segments = [role_start, batch["role"], role_end, batch["text"], turn_end]
        byte_lengths = np.column_stack(
            [pc.binary_length(segment) for segment in segments]
        )
        byte_offsets = lengths_to_offsets(byte_lengths.ravel())
        buffer = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
        for i, segment in enumerate(segments):
            buffer[
                concat_ranges(byte_offsets[i : -1 : len(segments)], byte_lengths[:, i])
            ] = to_buffers(segment)[0]

        boundaries = group_boundaries(batch, *PART_KEYS)
        char_lengths = np.column_stack(
            [pc.utf8_length(segment) for segment in segments]
        )
        char_offsets = lengths_to_offsets(char_lengths.ravel())[:-1].reshape(
            char_lengths.shape
        )
        char_offsets -= np.repeat(
            char_offsets[boundaries[:-1], :1], np.diff(boundaries), axis=0
        )
        has_loss = batch["has_loss"].to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays(
            [char_offsets[has_loss, -2], char_offsets[has_loss, -1]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(boundaries[:-1]),
                "part": batch["part"].take(boundaries[:-1]),
                "n_turns": np.diff(boundaries),
                "text": from_buffers(
                    buffer, byte_offsets[boundaries * len(segments)]
                ).view(pa.string()),
                "loss_spans": to_list_array(
                    spans, lengths_to_offsets(has_loss)[boundaries]
                ),
            }
        )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute per-conversation digests for validation against the source.

    `turns_sha256` covers the role, a newline, the text and a newline for each turn; `loss_sha256` and `loss_chars`
    cover the unescaped text in the loss spans. Short conversations are audited without a shuffle. SHA-256 is
    sequential, so the parts of a longer conversation are shuffled to one partition and streamed through one task.
    """
    first_pass_df = materialize(
        formatted_df.mapInArrow(
            partial(_audit_short_chats, template),
            f"{AUDIT_SCHEMA}, part long, {CONTENT_SCHEMA}",
        )
    )
    short_audits_df = first_pass_df.filter(isnull("part")).drop(
        "part", "text", "loss_spans"
    )
    sorted_parts_df = (
        first_pass_df.filter(isnotnull("part"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return short_audits_df.union(
        sorted_parts_df.mapInArrow(partial(_audit_batches, template), AUDIT_SCHEMA)
    )


def _audit_short_chats(template: ChatTemplate, batches: Batches) -> Batches:
    """Audit short conversations and pass through the parts of longer ones."""
    for chunk in split_batches(batches, MEGABYTE):
        audits = pa.Table.from_batches(
            _audit_batches(template, iter([chunk.filter(chunk["is_short"])]))
        )
        parts = chunk.filter(pc.invert(chunk["is_short"])).select(
            ["conv_id", "part", "text", "loss_spans"]
        )
        yield from pa.concat_tables(
            [audits, pa.table(parts)], promote_options="default"
        ).to_batches()


def _audit_batches(template: ChatTemplate, batches: Batches) -> Batches:
    def to_record_batch(audits: list[tuple]) -> pa.RecordBatch:
        arrow_types = {"long": pa.int64(), "string": pa.string()}
        fields = [
            (name, arrow_types[type_name])
            for name, type_name in map(str.split, AUDIT_SCHEMA.split(","))
        ]
        return pa.RecordBatch.from_struct_array(pa.array(audits, pa.struct(fields)))

    parts = (
        part for chunk in split_batches(batches, MEGABYTE) for part in chunk.to_pylist()
    )
    audits = []
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for part in conv_parts:
            turns = template.parse(part["text"])
            loss_text = "".join(
                template.unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_digest.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_digest.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            n_chars += len(part["text"])
        if len(audits) == AUDITS_PER_BATCH:
            yield to_record_batch(audits)
            audits = []
        audits.append(
            (
                conv_id,
                n_turns,
                turns_digest.hexdigest(),
                loss_chars,
                loss_digest.hexdigest(),
                n_chars,
            )
        )
    yield to_record_batch(audits)
