"""Tests that shards are balanced, never split a group and have contiguous slot numbers."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cratecast.llm import sharding
from cratecast.llm.queries import balanced_shards
from cratecast.llm.sharding import place, shard_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support import LARGE_DATA_CONF, assert_same_rows, records, settings


def compute_relative_range(totals):
    return (totals.max() - totals.min()) / totals.mean()


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_sample_shards_are_balanced_by_bytes_tokens_and_rows(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(medium_dir, "documents")
    }
    assignments = balanced_shards(spark, medium_dir).toPandas().set_index("doc_id")
    assert assignments["size"].to_dict() == {
        doc_id: len(text) + 1 for doc_id, text in texts.items()
    }
    assert assignments.text_crc32.to_dict() == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    assert assignments.groupby(texts).shard.nunique().max() == 1 and set(
        assignments.shard
    ) == set(range(16))
    shards = assignments.groupby("shard")
    assert compute_relative_range(shards["size"].sum()) < 0.02
    assert (
        compute_relative_range(shards.tokens.sum()) < 0.1
        and compute_relative_range(shards.size()) < 0.15
    )
    assert_contiguous_slots(assignments)


def test_skewed_input_is_balanced_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 150)
    documents_df = make_documents(
        spark, [generate_text(i, 5 + i % 97) if i % 3 else "copy" for i in range(1500)]
    )
    assignments = shard_documents(documents_df, 5)
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            records(shard_documents(documents_df.repartition(3), 5)),
            records(assignments),
        )
    assignments = assignments.toPandas()
    assert compute_relative_range(assignments.groupby("shard")["size"].sum()) < 0.02
    assert assignments[assignments.doc_id % 3 == 0].shard.nunique() == 1
    assert_contiguous_slots(assignments)


def test_edge_case_rows_get_unique_slots_and_are_colocated_by_group(spark):
    documents_df = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    assignments = shard_documents(
        documents_df, 40, group=col("doc_id") % 2, tokens=lit(None)
    ).toPandas()
    assert sorted(assignments["size"]) == sorted(
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS * 2
    )
    assert list(
        assignments.groupby(assignments.doc_id % 2, dropna=False).shard.nunique()
    ) == [1, 1, 1]
    assert_contiguous_slots(assignments)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_documents(spark, []), 4).isEmpty()


@pytest.mark.parametrize(
    ("load", "shard"), [((1, 4, 1), 0), ((1, 1, 4), 1), ((7, 4, 1), 1), ((9, 4, 1), 1)]
)
def test_assigns_load_by_highest_dot_product_subject_to_byte_capacity(load, shard):
    assert list(
        place(np.array([load]), np.array([(6.0, 30.0, 2.0), (8.0, 2.0, 30.0)]))
    ) == [shard]
