"""End-to-end tests of the corpus pipeline on the sample data, with synthetic documents injected."""

from pyspark.sql import functions as F

import corpus_pipeline
from cratecast.llm.corpus import read_corpus
from cratecast.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

CLEAN, COPY, NEAR_COPY, TOXIC, JUNK = range(-5, 0)
PLANTED_DOCUMENTS = {
    CLEAN: generate_text(1, 300),
    COPY: generate_text(1, 300),
    NEAR_COPY: generate_text(1, 300) + " with a new ending",
    TOXIC: f"{generate_text(2, 30)} you stupid, worthless idiot {generate_text(3, 30)}",
    JUNK: generate_text(4, 100).replace(" ", "$$$ "),
    None: generate_text(5, 100),
} | dict(enumerate(EDGE_CASE_TEXTS, -100))


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, medium_dir):
    injected_df = create_df(
        spark,
        [(*row, "en") for row in PLANTED_DOCUMENTS.items()],
        "doc_id long, text string, lang string",
    )
    docs_df = with_conflicting_columns(
        read_corpus(spark, medium_dir).unionByName(
            injected_df, allowMissingColumns=True
        )
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            {doc_id for (doc_id,) in docs_df.select("doc_id").collect()}
        )

    tracked_ids = {CLEAN, COPY, NEAR_COPY, TOXIC, JUNK, None}
    assert [tracked_ids - ids for ids in ids_by_stage] == [
        {TOXIC},
        {TOXIC, JUNK},
        {TOXIC, JUNK, COPY, NEAR_COPY},
    ]
    assert ids_by_stage[-1] & PLANTED_DOCUMENTS.keys() == {CLEAN, None}
    clean_ids = {
        row["doc_id"]
        for row in table(medium_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    assert len(clean_ids & ids_by_stage[0]) > 0.97 * len(clean_ids) and len(
        clean_ids & ids_by_stage[1]
    ) > 0.92 * len(clean_ids)
    token_counts = (
        pack_stage(spark, docs_df, medium_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length"))
        .collect()
    )
    assert {
        doc_id
        for doc_id, doc_tokens, packed_tokens in token_counts
        if doc_tokens == packed_tokens
    } == ids_by_stage[-1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
