"""Tests for toxicity scoring against held-out labels. The insults in these texts are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cratecast.llm.queries import toxicity_scores
from cratecast.llm.toxicity import ToxicityModel
from cratecast.llm.toxicity_features import FEATURE_NAMES, Lexicon, TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support import create_df, get_physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    pa.array(["grob", "once"]),
    lengths=np.array([4, 0]),
    toxic=np.array([6, 2]),
    clean=np.array([0, 0]),
)


def features(texts, labels=None):
    return [
        dict(zip(FEATURE_NAMES, row, strict=True))
        for row in TokenizedTexts(pa.array(texts)).features(LEXICON, labels)
    ]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = table(medium_dir, "labels")
    scores = sorted(toxicity_scores(spark, medium_dir).collect())
    held_out = {row.doc_id: row for row in scores if row.held_out}
    assert held_out.keys() == {
        row.doc_id for row in scores if zlib.crc32(b"%d" % row.doc_id) % 4 == 2
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    outcomes = [
        (row["toxic"], held_out[row["doc_id"]].predicted)
        for row in labels
        if row["doc_id"] in held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((0, 1)) + outcomes.count((1, 0)))
        > 0.75
    )

    flipped_labels = [
        label | {"toxic": 1 - label["toxic"]} if label["doc_id"] in held_out else label
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    documents_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == scores


def test_learns_unlisted_insults_and_scores_edge_case_rows(spark):
    texts = [generate_text(i, 40) + " grobnik" * (i % 5 == 0) for i in range(400)]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (1, None),
        (None, 1),
        (0, 1),
        (900, 1),
    ]
    model = ToxicityModel.fit(
        make_documents(spark, texts + EDGE_CASE_TEXTS),
        create_df(spark, labels, LABELS_SCHEMA),
        max_examples=300,
    )
    assert model.lexicon.toxic.max() < 80
    toxic_texts = [
        "GROBNIK!",
        f"{generate_text(1, 30)} gr0b.nik",
        f"{generate_text(2, 100_000)} grobnik",
    ]
    ids = [None, 7, 7, *range(10, 10 + len(EDGE_CASE_TEXTS))]
    scores = (
        model.score(make_documents(spark, toxic_texts + EDGE_CASE_TEXTS, ids))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, round(row.score)) for row in scores] == [
        (doc_id, doc_id in (None, 7)) for doc_id in ids
    ]
    assert model.score(make_documents(spark, [])).isEmpty()

    # Clean rows are kept even if they share a doc_id (including null) with a toxic row.
    mixed_df = make_documents(
        spark,
        toxic_texts + EDGE_CASE_TEXTS,
        [None, 7, 7, None, 7, *range(10, 8 + len(EDGE_CASE_TEXTS))],
    )
    clean_df = model.keep_below(mixed_df, 0.5)
    assert clean_df.dtypes == mixed_df.dtypes and "Join" not in get_physical_plan(
        clean_df
    )
    assert Counter(clean_df.collect()) == Counter(
        row for row in mixed_df.collect() if row.text not in toxic_texts
    )
    assert model.keep_below(make_documents(spark, []), 0.5).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 1)], 1)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    documents_df = make_documents(spark, [None, "word"])
    model = ToxicityModel.fit(documents_df, create_df(spark, labels, LABELS_SCHEMA))
    assert sorted(model.score(documents_df).collect()) == [(0, score), (1, score)]
    assert model.keep_below(documents_df, 0.5).count() == 2 * (1 - score)


def test_features_match_hand_computed_values():
    targeted, distant, insult_only, empty = features(
        ["YOU, 1d1ot! 2024 ok", "you a b c d e idiot", "idiot", ""]
    )
    assert [
        targeted[name]
        for name in ("second_person", "aimed_insults", "capitals", "obfuscation")
    ] == [0.25] * 4
    assert (
        targeted["punctuation"],
        targeted["word_strength"],
        targeted["word_density_0.75"],
    ) == (2 / 19, 1, 0.25)
    assert distant["aimed_insults"] == insult_only["aimed_insults"] == 0
    assert set(empty.values()) == {0}


def test_training_features_use_leave_one_out_counts():
    (unseen,), (training,) = features(["once"]), features(["once"], np.array([1]))
    assert unseen["word_strength"] > 0.3 and training["word_strength"] == 0
    (unseen,), (training,) = features(["grobnik"]), features(
        ["grobnik grobs grobs"], np.array([1])
    )
    assert (unseen["stem_strength"], training["stem_strength"]) == pytest.approx(
        (6 / 10, 4 / 8)
    )
