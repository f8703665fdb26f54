"""Test quality signals against reference SQL, and the false rejection rate bound. Corrupted texts are synthetic."""

import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col, lit, transform

from cratecast.llm import quality_signals
from cratecast.llm.quality import (
    RiskLimit,
    binomial_p_value,
    calibrate_cutoffs,
    evaluate_quality,
)
from cratecast.llm.quality_signals import QualityRule
from cratecast.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_sql_statement,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, records

LABELS_SCHEMA = "doc_id long, quality int"
SYMBOL_RATIO_RULE = QualityRule("symbols", "n_symbols", "n_words", 0.1)


def test_counts_match_reference_sql(spark, small_dir, tmp_path):
    rng, ngram = random.Random(1), "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{ngram} x {ngram} i",
        f"{ngram[2:]} x {ngram[2:]}",
        "a\na\n\n \n\na \na\r\na",
        "#*$%&|<>!" * 3,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=length)) for length in range(60)
    ]
    data_dir = write_corpus(
        tmp_path, texts + [row["text"] for row in table(small_dir, "documents")]
    )
    expected = run_sql_statement(data_dir, "quality_counts")
    actual = records(quality_verdicts(spark, data_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert all(row["kept"] != row["base_failed"] for row in actual)


def test_hash_collisions_do_not_count_as_repeated_ngrams(spark, monkeypatch):
    original_hash_fn = quality_signals._window_hashes
    ngram = "a b c d e f g h"
    monkeypatch.setattr(
        quality_signals,
        "_window_hashes",
        lambda words: transform(original_hash_fn(words), lambda h: h % 2),
    )
    texts = [
        (f"{ngram} i j k l m",),
        (f"x {ngram} y {ngram} z",),
        ("a " * 9,),
        (ngram,),
    ]
    signals_df = quality_signals.measure(create_df(spark, texts, "text string"))
    assert {row.n_words: row.n_repeat_words for row in signals_df.collect()} == {
        13: 0,
        19: 16,
        9: 9,
        8: 0,
    }


def test_drops_low_quality_and_keeps_high_quality_documents(spark, medium_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in table(medium_dir, "labels")
    }
    base_passed = [
        row
        for row in quality_verdicts(spark, medium_dir).collect()
        if not row.base_failed
    ]
    bad_kept, good_kept = (
        [row.kept for row in base_passed if labels_by_id.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.1 * len(
        bad_kept
    )


def test_p_values_are_exact(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 60),
        (1, 100),
        (5, 100),
        (6, 100),
        (70, 2000),
        (100, 2000),
    ]
    rate = Fraction(1, 20)
    expected = [
        sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    actual = (
        create_df(spark, cases, "k long, n long")
        .select(binomial_p_value(col("k"), col("n"), 0.05))
        .collect()
    )
    assert [p for (p,) in actual] == pytest.approx(
        [*map(float, expected[:5]), 1, *map(float, expected[6:])]
    )


def test_calibrated_cutoffs_satisfy_risk_limit_per_stratum(spark):
    # High-quality texts have a uniformly distributed symbol count, up to `max_symbols` per 1,000 words.
    # Low-quality texts outnumber them, and the two ranges overlap.
    rng, max_symbols, rows = (
        random.Random(4),
        {"prose": 50, "code": 1000, "rare": 1000, "unlabelled": 50},
        [],
    )
    for stratum, size in (("prose", 600), ("code", 1500), ("rare", 20)):
        rows += [(stratum, rng.randrange(max_symbols[stratum]), 1) for _ in range(size)]
        rows += [(stratum, rng.randrange(300, 1500), 0) for _ in range(3 * size)]
    rows.append(("unlabelled", 900, None))
    counts = [
        (doc_id, stratum, n_symbols, 1000)
        for doc_id, (stratum, n_symbols, _) in enumerate(rows)
    ]
    signals_df = create_df(
        spark, counts * 2, "doc_id long, stratum string, n_symbols long, n_words long"
    )
    labels_df = create_df(
        spark,
        [(doc_id, label) for doc_id, (*_, label) in enumerate(rows)] * 2,
        LABELS_SCHEMA,
    )

    calibration = {
        row.stratum: row
        for row in calibrate_cutoffs(
            signals_df, labels_df, RiskLimit(0.25), [SYMBOL_RATIO_RULE]
        ).collect()
    }
    assert "unlabelled" not in calibration
    assert (
        calibration["prose"].cutoffs.symbols == pytest.approx(0.1 * 2**1.5)
        and calibration["prose"].missed == 0
    )
    assert (
        0.75 < calibration["code"].cutoffs.symbols < 1.2
        and 1000 < calibration["code"].n_good < 1250
    )
    for stratum, row in calibration.items():
        assert row.p_value <= 0.05 / 3
        assert 1 - 1000 * (row.cutoffs.symbols or 1) / max_symbols[stratum] <= 0.25


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("ids", [[], [None, 4, 4, 5]])
def test_falls_back_to_base_rules_with_too_few_labels(spark, ids):
    texts = [
        generate_text(1, 60_000),
        *[generate_text(2, 50).replace(" ", "### ")] * 2,
        None,
    ][: len(ids)]
    docs_df = make_documents(spark, texts, ids).withColumn(
        "lang", lit(None).cast("string")
    )
    result_df = evaluate_quality(
        docs_df, create_df(spark, [(4, 0), (5, None), (None, 1)], LABELS_SCHEMA)
    )
    expected = [(None, True), (4, True), (4, True), (5, False)][: len(ids)]
    assert result_df.select("doc_id", "kept").orderBy("doc_id").collect() == expected
