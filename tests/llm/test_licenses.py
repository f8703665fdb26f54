"""Test license scanning against a reference phrase search and on synthetic license notices."""

import pytest

from cratecast.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from cratecast.llm.licenses import scan_licenses
from cratecast.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_sql_statement,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, records

MIT = next(
    template.wording
    for template in LICENSE_TEMPLATES
    if template.wording.startswith("Permission is hereby")
)
NOTICES = {
    "CC-BY cc by, cc cc_by by": "cc-by",
    "all rights\nRESERVED; general public license": "gpl,reserved",
    "all rights are reserved by cc, general public licenses, écc by, cc\u00a0by, by cc": "",
    f"{generate_text(1, 30_000)} Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Licensed under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
    "Released under the Apache License, Version 2.0": "apache-2.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    MIT.replace(" ", "\n * "): "mit",
    MIT.replace("any person", "any natural or legal person"): "mit",
    MIT.replace("without restriction", "with one restriction"): "",
    " ".join(sorted(MIT.split())): "",
    "Wir kommen mit License Plates": "",
}


def test_report_matches_reference_positions_and_expected_labels(
    spark, small_dir, tmp_path
):
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        "cc by " * 2000,
        *(row["text"] for row in table(small_dir, "documents")),
    ]
    data_dir = write_corpus(tmp_path, texts)
    report_df = license_report(spark, data_dir)
    expected = run_sql_statement(data_dir, "license_phrase_places")
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "Arrow", "Join")
    )
    rows = sorted(records(report_df), key=lambda row: row["doc_id"])
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert [row["labels"] for row in rows[: len(NOTICES)]] == list(NOTICES.values())
    assert all(
        (row["score"] > 0) == bool(row["labels"]) and row["score"] <= 1 for row in rows
    )


def test_fuzzy_match_weights_rare_words_higher_and_tolerates_missing_words(spark):
    template = LicenseTemplate(
        "own", "the quokka of the zephyr", min_share=0.6, slack=0
    )
    texts = [
        "x the quokka of the zephyr",
        "x a quokka of the zephyr",
        "x the wombat of the zephyr",
        "the x of the y",
    ]
    scanned = (
        scan_licenses(make_documents(spark, texts + ["the of"] * 30), [template])
        .orderBy("doc_id")
        .take(4)
    )
    (exact_match,), (missing_common,), (missing_rare,), no_matches = (
        row.matches for row in scanned
    )
    assert (exact_match.start, exact_match.label, exact_match.score) == (1, "own", 1)
    assert 1 > missing_common.score > missing_rare.score >= 0.6 and no_matches == []


@pytest.mark.parametrize("ids", [[], [None, 4, 4]])
def test_rows_are_scanned_independently(spark, ids):
    scanned = scan_licenses(
        make_documents(spark, ["All rights reserved"] * len(ids), ids)
    ).collect()
    assert [(row.n_words, len(row.matches)) for row in scanned] == [(3, 1)] * len(ids)
