"""Test near-duplicate groups against an all-pairs comparison, and sketch estimates against exact similarities."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cratecast.llm import near_duplicates as grouping
from cratecast.llm.hyperminhash import (
    NUM_BUCKETS,
    MANTISSA_BITS,
    estimate_jaccard,
    splitmix64_mix,
    hash_shingles,
    compute_sketches,
)
from cratecast.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_sql_statement,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, records


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_cases():
    """Build near-copies above and below the threshold, an edit chain, a shared passage and a pair at exactly 80%."""
    rng = random.Random(3)
    unique_words = [f"w{i}" for i in range(13)]
    chain = [generate_text(2, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = [
        apply_random_edits(generate_text(1, 120), rng.randrange(5), rng)
        for _ in range(150)
    ] + chain
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, rng.randrange(3, 60))}"
        for seed in range(80)
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:11]),
        " ".join(unique_words[3:]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs_reference(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(grouping, "TILE_DOCUMENTS", 16)
    data_dir = write_corpus(
        tmp_path,
        make_edge_cases() + [row["text"] for row in table(small_dir, "documents")],
    )
    expected = run_sql_statement(data_dir, "near_duplicate_groups")
    assert 100 < sum(not row["kept"] for row in expected) < 250
    assert_same_rows(records(near_duplicate_groups(spark, data_dir)), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = generate_text(5, 100_000)
    texts = [
        long_text,
        long_text + " and more",
        long_text[: len(long_text) // 2],
        "a b",
        "A B",
        "A B",
        "a b",
        None,
    ]
    result_df = grouping.near_duplicates(
        make_documents(spark, texts, [9, -4, 3, 7, 8, 8, None, 1])
    )
    groups = sorted(
        result_df.select("doc_id", "component_id", "kept").collect(),
        key=lambda row: row.doc_id or 0,
    )
    assert groups == [
        *[(-4, -4, True), (None, None, True), (1, 1, True), (3, 3, True)],
        *[(7, 7, True), (8, 7, False), (8, 7, False), (9, -4, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert grouping.near_duplicates(make_documents(spark, [])).isEmpty()


def test_shingles_respect_word_order_and_document_boundaries():
    hashes, offsets = hash_shingles(pa.array(["a b a b a", "", "b a", "A  B", "a"]), 2)
    alternating, empty, backward, forward, single_word = (
        set(hashes[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)
    )
    assert alternating == backward | forward and len(alternating) == 2
    assert not empty and len(single_word) == 1 and not single_word & alternating


@pytest.mark.parametrize("size", [10, 200, 50_000])
def test_jaccard_estimates_are_unbiased_for_small_and_large_sets(size):
    # Consecutive sets share 4/5 of their elements, which gives a Jaccard index of 2/3.
    elements = np.concatenate(
        [np.arange(size, dtype=np.uint64) + step * size // 5 for step in range(41)]
    )
    registers = compute_sketches(splitmix64_mix(elements), np.arange(42) * size)
    estimates = estimate_jaccard(
        (registers[1:] == registers[:-1]).sum(axis=1), size, size
    )
    assert (
        estimates.mean() == pytest.approx(2 / 3, abs=0.015) and estimates.std() < 0.04
    )
    assert (registers >> MANTISSA_BITS).mean() == pytest.approx(
        np.log2(max(size / NUM_BUCKETS, 1)), abs=1.6
    )


def test_jaccard_estimate_corrects_for_collisions_between_disjoint_sets():
    registers = compute_sketches(
        splitmix64_mix(np.arange(500 * 2000, dtype=np.uint64)), np.arange(501) * 2000
    )
    matches = np.concatenate(
        [(registers[row + 1 :] == registers[row]).sum(axis=1) for row in range(500)]
    )
    assert matches.mean() / NUM_BUCKETS > 1e-4
    assert estimate_jaccard(matches, 2000, 2000).mean() == pytest.approx(0, abs=3e-5)


def test_lower_thresholds_use_narrower_lsh_bands():
    assert [
        grouping.SimilarityConfig(percent=percent).band_width
        for percent in (50, 80, 100)
    ] == [2, 5, 16]


def test_deduplicates_repeated_rows_and_keeps_ungrouped_rows(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    docs_df = make_documents(
        spark,
        [text_a, text_a, text_a, text_a, text_b, text_b, "", ""],
        [1, 1, 2, 2, 3, None, 4, 4],
    )
    deduplicated_df = grouping.remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(None, text_b), (1, text_a), (3, text_b), (4, ""), (4, "")]
    assert (
        deduplicated_df.select("doc_id", "text").orderBy("doc_id").collect() == expected
    )
