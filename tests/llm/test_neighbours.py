"""Test LSH-based maximum inner product search against brute force."""

from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from cratecast.llm import neighbours
from cratecast.llm.queries import embedding_neighbours
from cratecast.llm.stable_hashing import HashTables, project_queries_to_sphere
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import create_df

SCHEMA = "vec_id long, embedding array<double>"


def collect_ranked_neighbours(result_df):
    results = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.rank == len(results[row.query_id]) + 1
        results[row.query_id].append((row.vec_id, row.score))
    return results


def compute_recall(results, vectors, query_ids, k):
    """Return recall@k against brute force, after asserting that all scores and their ordering are correct."""
    assert sorted(results) == list(query_ids)
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert len(results[query_id]) == k and results[query_id] == sorted(
            results[query_id], key=lambda hit: (-hit[1], hit[0])
        )
        assert [score for _, score in results[query_id]] == pytest.approx(
            [scores[n] for n, _ in results[query_id]], rel=1e-12
        )
        hits += len(
            dict(results[query_id]).keys() & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(query_ids)


def test_recall_on_sample_data(spark, medium_dir):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                table(medium_dir, "embeddings"), key=lambda r: r["vec_id"]
            )
        ]
    )
    assert (
        compute_recall(
            collect_ranked_neighbours(embedding_neighbours(spark, medium_dir)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


@pytest.mark.usefixtures("as_if_huge")
def test_recall_with_varying_norms_skew_and_tiled_cells(spark, monkeypatch):
    for name, value in {
        "CELL_BYTES": 8 * 16 * 300,
        "BLOCK_QUERIES": 50,
        "TUNING_QUERIES": 100,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + 0.3 * rng.normal(
        size=(3000, 16)
    )
    vectors *= rng.uniform(0.5, 1.5, size=(3000, 1))
    vectors[::3] = 2 * vectors[0]
    df = create_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results = collect_ranked_neighbours(
        neighbours.nearest_neighbours(df, df.filter("vec_id % 10 = 0"), k=5)
    )
    assert compute_recall(results, vectors, range(0, 3000, 10), 5) >= 0.9
    assert [[vec_id for vec_id, _ in results[query_id]] for query_id in (0, 30)] == [
        [3, 6, 9, 12, 15],
        [0, 3, 6, 9, 12],
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 2.0]),
        (None, [5.0, 5.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    )
    expected = {1: [(2, 3), (3, 3)], 2: [(1, 3), (3, -3)], 3: [(1, 3), (2, -3)]}
    assert (
        collect_ranked_neighbours(neighbours.nearest_neighbours(df, df, k=4))
        == expected
    )


def test_id_with_multiple_vectors_is_ranked_once(spark):
    df = create_df(
        spark,
        [*((1, [float(norm)]) for norm in range(5, 10)), (2, [2.0]), (3, [1.0])],
        SCHEMA,
    )
    assert collect_ranked_neighbours(
        neighbours.nearest_neighbours(df, create_df(spark, [(0, [1.0])], SCHEMA), k=2)
    ) == {0: [(1, 9), (2, 2)]}


@pytest.mark.parametrize("queries", [[], [(1, [1.0])]])
def test_empty_input_returns_no_rows(spark, queries):
    assert neighbours.nearest_neighbours(
        create_df(spark, [], SCHEMA), create_df(spark, queries, SCHEMA), k=3
    ).isEmpty()


def test_probe_sequence_uses_lowest_cost_perturbations():
    lsh = replace(HashTables.draw(1, 5, 4, radius=1.0), probes=20)
    query = np.array([[0.3, -1.0, 2.0, 0.1]])
    slots, slot_offsets = np.divmod(
        lsh.directions[0] @ project_queries_to_sphere(query)[0] + lsh.shifts[0], 1
    )

    def perturbation_cost(deltas):
        return sum(
            {-1: x, 0: 0, 1: 1 - x}[delta] ** 2
            for delta, x in zip(deltas, slot_offsets, strict=True)
        )

    best_perturbations = np.array(
        sorted(product((-1, 0, 1), repeat=5), key=perturbation_cost)[:20]
    )
    assert list(lsh.probe_sequences(query)[0, 0]) == list(
        (slots.astype(int) + best_perturbations) @ lsh.strides
    )


def test_clustered_vectors_yield_small_candidate_set_with_high_recall():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(400, 32)), 50, axis=0) + 0.2 * rng.normal(
        size=(20_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lsh = HashTables.tune(
        vectors[::50], vectors[1::50], len(vectors), 1.0, tables=6, recall=0.97
    )
    bucket_ids, (probed_buckets,) = lsh.buckets(vectors), lsh.probe_sequences(
        vectors[7:8]
    )
    is_candidate = np.any(
        [
            np.isin(bucket_ids[:, table_idx], buckets)
            for table_idx, buckets in enumerate(probed_buckets)
        ],
        axis=0,
    )
    assert is_candidate[:50].mean() >= 0.8 and is_candidate.mean() < 0.2
