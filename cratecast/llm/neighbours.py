"""Approximate maximum inner product search using multi-probe p-stable LSH, with exact reranking.

Each hash table's buckets are hash-partitioned into cells that fit in one task. A query is shuffled once to every cell
in which it probes buckets, and only the vectors in those buckets are scored. The top candidates from each cell are
then merged per query. An oversized cell is tiled: its vectors are split into shards and its queries into lanes of the
same size in bytes, which minimizes replication of both sides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from cratecast.functions.draws import uniform_draw
from cratecast.llm.batches import (
    MEGABYTE,
    Batches,
    list_offsets,
    to_list_array,
    concat_ranges,
    run_boundaries,
)
from cratecast.llm.corpus import repartition_if_small
from cratecast.llm.stable_hashing import HashTables
from cratecast.operators.joins import lookup_join
from cratecast.sources.scratch import materialize

CELL_BYTES = 32 * MEGABYTE
# The low bits of a bucket key are poorly mixed, so they are dropped when assigning the bucket to a cell.
CELL_SHIFT = 16
BLOCK_QUERIES, BLOCK_ROWS = 2048, 256
TUNING_QUERIES = 256
# Rounding error of matrix product scores, relative to the vector norms. Scores within this margin are recomputed.
ROUNDING_TOLERANCE = 1e-12

NEIGHBOURS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    tables: int = 3,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns, and a query never matches its own id. Scores are exact, in
    double precision, and ties are broken by the smaller id. The hashes and probes are tuned to reach `recall` against
    the exact neighbours of at most TUNING_QUERIES queries. A query whose buckets contain too few vectors falls back
    to exact search.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite value.
    Shorter vectors are zero-padded. A duplicate id is returned once, with its best score. Other columns are
    ignored, and empty input gives an empty result.
    """
    # Among identical vectors, only the k + 1 smallest ids can appear in a result.
    indexed_vectors = _limit_duplicate_vectors(
        materialize(_filter_valid_vectors(vectors)), k + 1
    )
    queries = materialize(_filter_valid_vectors(queries))
    num_vectors, dimensions, radius = indexed_vectors.agg(
        count("*"), F.max(F.size("vector")), F.max(_l2_norm("vector"))
    ).first()
    query_dimensions = queries.agg(F.max(F.size("vector"))).first()[0]
    index = _VectorIndex(
        indexed_vectors,
        num_vectors,
        max(dimensions or 1, query_dimensions or 1),
        radius or 1.0,
        k,
    )

    exhaustive_hashes = HashTables.draw(1, 0, index.dimensions, index.radius)
    sample = (
        queries.orderBy(uniform_draw("tuning", "vec_id"), "vec_id")
        .limit(TUNING_QUERIES)
        .toArrow()
    )
    tuning_queries, true_neighbours = index.true_pairs(sample)
    hashes = (
        HashTables.tune(
            tuning_queries, true_neighbours, num_vectors, index.radius, tables, recall
        )
        if len(tuning_queries)
        else exhaustive_hashes
    )

    neighbours = materialize(
        index.search(queries, hashes).filter(F.size("vec_ids") == k)
    )
    fallback_queries = materialize(
        lookup_join(
            queries,
            neighbours.select(col("query_id").alias("vec_id")),
            ["vec_id"],
            "anti",
        )
    )
    if not fallback_queries.isEmpty():
        neighbours = neighbours.union(index.search(fallback_queries, exhaustive_hashes))
    ranked = neighbours.select(
        "query_id", "scores", posexplode("vec_ids").alias("at", "vec_id")
    )
    return ranked.select(
        "query_id",
        (col("at") + 1).alias("rank"),
        "vec_id",
        get("scores", "at").alias("score"),
    )


def _l2_norm(vector_col: str) -> Column:
    return sqrt(
        aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    return vectors.filter(
        col("vec_id").isNotNull()
        & _l2_norm("vector").between(5e-324, np.finfo(float).max.item())
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Deduplicate rows and keep the `max_copies` smallest ids per vector. Vectors that occur once are not shuffled."""
    fingerprinted = df.withColumn("fingerprint", xxhash64("vector"))
    duplicate_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    duplicates = lookup_join(
        fingerprinted, duplicate_fingerprints, ["fingerprint"], "semi"
    ).distinct()
    ranked = duplicates.withColumn(
        "copy", dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    )
    capped_duplicates = materialize(
        ranked.filter(col("copy") <= max_copies).select(*df.columns)
    )
    return (
        lookup_join(fingerprinted, duplicate_fingerprints, ["fingerprint"], "anti")
        .select(*df.columns)
        .union(capped_duplicates)
    )


@dataclass(frozen=True)
class _VectorIndex:
    """The indexed vectors, with their count (`size`), maximum dimensionality and maximum L2 norm (`radius`)."""

    rows: DataFrame
    size: int
    dimensions: int
    radius: float
    k: int

    def true_pairs(self, sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row-aligned matrices of sampled queries and their exact neighbours, without shuffling the vectors."""
        search_params = self.dimensions, self.radius, self.k
        neighbours = self._merged(
            self.rows.mapInArrow(
                partial(_brute_force_search, sample, *search_params), NEIGHBOURS_SCHEMA
            )
        )
        neighbour_ids = broadcast(
            neighbours.select("query_id", explode("vec_ids").alias("vec_id"))
        )
        pairs = (
            self.rows.join(neighbour_ids, "vec_id")
            .toArrow()
            .sort_by([("query_id", "ascending"), ("vec_id", "ascending")])
        )
        query_vectors = sample["vector"].take(
            pc.index_in(pairs["query_id"], sample["vec_id"])
        )
        return tuple(
            _to_matrix(column.combine_chunks(), self.dimensions)
            for column in (query_vectors, pairs["vector"])
        )

    def search(self, queries: DataFrame, hashes: HashTables) -> DataFrame:
        """Return the top k candidates per query, omitting queries that have none."""
        rows_per_cell = CELL_BYTES // (8 * self.dimensions) + 1
        cells = self.size // rows_per_cell + 1
        schema_template = "vec_id long, vector {}, buckets array<long>"
        entries = self.rows.mapInArrow(
            partial(_hash_vectors, hashes),
            schema_template.format(dict(self.rows.dtypes)["vector"]),
        )
        # Hashing runs twice, to size the cells and to fill them, which is cheaper than materializing the vectors again.
        entries = entries.select(
            "vec_id", "vector", posexplode("buckets").alias("table", "bucket")
        )
        cell = col("table").cast("long") * cells + pmod(
            shiftright("bucket", CELL_SHIFT), lit(cells)
        )
        entries = entries.select(
            "vec_id", "vector", array("bucket").alias("buckets"), cell.alias("cell")
        )
        probe_schema = (
            schema_template.format(dict(queries.dtypes)["vector"]) + ", cell long"
        )
        probes = materialize(
            repartition_if_small(queries).mapInArrow(
                partial(_generate_probes, hashes, cells), probe_schema
            )
        )

        is_query = col("is_query")
        combined = entries.withColumn("is_query", lit(False)).unionByName(
            probes.withColumn("is_query", lit(True))
        )
        query_bytes = when(
            is_query, 8 * (self.dimensions + F.size("buckets"))
        ).otherwise(0)
        split_counts = combined.groupBy("cell").agg(
            ceil(count_if(~is_query) / rows_per_cell).alias("shards"),
            ceil(F.sum(query_bytes) / CELL_BYTES).alias("lanes"),
        )
        salt = pmod(
            xxhash64("vec_id", "vector"),
            when(is_query, col("lanes")).otherwise(col("shards")),
        )
        other_side_salts = sequence(
            lit(0), when(is_query, col("shards")).otherwise(col("lanes")) - 1
        )
        tiled = lookup_join(
            combined,
            materialize(split_counts.filter("shards > 0 AND lanes > 0")),
            ["cell"],
            "inner",
        )
        tiled = tiled.withColumn("other", explode(other_side_salts)).withColumns(
            {
                "shard": when(is_query, col("other")).otherwise(salt),
                "lane": when(is_query, salt).otherwise(col("other")),
            }
        )
        search_params = self.dimensions, self.radius, self.k

        def rerank_tile(tile: pa.Table) -> pa.Table:
            query_table = tile.filter(tile["is_query"])
            vector_table = tile.filter(pc.invert(tile["is_query"]))
            blocks = (
                query_table.slice(offset, BLOCK_QUERIES)
                for offset in range(0, max(len(query_table), 1), BLOCK_QUERIES)
            )
            return pa.Table.from_batches(
                [_rerank(block, vector_table, *search_params) for block in blocks]
            )

        return self._merged(
            tiled.groupBy("cell", "shard", "lane").applyInArrow(
                rerank_tile, NEIGHBOURS_SCHEMA
            )
        )

    def _merged(self, candidates: DataFrame) -> DataFrame:
        return (
            candidates.repartition("query_id")
            .sortWithinPartitions("query_id")
            .mapInArrow(partial(_merge_top_k, self.k), NEIGHBOURS_SCHEMA)
        )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _hash_vectors(hashes: HashTables, batches: Batches) -> Batches:
    num_tables, _, augmented_dimensions = hashes.directions.shape
    for batch in batches:
        buckets = hashes.buckets(_to_matrix(batch["vector"], augmented_dimensions - 1))
        yield batch.append_column(
            "buckets",
            to_list_array(buckets.ravel(), np.arange(len(batch) + 1) * num_tables),
        )


def _generate_probes(hashes: HashTables, cells: int, batches: Batches) -> Batches:
    """Yield one row per query and cell, listing the buckets to probe in that cell in probe order."""
    num_tables, _, augmented_dimensions = hashes.directions.shape
    for block in (
        batch.slice(offset, BLOCK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), BLOCK_ROWS)
    ):
        buckets = hashes.probe_sequences(
            _to_matrix(block["vector"], augmented_dimensions - 1)
        )
        cell_offsets = (
            np.arange(len(block) * num_tables).reshape(-1, num_tables, 1) * cells
        )
        query_cell_keys = (cell_offsets + (buckets >> CELL_SHIFT) % cells).ravel()
        order = np.argsort(query_cell_keys, kind="stable")
        bounds = run_boundaries(query_cell_keys[order])
        row, cell = np.divmod(query_cell_keys[order[bounds[:-1]]], num_tables * cells)
        probes = block.take(row).append_column(
            "buckets", to_list_array(buckets.ravel()[order], bounds)
        )
        yield probes.append_column("cell", pa.array(cell))


def _brute_force_search(
    queries: pa.Table, dimensions: int, radius: float, k: int, batches: Batches
) -> Batches:
    """Yield each query's exact top k vectors within each batch."""

    def assign_single_bucket(table: pa.Table) -> pa.Table:
        return table.append_column(
            "buckets",
            to_list_array(np.zeros(len(table), np.int64), np.arange(len(table) + 1)),
        )

    for batch in batches:
        yield _rerank(
            assign_single_bucket(queries),
            assign_single_bucket(pa.table(batch)),
            dimensions,
            radius,
            k,
        )


def _rerank(
    query_table: pa.Table,
    vector_table: pa.Table,
    dimensions: int,
    radius: float,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top k vectors from the buckets that it probes."""

    def unpack_table(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the ids, the vector matrix, the sorted bucket keys and the row index of each key."""
        buckets = table["buckets"].combine_chunks()
        order = np.argsort(buckets.flatten())
        postings = (
            buckets.flatten().to_numpy()[order],
            buckets.value_parent_indices().to_numpy()[order],
        )
        return (
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"].combine_chunks(), dimensions),
            *postings,
        )

    query_ids, queries, query_buckets, query_rows = unpack_table(query_table)
    vec_ids, vectors, vector_buckets, vector_rows = unpack_table(vector_table)
    vec_ids, vectors = vec_ids[vector_rows], vectors[vector_rows]

    # Track k + 1 scores, since the query's own row may be among them.
    top_scores = np.full((len(queries), k + 1), -np.inf)
    # Count only one row per id towards the top scores, which could otherwise all come from the same neighbour.
    duplicate_penalty = np.full(len(vec_ids), -np.inf)
    duplicate_penalty[np.unique(vec_ids, return_index=True)[1]] = 0
    tolerance = ROUNDING_TOLERANCE * radius * np.linalg.norm(queries, axis=1)
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    bounds = run_boundaries(query_buckets)
    vector_ranges = np.searchsorted(
        vector_buckets, query_buckets[bounds[:-1]]
    ), np.searchsorted(vector_buckets, query_buckets[bounds[:-1]], "right")
    for (query_start, query_end), vector_start, vector_end in zip(
        pairwise(bounds), *vector_ranges, strict=True
    ):
        probing_rows = query_rows[query_start:query_end]
        for offset in range(vector_start, vector_end, BLOCK_ROWS):
            block = slice(offset, min(vector_end, offset + BLOCK_ROWS))
            scores = queries[probing_rows] @ vectors[block].T
            top_scores[probing_rows] = np.partition(
                np.hstack(
                    [top_scores[probing_rows], scores + duplicate_penalty[block]]
                ),
                -k - 1,
            )[:, -k - 1 :]
            row, column = np.nonzero(
                scores
                >= (top_scores[probing_rows, 0] - tolerance[probing_rows])[:, None]
            )
            candidates.append((probing_rows[row], offset + column, scores[row, column]))

    query_idx, vector_idx, scores = map(np.concatenate, zip(*candidates, strict=True))
    is_candidate = (scores >= (top_scores[:, 0] - tolerance)[query_idx]) & (
        query_ids[query_idx] != vec_ids[vector_idx]
    )
    query_idx, vector_idx = query_idx[is_candidate], vector_idx[is_candidate]
    # Sum in a fixed order so that identical vectors get exactly the same score in every task.
    scores = sum(
        queries[query_idx, dim] * vectors[vector_idx, dim] for dim in range(dimensions)
    )
    return _to_neighbours_batch(
        *_select_top_k(query_ids[query_idx], vec_ids[vector_idx], scores, k)
    )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Select the top k distinct ids per query, sorted by query and rank."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[run_boundaries(query_ids[order], vec_ids[order])[:-1]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    bounds = run_boundaries(query_ids[order])
    order = order[concat_ranges(bounds[:-1], np.diff(bounds).clip(max=k))]
    return [query_ids[order], vec_ids[order], scores[order]]


def _to_neighbours_batch(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    bounds = run_boundaries(query_ids)
    return pa.record_batch(
        {
            "query_id": query_ids[bounds[:-1]],
            "vec_ids": to_list_array(vec_ids, bounds),
            "scores": to_list_array(scores, bounds),
        }
    )


def _merge_top_k(k: int, batches: Batches) -> Batches:
    """Merge each query's candidate lists in one streaming pass, buffering only the last query's top k between batches."""
    buffered = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for batch in filter(len, batches):
        query_ids = batch["query_id"].take(batch["vec_ids"].value_parent_indices())
        incoming = query_ids, batch["vec_ids"].flatten(), batch["scores"].flatten()
        merged = _select_top_k(
            *map(np.concatenate, zip(buffered, incoming, strict=True)), k
        )
        last_query_start = run_boundaries(merged[0])[-2]
        buffered = [column[last_query_start:] for column in merged]
        yield _to_neighbours_batch(*(column[:last_query_start] for column in merged))
    yield _to_neighbours_batch(*buffered)
