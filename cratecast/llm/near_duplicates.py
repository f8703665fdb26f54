"""Near-duplicate detection using LSH over HyperMinHash sketches, verified with exact Jaccard similarity.

1. Link documents with identical shingle sets and pass one representative of each set to the next step.
2. Assign documents to the same LSH bucket when all their registers in a band match.
3. Compare each document with the pivots of its buckets. This links a large cluster of near duplicates in linear time.
4. Exhaustively search buckets that still contain several components, comparing only across components in bounded tiles.

Steps 3 and 4 first estimate similarity from the registers, and join in shingle sets only for the pairs that pass.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cratecast.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches,
    from_buffers,
    group_boundaries,
    to_list_array,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    to_buffers,
    align_batches_to_groups,
)
from cratecast.llm.corpus import (
    repartition_if_small,
    select_text_columns,
    exclude_documents,
)
from cratecast.llm.hyperminhash import (
    NUM_BUCKETS,
    estimate_jaccard,
    jaccard_estimate_lower_bound,
    hash_shingles,
    compute_sketches,
)
from cratecast.operators.components import find_component_roots
from cratecast.operators.joins import skew_join, lookup_join
from cratecast.sources.scratch import materialize

TILE_DOCUMENTS = 256
PAIR_BATCH_SIZE = 16_384
# Near duplicates match in many bands, so each document can skip this many of its largest buckets.
# Those are the buckets that a common line or passage fills with unrelated documents.
EXTRA_BANDS = 3
# Maximum probability that LSH misses a pair exactly at the threshold; it drops sharply at higher similarity.
FALSE_NEGATIVE_RATE = 1e-5
# Within a tile, LEFT documents are compared with RIGHT documents, and BOTH documents with each other.
LEFT, RIGHT, BOTH = range(3)

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if their `shingle_words`-word shingles have Jaccard similarity >= `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    @cached_property
    def band_width(self) -> int:
        """The largest number of registers per band at which near duplicates reliably match in over EXTRA_BANDS bands."""

        def false_negative_rate(width: int) -> float:
            num_bands = NUM_BUCKETS // width
            match_prob = (self.percent / 100) ** width
            return sum(
                math.comb(num_bands, n)
                * match_prob**n
                * (1 - match_prob) ** (num_bands - n)
                for n in range(EXTRA_BANDS + 1)
            )

        return max(
            (
                width
                for width in range(1, 17)
                if false_negative_rate(width) <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return NUM_BUCKETS // self.band_width


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per (`doc_id`, `text`) row.

    `component_id` is the smallest id in the document's connected component.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle counts as one
    shingle. Null or blank texts and rows with a null id are never linked and always kept. Rows that share an id count
    as one document. Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    texts = select_text_columns(documents)
    sketches = materialize(
        repartition_if_small(texts).mapInArrow(
            partial(_sketch_batches, similarity, False), SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    exact_edges = materialize(_link_identical_sets(valid_sketches))
    unique_sketches = lookup_join(
        valid_sketches, exact_edges.select(col("b").alias("doc_id")), ["doc_id"], "anti"
    )

    bucket_members = materialize(_assign_lsh_buckets(unique_sketches, similarity))
    candidates = materialize(
        bucket_members.groupBy("doc_id").agg(collect_set("band").alias("bands"))
    )
    candidate_texts = repartition_if_small(
        lookup_join(texts, candidates.select("doc_id"), ["doc_id"], "semi")
    )
    candidate_sketches = materialize(
        candidate_texts.mapInArrow(
            partial(_sketch_batches, similarity, True),
            f"{SKETCH_SCHEMA}, shingles binary",
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        registers = candidate_sketches.select("doc_id", "n_shingles", "registers").join(
            candidates, "doc_id"
        )
        candidate_pairs = _partition_by_tile(
            tiles.join(registers, "doc_id"), "side"
        ).mapInArrow(
            partial(_find_candidate_pairs, similarity),
            "tile long, doc_id long, leader long, partners array<long>",
        )
        with_shingles = _partition_by_tile(
            candidate_pairs.join(
                candidate_sketches.select("doc_id", "shingles"), "doc_id"
            )
        )
        return materialize(
            with_shingles.mapInArrow(
                partial(_verify_candidate_pairs, similarity), "a long, b long"
            )
        )

    pivot_edges = find_edges(_build_pivot_tiles(bucket_members))
    remaining_edges = find_edges(
        _build_remaining_tiles(bucket_members, find_component_roots(pivot_edges))
    )
    components = _connected_components(
        exact_edges.union(pivot_edges).union(remaining_edges)
    )
    component_id = coalesce("component_id", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns, deduplicated by id and text.

    Null or blank texts and rows with a null id belong to no cluster and are always kept.
    """
    labelled = materialize(
        near_duplicates(documents, similarity).filter(
            "doc_id IS NOT NULL AND n_shingles > 0"
        )
    )
    duplicate_ids = materialize(
        labelled.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    unique_docs = exclude_documents(
        documents, labelled.filter("NOT kept").select("doc_id").union(duplicate_ids)
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = lookup_join(
        documents.select("doc_id", "text", struct("*").alias("row")),
        duplicate_ids,
        ["doc_id"],
        "semi",
    )
    return unique_docs.union(
        duplicate_rows.dropDuplicates(["doc_id", "text"]).select("row.*")
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from the smallest id with each shingle set (`a`) to every other id with that set (`b`)."""
    representatives = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("a"), count("*").alias("size"))
        .filter("size > 1")
    )
    edges = skew_join(
        sketches.select("digest", col("doc_id").alias("b")),
        representatives,
        ["digest"],
        "inner",
    )
    return edges.filter(col("a") != col("b")).select("a", "b")


def _assign_lsh_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-document `bucket`, with its `band`, `size` and smallest id as `pivot`."""
    band_bytes = 2 * similarity.band_width
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    banded = sketches.select("doc_id", "registers", band).select(
        "doc_id", "band", bucket.alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    size_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("size"), "bucket")
    )
    bucket_members = skew_join(banded, shared_buckets, ["bucket"], "inner").withColumn(
        "crowding", size_rank
    )
    return bucket_members.filter(col("crowding") > EXTRA_BANDS).drop("crowding")


def _build_pivot_tiles(bucket_members: DataFrame) -> DataFrame:
    """Build tiles that each compare a pivot with a bounded number of the documents in its buckets."""
    pairs = (
        bucket_members.filter(col("doc_id") != col("pivot"))
        .groupBy("pivot", "doc_id")
        .agg(F.max("size").alias("size"))
    )
    tile = xxhash64(
        "pivot", pmod(xxhash64("doc_id"), ceil(col("size") / TILE_DOCUMENTS))
    )
    sides = stack(lit(2), col("pivot"), lit(LEFT), col("doc_id"), lit(RIGHT)).alias(
        "doc_id", "side"
    )
    tiles = pairs.select(tile.alias("tile"), sides).distinct()
    return tiles.withColumns({"leader": col("doc_id"), "band": lit(0)})


def _build_remaining_tiles(bucket_members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a bucket, except the pairs within its largest component.

    Documents outside that component fill the bucket's first blocks. Each of those blocks is paired with itself and
    with all later blocks.
    """
    with_roots = lookup_join(
        bucket_members.select("doc_id", "bucket", "band"),
        roots.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
    )
    with_roots = with_roots.withColumn("leader", coalesce("leader", "doc_id"))
    block_counts = (
        with_roots.groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("leader", struct("count", "leader")).alias("largest"),
            ceil((F.sum("count") - F.max("count")) / TILE_DOCUMENTS).alias(
                "stray_blocks"
            ),
            ceil(F.max("count") / TILE_DOCUMENTS).alias("group_blocks"),
        )
    )
    is_outside_largest = col("leader") != col("largest")
    outside_blocks = col("stray_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_outside_largest, pmod(doc_hash, outside_blocks)).otherwise(
        outside_blocks + pmod(doc_hash, "group_blocks")
    )
    paired_blocks = sequence(
        lit(0),
        outside_blocks + when(is_outside_largest, col("group_blocks")).otherwise(0) - 1,
    )
    other_block = col("other")
    return (
        skew_join(
            with_roots, block_counts.filter(outside_blocks > 0), ["bucket"], "inner"
        )
        .withColumn("other", explode(paired_blocks))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            "doc_id",
            when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH)
            .alias("side"),
            "leader",
            "band",
        )
    )


def _partition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", *sort_cols, "doc_id")


def _connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` in `edges` to the smallest id in its connected component."""
    roots = find_component_roots(edges)
    min_ids = roots.groupBy("leader").agg(F.min("node").alias("component_id"))
    labelled = skew_join(roots, min_ids, ["leader"])
    return materialize(labelled.select(col("node").alias("doc_id"), "component_id"))


def _sketch_batches(
    similarity: SimilarityConfig, with_sets: bool, batches: Batches
) -> Batches:
    for chunk in split_batches(batches, MEGABYTE):
        hashes, offsets = hash_shingles(chunk["text"], similarity.shingle_words)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "registers": from_buffers(
                compute_sketches(hashes, offsets).ravel(),
                np.arange(len(chunk) + 1) * NUM_BUCKETS,
            ),
        }
        yield pa.record_batch(
            columns | ({"shingles": from_buffers(hashes, offsets)} if with_sets else {})
        )


def _find_candidate_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield each tile's documents that are in a candidate pair; the first of a pair lists the second in `partners`."""
    band_width = similarity.band_width
    num_bands = similarity.bands
    for batch in align_batches_to_groups(batches, "tile"):
        sizes, roots, band = columns_to_numpy(batch, "n_shingles", "leader", "band")
        registers = (
            to_buffers(batch["registers"])[0].view(np.uint16).reshape(-1, NUM_BUCKETS)
        )
        in_earlier_bucket = np.zeros((len(batch), num_bands), bool)
        in_earlier_bucket[
            batch["bands"].value_parent_indices(), batch["bands"].flatten()
        ] = True
        in_earlier_bucket &= np.arange(num_bands) < band[:, None]

        left, right = _enumerate_tile_pairs(batch)
        min_size = np.minimum(sizes[left], sizes[right])
        max_size = np.maximum(sizes[left], sizes[right])
        is_candidate = (roots[left] != roots[right]) & (
            100 * min_size >= similarity.percent * max_size
        )
        candidate_indices = np.flatnonzero(is_candidate)
        for pair_indices in np.array_split(
            candidate_indices, len(candidate_indices) // PAIR_BATCH_SIZE + 1
        ):
            a, b = left[pair_indices], right[pair_indices]
            register_matches = registers[a] == registers[b]
            is_similar = estimate_jaccard(
                register_matches.sum(axis=1), sizes[a], sizes[b]
            ) >= jaccard_estimate_lower_bound(similarity.percent / 100)
            # Emit a pair that shares several buckets only from the first of them.
            band_matches = (
                register_matches[is_similar, : num_bands * band_width]
                .reshape(-1, num_bands, band_width)
                .all(axis=2)
            )
            is_similar[is_similar] = ~(
                band_matches
                & in_earlier_bucket[a[is_similar]]
                & in_earlier_bucket[b[is_similar]]
            ).any(axis=1)
            is_candidate[pair_indices] = is_similar

        left = left[is_candidate]
        right = right[is_candidate]
        partners = to_list_array(
            batch["doc_id"].take(right),
            lengths_to_offsets(np.bincount(left, minlength=len(batch))),
        )
        with_partners = batch.select(["tile", "doc_id", "leader"]).append_column(
            "partners", partners
        )
        yield with_partners.take(np.union1d(left, right))


def _enumerate_tile_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs to compare. The batch must contain complete tiles, each sorted by side."""
    tile_end, side_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            group_boundaries(batch, "tile"),
            group_boundaries(batch, "tile", "side"),
        )
    )
    rows = np.arange(len(batch))
    start = np.where(batch["side"].to_numpy() == BOTH, rows + 1, side_end)
    return np.repeat(rows, tile_end - start), concat_ranges(start, tile_end - start)


def _verify_candidate_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield edges for pairs whose exact Jaccard similarity meets the threshold, skipping already connected pairs."""
    for batch in align_batches_to_groups(batches, "tile"):
        data, offsets = to_buffers(batch["shingles"])
        shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        tiles, doc_ids, roots = (
            column.tolist()
            for column in columns_to_numpy(batch, "tile", "doc_id", "leader")
        )
        row_by_key = {
            key: row for row, key in enumerate(zip(tiles, doc_ids, strict=True))
        }
        parents: dict[int, int] = {}
        edges = []
        for row, partners in enumerate(
            batch["partners"].to_numpy(zero_copy_only=False)
        ):
            for other_row in (
                row_by_key[tiles[row], partner] for partner in partners.tolist()
            ):
                root = _find_root(parents, roots[row])
                other_root = _find_root(parents, roots[other_row])
                if root == other_root:
                    continue
                intersection_size = len(
                    np.intersect1d(
                        shingle_sets[row], shingle_sets[other_row], assume_unique=True
                    )
                )
                if 100 * intersection_size >= similarity.percent * (
                    len(shingle_sets[row])
                    + len(shingle_sets[other_row])
                    - intersection_size
                ):
                    parents[other_root] = root
                    edges.append((doc_ids[row], doc_ids[other_row]))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
