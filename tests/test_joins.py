"""Tests that size-aware joins return the same rows below and above the broadcast threshold."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from cratecast.operators.dimensions import Dimensions
from cratecast.operators.distributions import value_counts
from cratecast.operators.joins import (
    TILE_ROWS,
    DuplicateKeyError,
    null_safe_anti_join,
    complete_grid,
    lookup_join,
    require_unique,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, records


@pytest.fixture(params=["small", "huge"])
def size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
    return request.param


def test_lookup_join_preserves_all_fact_rows(spark, size):
    facts = [(n, 1 if n % 3 else n % 7) for n in range(300)] + [
        (n, None) for n in range(100)
    ]
    names = {1: "hot", 2: "cold"}
    lookup_df = create_df(spark, list(names.items()), "key int, name string")
    joined_df = lookup_join(
        create_df(spark, facts, "id int, key int"), lookup_df, ["key"]
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (size == "small")
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (key, n, names.get(key)) for n, key in facts
    )


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_join_distributes_skewed_keys_across_partitions(spark):
    facts_df = spark.range(2_000_000).select(
        xxhash64("id").alias("payload"), (col("id") % 2).alias("key")
    )
    joined_df = lookup_join(
        facts_df,
        spark.range(2).select(col("id").alias("key"), lit("x").alias("name")),
        ["key"],
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("name").alias("n"), F.max("payload"))
        .collect()
    )
    assert max(row.n for row in partition_stats) < 700_000


@pytest.mark.usefixtures("size")
def test_complete_grid_has_every_pair_once_across_tiles(spark):
    products = range(2 * TILE_ROWS + 5)
    values_by_pair = {(1, 0): 7, (1, 300): 8, (3, 516): 9}
    grid_df = complete_grid(
        create_df(spark, [(1, "a"), (2, "b"), (3, None)], "customer int, kind string"),
        create_df(spark, [(product,) for product in products], "product int"),
        create_df(
            spark,
            [(*pair, value) for pair, value in values_by_pair.items()],
            "customer int, product int, value int",
        ),
    )
    expected = [
        (c, kind, p, values_by_pair.get((c, p)))
        for c, kind in ((1, "a"), (2, "b"), (3, None))
        for p in products
    ]
    assert Counter(map(tuple, grid_df.collect())) == Counter(expected)


@pytest.mark.usefixtures("size")
def test_null_safe_anti_join_matches_nulls_per_key_column(spark):
    incoming_df = create_df(
        spark,
        [(1.0, None), (None, 1.0), (None, None), (0.0, 2.0), (3.0, 3.0)],
        "a double, b double",
    )
    existing_df = create_df(
        spark, [(1.0, None), (None, None), (-0.0, 2.0)], "a double, b double"
    )
    assert set(
        map(tuple, null_safe_anti_join(incoming_df, existing_df, ["a", "b"]).collect())
    ) == {(None, 1.0), (3.0, 3.0)}


@pytest.mark.usefixtures("size")
def test_dimension_value_counts_match_counts_after_join(spark):
    facts_df = create_df(
        spark,
        [(n % 5 or None, n % 3, float(n % 4) or None) for n in range(90)],
        "c int, p int, v double",
    )
    dimensions = Dimensions.of(
        create_df(
            spark, [(1, "x"), (2, "x"), (3, None), (9, "unused")], "c int, kind string"
        ),
        create_df(spark, [(0, 0.5), (1, 2.0)], "p int, size double"),
    )
    columns = ["c", "v", "kind", "size"]
    expected = records(value_counts(dimensions.attach(facts_df), columns))
    assert Counter(
        map(str, records(dimensions.value_counts(facts_df, columns)))
    ) == Counter(map(str, expected))


def test_require_unique_rejects_duplicate_keys(spark):
    df = create_df(spark, [(1, "a"), (2, "b"), (2, "c")], "id int, name string")
    with pytest.raises(DuplicateKeyError, match=r"\[2\]"):
        require_unique(df, "id")
    assert_same_rows(records(require_unique(df, "name")), records(df))
