"""Anchor explanations: if-then rules for a model's predictions, computed for all predictions at once.

An anchor is a set of conditions that a row satisfies and under which the model almost always predicts the same
class (Ribeiro, Singh and Guestrin, "Anchors", 2018). Here the conditions are the model's own splits, and a rule's
precision is computed over all scored rows rather than estimated from perturbed samples.

The split thresholds discretize each feature into bins, and a rule allows one range of bins per feature. Rows that
share a rule are recursively divided by the split that best separates their predictions, until every row has a
sufficiently precise rule. Rows with the same bins follow the same path, so the search runs on counted profiles.
A profile stores only its bins, bit-packed into 64-bit words, and its group id; ranges and rules are stored per group.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    arrays_zip,
    call_function,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cratecast.functions.literals import array_literal
from cratecast.functions.numeric import coalesce_zero
from cratecast.models.exported_trees import UNFUSED_ZERO, feature_value
from cratecast.operators.joins import lookup_join
from cratecast.session import run_in_parallel
from cratecast.sources.scratch import materialize

TARGET_PRECISION = 0.95
MISSING_BIN = -1
WORD_BITS = 63


class _BitField(NamedTuple):
    """Location of a feature's packed bin: word index, bit offset and bit mask."""

    word: int
    shift: int
    mask: int


def find_anchors(
    scored_df: DataFrame,
    keys: Sequence[str],
    thresholds: Mapping[str, Sequence[float]],
    target_precision: float = TARGET_PRECISION,
) -> DataFrame:
    """Return each row's `keys` and `prediction`, with its rule's `conditions` and `covered` and `agreeing` row counts.

    A rule is extended, with no length limit, until it reaches `target_precision` and also halves the error of the
    empty rule, which a majority class would otherwise get. `meets_target` is false if no further split can separate
    a row from rows with a different prediction. That cannot happen when `thresholds` come from the scoring model.
    """
    words, fields = _build_bit_packing(thresholds)
    value_cols = (
        feature_value(name, scored_df).alias(f"_value_{index}")
        for index, name in enumerate(thresholds)
    )
    packed_cols = (expr(word).alias(name) for name, word in words.items())
    packed_df = materialize(
        scored_df.select(*keys, "prediction", *value_cols).select(
            *keys, "prediction", *packed_cols
        )
    )
    profile_keys = [*words, "prediction"]
    rule_keys = ["group", "prediction"]
    active_df = materialize(
        packed_df.groupBy(*profile_keys)
        .count()
        .withColumn("group", lit(0).cast("long"))
    )

    total, positives = active_df.agg(
        coalesce_zero(F.sum("count")), coalesce_zero(F.sum(expr("count * prediction")))
    ).first()
    full_ranges = transform(
        array_literal(map(len, thresholds.values()), "int"),
        lambda max_bin: _range_struct(lit(MISSING_BIN), max_bin),
    )
    empty_rule = _rule_struct(
        full_ranges, lit(total).cast("long"), lit(positives).cast("long")
    )
    required_precision = greatest(
        lit(target_precision), (1 + _rule_precision(empty_rule)) / 2
    )
    needs_refinement = _rule_precision(col("rule")) < required_precision

    levels = [
        materialize(
            active_df.select(*rule_keys)
            .distinct()
            .withColumns({"ranges": full_ranges, "rule": empty_rule})
        )
    ]
    finished_dfs = []
    while True:
        unexplained_df = lookup_join(
            active_df,
            levels[-1].filter(needs_refinement).select("group"),
            ["group"],
            "semi",
        )
        if (splits := materialize(_find_best_splits(unexplained_df, fields))).isEmpty():
            break
        reassigned_df, subgroups = run_in_parallel(
            scored_df.sparkSession,
            partial(materialize, _apply_splits(active_df, splits, list(words), fields)),
            partial(
                materialize,
                _build_subgroups(
                    lookup_join(levels[-1], splits, ["group"], "inner"),
                    needs_refinement,
                ),
            ),
        )
        levels.append(subgroups)
        finished_dfs.append(reassigned_df.filter("is_final").drop("is_final"))
        active_df = reassigned_df.filter("NOT is_final").drop("is_final")

    rules_df = reduce(DataFrame.unionByName, levels).select(
        *(
            *rule_keys,
            _format_conditions(col("rule.ranges"), thresholds).alias("conditions"),
        ),
        *(
            "rule.covered",
            "rule.agreeing",
            _rule_precision(col("rule")).alias("precision"),
        ),
    )
    assignments_df = materialize(
        reduce(DataFrame.unionByName, finished_dfs, active_df).select(
            *profile_keys, "group"
        )
    )
    return lookup_join(
        lookup_join(packed_df, assignments_df, profile_keys),
        materialize(rules_df),
        rule_keys,
    ).select(
        *keys,
        *rules_df.columns[1:],
        (col("precision") >= target_precision).alias("meets_target"),
    )


def _build_bit_packing(
    thresholds: Mapping[str, Sequence[float]],
) -> tuple[dict[str, str], list[_BitField]]:
    """Return the SQL, by word name, that bit-packs the bins of the `_value_N` columns, and each feature's bit field."""
    terms_by_word: list[list[str]] = []
    fields, used_bits = [], WORD_BITS
    for feature_index, values in enumerate(thresholds.values()):
        value_col = f"_value_{feature_index}"
        num_bits = (len(values) - MISSING_BIN).bit_length()
        if used_bits + num_bits > WORD_BITS:
            terms_by_word.append([f"bigint({UNFUSED_ZERO})"])
            used_bits = 0
        terms_by_word[-1].append(
            f"shiftleft(if({value_col} IS NULL, 0L, {_bin_index_sql(value_col, values, -MISSING_BIN)}), {used_bits})"
        )
        fields.append(_BitField(len(terms_by_word) - 1, used_bits, 2**num_bits - 1))
        used_bits += num_bits
    return {
        f"_word_{index}": " | ".join(terms) for index, terms in enumerate(terms_by_word)
    }, fields


def _unpack_bin(word: Column, shift: Column, mask: Column) -> Column:
    return call_function("shiftright", word, shift).bitwiseAND(mask)


def _bin_index_sql(value_col: str, thresholds: Sequence[float], first_bin: int) -> str:
    """Build binary search SQL for `first_bin` plus the number of ascending `thresholds` at or below the value."""
    if not thresholds:
        return f"{first_bin}L"
    mid = len(thresholds) // 2
    left_sql = _bin_index_sql(value_col, thresholds[:mid], first_bin)
    right_sql = _bin_index_sql(value_col, thresholds[mid + 1 :], first_bin + mid + 1)
    return f"if({value_col} < double('{thresholds[mid]}'), {left_sql}, {right_sql})"


def _range_struct(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _rule_struct(ranges: Column, covered: Column, positives: Column) -> Column:
    agreeing = when(col("prediction") == 1, positives).otherwise(covered - positives)
    return struct(
        ranges.alias("ranges"), covered.alias("covered"), agreeing.alias("agreeing")
    )


def _rule_precision(rule: Column) -> Column:
    return try_divide(rule["agreeing"], rule["covered"])


def _find_best_splits(profiles: DataFrame, fields: Sequence[_BitField]) -> DataFrame:
    """Find the lowest-impurity split of each splittable `group`: its feature and the last `bin` of its lower side.

    `sides` holds the row and positive prediction counts for the missing, lower and upper sides, in that order.
    """
    bin_cols = (
        _unpack_bin(col(f"_word_{word}"), lit(shift), lit(mask))
        for word, shift, mask in fields
    )
    bins = array(*bin_cols).cast("array<bigint>")
    histogram_df = (
        profiles.select(
            "group", "count", "prediction", posexplode(bins).alias("feature", "bin")
        )
        .groupBy("group", "feature", "bin")
        .agg(
            F.sum("count").alias("covered"),
            F.sum(col("count") * col("prediction")).alias("positives"),
        )
        .withColumn("bin", col("bin").cast("int") + MISSING_BIN)
        .repartition("group")
    )
    feature_window = Window.partitionBy("group", "feature")
    is_missing = col("bin") == MISSING_BIN

    def sum_by_side(name: str) -> Column:
        missing_sum = F.sum(when(is_missing, col(name)).otherwise(0)).over(
            feature_window
        )
        cumulative_sum = F.sum(name).over(feature_window.orderBy("bin"))
        return array(
            missing_sum,
            cumulative_sum - missing_sum,
            F.sum(name).over(feature_window) - cumulative_sum,
        )

    def add_impurity(acc: Column, side: Column) -> Column:
        return acc + sqrt(
            side.positives.cast("double") * (side.covered - side.positives)
        )

    num_nonempty_sides = size(array_remove("covered", 0))
    sort_key = struct(
        aggregate("sides", lit(0.0), add_impurity), num_nonempty_sides, "feature", "bin"
    )
    side_counts = {name: sum_by_side(name) for name in ("covered", "positives")}
    return (
        histogram_df.withColumns(side_counts)
        .withColumn("sides", arrays_zip("covered", "positives"))
        .filter(~is_missing & (num_nonempty_sides > 1))
        .groupBy("group")
        .agg(min_by(struct("feature", "bin", "sides"), sort_key).alias("split"))
    )


def _apply_splits(
    profiles: DataFrame,
    splits: DataFrame,
    words: Sequence[str],
    fields: Sequence[_BitField],
) -> DataFrame:
    """Assign each profile to the subgroup for its side of the split, or set `is_final` if its group has no split."""
    field_cols = [
        get(
            array_literal((getattr(field, name) for field in fields), "int"),
            "split.feature",
        ).alias(name)
        for name in _BitField._fields
    ]
    profile_bin = (
        _unpack_bin(get(array(*words), "word"), col("shift"), col("mask")) + MISSING_BIN
    )
    side = (
        when(profile_bin == MISSING_BIN, 0)
        .when(profile_bin <= col("bin"), 1)
        .otherwise(2)
    )
    is_final = isnull("bin")
    group = when(is_final, col("group")).otherwise(xxhash64("group", side))
    joined_df = lookup_join(
        profiles, splits.select("group", "split.bin", *field_cols), ["group"]
    )
    return joined_df.withColumns({"group": group, "is_final": is_final}).drop(
        "bin", *_BitField._fields
    )


def _build_subgroups(groups: DataFrame, needs_refinement: Column) -> DataFrame:
    """Return the narrowed ranges per `split` side and prediction, updating the rule only where it `needs_refinement`."""
    split, side = col("split"), col("side")

    def narrow_range(bin_range: Column, feature_index: Column) -> Column:
        missing_range = _range_struct(bin_range.low, bin_range.low)
        lower_range = _range_struct(greatest(bin_range.low, lit(0)), split.bin)
        ranges_by_side = array(
            missing_range, lower_range, _range_struct(split.bin + 1, bin_range.high)
        )
        return when(feature_index == split.feature, ranges_by_side[side]).otherwise(
            bin_range
        )

    rule = _rule_struct(
        col("ranges"), split.sides[side].covered, split.sides[side].positives
    )
    exploded_df = groups.withColumn(
        "side", explode(array_literal(range(3), "int"))
    ).filter(rule["agreeing"] > 0)
    return exploded_df.withColumn("ranges", transform("ranges", narrow_range)).select(
        xxhash64("group", side).alias("group"),
        *("prediction", "ranges"),
        when(needs_refinement, rule).otherwise(col("rule")).alias("rule"),
    )


def _format_conditions(
    ranges: Column, thresholds: Mapping[str, Sequence[float]]
) -> Column:
    """Format bin ranges as readable conditions, such as 'size < 0.5', 'brand=Fizz >= 0.5' or 'x is missing'."""
    conditions = []
    for index, (name, values) in enumerate(thresholds.items()):
        low, high = ranges[index].low, ranges[index].high
        conditions += [
            when(high == MISSING_BIN, f"{name} is missing"),
            when((low == 0) & (high == len(values)), f"{name} is known"),
            get(
                array_literal((f"{name} >= {value!r}" for value in values), "string"),
                low - 1,
            ),
            get(
                array_literal((f"{name} < {value!r}" for value in values), "string"),
                high,
            ),
        ]
    return array_compact(array(*conditions).cast("array<string>"))
