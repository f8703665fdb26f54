"""Quality filtering with cutoffs that provably bound the false rejection rate per stratum. Uses no UDFs.

The method is Learn then Test (Angelopoulos, Bates, Candes, Jordan and Lei, 2021). Every rule has a geometric grid
of cutoffs, indexed by level. The design split, a quarter of a stratum's labelled documents, sets each rule's initial
level, so a rule that does not suit a language is relaxed for that language only. Candidates are the initial levels
plus a common slack. Each candidate is evaluated on the remaining labelled documents, the holdout, with an exact
binomial test of the null hypothesis that its false rejection rate exceeds the limit.

Fixed-sequence testing starts with the most lenient candidate and stops at the first failure, and the significance
level is divided among the strata (Bonferroni correction). The bound therefore holds simultaneously for all
candidates that pass, and any of them may be selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    ceil,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from cratecast.functions.draws import uniform_draw
from cratecast.functions.numeric import coalesce_zero
from cratecast.llm.corpus import (
    text_or_empty,
    repartition_if_small,
    select_text_columns,
)
from cratecast.llm.quality_signals import QUALITY_RULES, QualityRule, measure
from cratecast.operators.joins import lookup_join
from cratecast.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
DESIGN_SPLIT_FRACTION = 0.25
# Ratio between the cutoffs of consecutive levels, and the maximum level, at which a rule rejects nothing.
RUNG_FACTOR, TOP_RUNG = 2**0.25, 24


@dataclass(frozen=True)
class RiskLimit:
    """Bound on each stratum's false rejection rate: at most `false_rejection`, with probability 1 - `error_level`.

    Strata with fewer than `min_good` documents labelled good are pooled. They share their cutoffs, and the bound
    holds for the pool as a whole.
    """

    false_rejection: float = 0.05
    error_level: float = 0.05
    min_good: int = 150


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return text statistics, `base_failed`, `broken_rules` and `kept` for each (`doc_id`, `text`, stratum) row.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or if over 30 percent
    of its words are in repeated n-grams. Other texts are checked against the cutoffs that `calibrate_cutoffs` derives
    from `labels` (`doc_id`, `quality`). If labels are missing or too few to establish the bound, only the base rules
    apply. A value exactly at a cutoff passes.

    A null stratum is treated as the empty string, and duplicate rows are preserved. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    stats_df = measure(
        repartition_if_small(
            select_text_columns(documents, text_or_empty(stratum).alias("stratum"))
        )
    )
    stats_df = materialize(
        stats_df.withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        )
    )
    cutoffs_df = calibrate_cutoffs(
        stats_df.filter(~col("base_failed")), labels, limit, rules
    )
    violations = array(
        *(
            when(_min_passing_level(rule) > col("rungs")[rule.name], rule.name)
            for rule in rules
        )
    )
    evaluated_df = lookup_join(
        stats_df, cutoffs_df.select("stratum", "rungs"), ["stratum"]
    )
    evaluated_df = evaluated_df.select(
        *stats_df.drop("stratum").columns,
        array_compact(violations).alias("broken_rules")
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def calibrate_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return the rule levels (`rungs`), `cutoffs`, holdout counts and `p_value` for each labelled `stratum`.

    Selects the passing candidate with the fewest errors, breaking ties in favour of the most lenient. Each document
    is counted once, and is considered good if any of its labels is 1. Null labels are ignored.
    """
    doc_labels_df = (
        labels.groupBy("doc_id")
        .agg((F.max(col("quality").cast("int")) == 1).alias("good"))
        .dropna()
    )
    levels_df = stats_df.select(
        "doc_id",
        "stratum",
        *(_min_passing_level(rule).alias(rule.name) for rule in rules)
    )
    labelled_df = materialize(levels_df.join(doc_labels_df, "doc_id").distinct())
    pool = when(
        count_if("good") >= limit.min_good, concat(lit("own:"), "stratum")
    ).otherwise("shared")
    pools_df = materialize(labelled_df.groupBy("stratum").agg(pool.alias("pool")))
    labelled_df = lookup_join(labelled_df, pools_df, ["stratum"])
    is_good = col("good")
    in_design_split = uniform_draw("quality design", "doc_id") < DESIGN_SPLIT_FRACTION

    # Levels have low cardinality, so an exact percentile is cheap: it only needs a count per distinct value.
    quantile = 1 - limit.false_rejection / len(rules)
    design_levels = {
        rule.name: when(is_good & in_design_split, col(rule.name)) for rule in rules
    }
    rule_levels = {
        name: coalesce_zero(floor(percentile(level, quantile)))
        for name, level in design_levels.items()
    }
    initial_levels_df = materialize(
        labelled_df.groupBy("pool").agg(_struct_by_rule(rule_levels).alias("start"))
    )
    excess = array_max(
        array(*(col(rule.name) - col("start")[rule.name] for rule in rules))
    )
    holdout_df = lookup_join(
        labelled_df.filter(~in_design_split), initial_levels_df, ["pool"]
    )

    is_rejected = col("excess") > col("slack")
    candidates_df = (
        holdout_df.groupBy("pool", "start", "good", excess.alias("excess"))
        .count()
        .withColumn("slack", explode(sequence(lit(0), lit(TOP_RUNG))))
        .repartition("pool")
        .groupBy("pool", "start", "slack")
        .agg(
            coalesce_zero(F.sum(when(is_good, col("count")))).alias("n_good"),
            coalesce_zero(F.sum(when(is_good & is_rejected, col("count")))).alias(
                "false_rejections"
            ),
            coalesce_zero(F.sum(when(~is_good & ~is_rejected, col("count")))).alias(
                "missed"
            ),
        )
        .withColumn(
            "p_value",
            binomial_p_value(
                col("false_rejections"), col("n_good"), limit.false_rejection
            ),
        )
    )
    pool_window = Window.partitionBy("pool")
    alpha = limit.error_level / max(initial_levels_df.count(), 1)
    n_errors = col("false_rejections") + col("missed")
    selected_df = (
        candidates_df.withColumn(
            "passed", F.max("p_value").over(pool_window.orderBy(desc("slack"))) <= alpha
        )
        .filter("passed")
        .withColumn(
            "choice", row_number().over(pool_window.orderBy(n_errors, desc("slack")))
        )
        .filter("choice = 1")
    )
    rule_levels = {rule.name: col("start")[rule.name] + col("slack") for rule in rules}
    cutoffs = {
        rule.name: when(
            rule_levels[rule.name] < TOP_RUNG,
            rule.strictest * F.pow(RUNG_FACTOR, rule_levels[rule.name]),
        )
        for rule in rules
    }
    holdout_cols = "n_good", "false_rejections", "missed", "p_value"
    rule_cols = _struct_by_rule(rule_levels).alias("rungs"), _struct_by_rule(
        cutoffs
    ).alias("cutoffs")
    return materialize(
        pools_df.join(selected_df, "pool").select(
            "stratum", "pool", *rule_cols, *holdout_cols
        )
    )


def binomial_p_value(events: Column, trials: Column, rate: float) -> Column:
    """Return the exact P(X <= `events`) for X ~ Binomial(`trials`, `rate`), or 1 if `events` exceeds the mean."""

    def log_pmf_ratio(k: Column) -> Column:
        return log((trials - k + 1) / k * (rate / (1 - rate)))

    k_values = F.slice(sequence(lit(0), events), 2, events)
    log_pmf = aggregate(
        k_values, trials * log1p(lit(-rate)), lambda acc, k: acc + log_pmf_ratio(k)
    )
    cdf_to_pmf_ratio = aggregate(
        k_values, lit(1.0), lambda acc, k: 1 + acc * exp(-log_pmf_ratio(k))
    )
    return when(events <= trials * rate, exp(log_pmf) * cdf_to_pmf_ratio).otherwise(1.0)


def _min_passing_level(rule: QualityRule) -> Column:
    """Return the lowest cutoff level at which a text passes the rule."""
    level = ceil(
        F.round(log(RUNG_FACTOR, greatest(rule.signal / rule.strictest, lit(1.0))), 9)
    )
    return least(level, lit(TOP_RUNG))


def _struct_by_rule(values: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in values.items()))
