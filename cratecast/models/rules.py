"""Coverage and precision of analyst-defined explanation rules against model predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    forall,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from cratecast.functions.numeric import coalesce_zero, safe_divide
from cratecast.operators.joins import complete_grid, lookup_join
from cratecast.operators.metrics import is_predicted

OUTLET_FEATURES = ["x", "y", "num_deliver_per_week"]
RULE_FEATURES = [*OUTLET_FEATURES, "size", "total_transactions"]
CONDITION_PATTERN = (
    rf"\A({'|'.join(RULE_FEATURES)}) (=|<|<=|>|>=) (-?[0-9]+(?:\.[0-9]+)?)\z"
)


def parse_conditions(rules: DataFrame) -> DataFrame:
    """Parse each rule's condition strings into `tests`, counting unparseable ones in `ignored_conditions`."""

    def parse_condition(condition: Column) -> Column:
        feature_name, operator, threshold = (
            regexp_extract(condition, CONDITION_PATTERN, group) for group in (1, 2, 3)
        )
        return struct(
            array_position(lit(RULE_FEATURES), feature_name)
            .cast("int")
            .alias("feature"),
            threshold.cast("double").alias("bound"),
            operator.contains("<").alias("below"),
            operator.contains("=").alias("equal"),
            operator.contains(">").alias("above"),
        )

    conditions = coalesce("conditions", array().cast("array<string>"))
    predicates = transform(
        F.filter(conditions, lambda condition: condition.rlike(CONDITION_PATTERN)),
        parse_condition,
    )
    return rules.withColumn("tests", predicates).select(
        "rule_id",
        "predicted_class",
        "tests",
        (size(conditions) - size("tests")).alias("ignored_conditions"),
    )


def build_prediction_profiles(
    predictions: DataFrame,
    purchase_lines: DataFrame,
    outlets: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count negative and positive predictions per customer and pack size, and attach the feature `values`."""
    prediction_counts = (
        lookup_join(
            predictions,
            products.select("product_id", "size").distinct(),
            ["product_id"],
        )
        .groupBy("customer_id", "size")
        .agg(
            count_if(~is_predicted()).alias("negative"),
            count_if(is_predicted()).alias("positive"),
        )
    )
    enriched_df = (
        prediction_counts.join(
            outlets.select("customer_id", *OUTLET_FEATURES).distinct(),
            "customer_id",
            "left",
        )
        .join(purchase_lines.groupBy("customer_id").count(), "customer_id", "left")
        .withColumn("total_transactions", coalesce_zero("count"))
    )
    feature_values = array(*(col(name).cast("double") for name in RULE_FEATURES))
    return enriched_df.select(
        "customer_id", feature_values.alias("values"), "negative", "positive"
    )


def compute_rule_coverage(rules: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the predictions `covered` by each rule and those `agreeing` with its class, and compute its precision."""

    def evaluate_predicate(predicate: Column) -> Column:
        value = element_at("values", predicate["feature"])
        bound = predicate["bound"]
        result = when(value < bound, predicate["below"]).when(
            value > bound, predicate["above"]
        )
        return result.otherwise(value.isNotNull() & predicate["equal"])

    parsed_rules = parse_conditions(rules)
    predicted_class = col("predicted_class")
    agreeing_count = when(predicted_class == 1, col("positive")).when(
        predicted_class == 0, col("negative")
    )
    totals = (
        complete_grid(profiles, parsed_rules, deal=False)
        .filter(forall("tests", evaluate_predicate))
        .groupBy("rule_id")
        .agg(
            F.sum(col("negative") + col("positive")).alias("covered"),
            F.sum(agreeing_count).alias("agreeing"),
        )
    )
    return parsed_rules.join(totals, "rule_id", "left").select(
        "rule_id",
        "ignored_conditions",
        coalesce_zero("covered").alias("covered"),
        coalesce_zero("agreeing").alias("agreeing"),
        safe_divide("agreeing", "covered").alias("precision"),
    )
