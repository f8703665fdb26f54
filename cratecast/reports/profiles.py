"""Profiles and rankings of customers, products and their attributes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from cratecast.features.statistics import compute_repurchase_periods
from cratecast.functions.numeric import coalesce_zero, round_half_even
from cratecast.functions.weeks import iso_year_week, seconds_between
from cratecast.operators.ordering import OrderedGroups, top_k
from cratecast.prepare.cleaning import clean_and_partition_lines
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import materialize

PROFILE_DECIMALS = 2


def build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Aggregate raw purchases per customer: quantity statistics, distinct products and active weeks.

    Weeks are numbered chronologically across all purchases. Undefined statistics default to 0.
    """
    df = purchases.withColumn("year_week", iso_year_week(col("purchase_date")))
    weeks = (
        df.select("year_week")
        .distinct()
        .agg(sort_array(collect_list("year_week")))
        .scalar()
    )
    item_aggs = {
        "total_items": F.sum("items"),
        "avg_items": avg("items"),
        "std_items": stddev_samp("items"),
    }
    profiles = (
        df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *(agg.alias(name) for name, agg in item_aggs.items()),
            count_distinct("product_id").alias("unique_products"),
            count_distinct("year_week").alias("active_weeks"),
            F.min("year_week").alias("first_week"),
            F.max("year_week").alias("last_week"),
        )
    )
    return profiles.withColumns(
        {
            name: round_half_even(coalesce_zero(name), PROFILE_DECIMALS)
            for name in item_aggs
        }
        | {
            name: coalesce_zero(array_position(weeks, col(name))).cast("int")
            for name in ("first_week", "last_week")
        }
    )


def build_product_profiles(purchases: DataFrame) -> DataFrame:
    """Aggregate raw purchases per product: total and mean quantity, distinct customers and active weeks."""
    return (
        purchases.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            round_half_even(coalesce_zero(F.sum("items")), PROFILE_DECIMALS).alias(
                "total_sold"
            ),
            round_half_even(avg("items"), PROFILE_DECIMALS).alias(
                "avg_per_transaction"
            ),
            count_distinct("customer_id").alias("unique_customers"),
            count_distinct(iso_year_week(col("purchase_date"))).alias("active_weeks"),
        )
    )


def top_customers_by_activity(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by line count ('transactions') and by items per week ('weekly_items').

    `activity` is the output of `customer_activity`.
    """
    rankings = create_map(
        lit("transactions"),
        "total_transactions",
        lit("weekly_items"),
        "avg_items_per_week",
    )
    scored = activity.select("*", explode(rankings).alias("ranking", "score"))
    ranked = top_k(scored, ["ranking"], [desc("score"), "customer_id"], k)
    return ranked.select("ranking", "position", *activity.columns)


def top_products_per_customer(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return each customer's top `k` products by raw purchase row count."""
    pair_counts = (
        purchases.dropna(subset=PAIR).groupBy(*PAIR).agg(count("*").alias("n_rows"))
    )
    return top_k(pair_counts, ["customer_id"], [desc("n_rows"), "product_id"], k)


def rank_products_by_repurchase_period(lines: DataFrame) -> DataFrame:
    """Rank products by mean time between sales, longest first. Products sold only once rank last."""
    periods = materialize(compute_repurchase_periods(lines))
    with_sort_key = periods.withColumn(
        "pace", coalesce(-col("avg_time_between_sales"), lit(1))
    )
    return (
        OrderedGroups.of(with_sort_key, [], ["pace", "product_id"])
        .with_position("position")
        .rows.drop("pace")
    )


def compute_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Number each product's cleaned lines chronologically and add the seconds since the previous line."""
    purchase_date = col("purchase_date")
    lines = clean_and_partition_lines(purchases, ["product_id"])
    sales = OrderedGroups.of_divided(
        lines, ["purchase_date", "order_id", "customer_id", "payment"]
    )
    return (
        sales.with_position("sale_no")
        .with_previous("before", purchase_date)
        .rows.select(
            "product_id",
            "sale_no",
            "customer_id",
            "order_id",
            "purchase_date",
            seconds_between(col("before_1"), purchase_date)
            .cast("double")
            .alias("gap_seconds"),
        )
    )


def _unpivot_attributes(
    df: DataFrame, attributes: dict[str, dict[str, str]]
) -> DataFrame:
    """Unpivot to one row per input row and attribute, skipping attributes with a null source value.

    `attributes` maps each attribute name to a mapping of output field to source column.
    """
    field_types = {
        "text_value": "string",
        "sub_value": "string",
        "number_value": "double",
    }

    def build_struct(attribute: str, sources: dict[str, str]) -> Column:
        values = {
            field: col(sources[field]) if field in sources else lit(None)
            for field in field_types
        }
        is_complete = reduce(
            Column.__and__, (col(source).isNotNull() for source in sources.values())
        )
        return struct(
            when(is_complete, attribute).alias("attribute"),
            *(
                value.cast(field_types[field]).alias(field)
                for field, value in values.items()
            ),
        )

    structs = array(
        *(build_struct(attribute, sources) for attribute, sources in attributes.items())
    )
    return df.select(inline(structs)).filter(col("attribute").isNotNull())


def compute_attribute_shares(outlets: DataFrame, products: DataFrame) -> DataFrame:
    """Rank the values of each outlet and product attribute by row count, with each value's share of the total."""
    outlet_values = _unpivot_attributes(
        outlets,
        {
            "customer_type": {"text_value": "customer_type"},
            "num_deliver_per_week": {"number_value": "num_deliver_per_week"},
        },
    )
    product_values = _unpivot_attributes(
        products,
        {name: {"text_value": name} for name in ("brand", "segment", "package")}
        | {
            "size": {"number_value": "size"},
            "category": {"text_value": "category", "sub_value": "sub_category"},
        },
    )
    attribute_col, *value_cols = outlet_values.columns
    counts = (
        outlet_values.union(product_values)
        .groupBy(attribute_col, *value_cols)
        .agg(count("*").alias("n_rows"))
    )
    by_frequency = OrderedGroups.of(
        counts.withColumn("rarity", -col("n_rows")),
        [attribute_col],
        ["rarity", *value_cols],
    )
    ranked = by_frequency.with_running_sums(position=lit(1), upto=col("n_rows")).rows
    share = col("n_rows") / col("upto_total")
    return ranked.select(
        attribute_col,
        col("position").cast("int"),
        *value_cols,
        "n_rows",
        share.alias("share"),
    )
