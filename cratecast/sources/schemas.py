"""Declared schemas of every table that the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAIR = ["customer_id", "product_id"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PURCHASES = _build_schema(
    customer_id=LongType(),
    product_id=LongType(),
    order_id=LongType(),
    purchase_date=TimestampNTZType(),
    items=DoubleType(),
    payment=DoubleType(),
)

PURCHASE_BATCHES = StructType([StructField("batch_date", DateType()), *PURCHASES])

UNDATED_PURCHASES = _build_schema(
    customer_id=LongType(),
    product_id=LongType(),
    order_id=StringType(),
    week=IntegerType(),
    items=LongType(),
)

OUTLETS = _build_schema(
    customer_id=LongType(),
    region_id=LongType(),
    zone_id=LongType(),
    customer_type=StringType(),
    y=DoubleType(),
    x=DoubleType(),
    num_deliver_per_week=IntegerType(),
    num_visit_per_week=IntegerType(),
)

PRODUCTS = _build_schema(
    product_id=LongType(),
    brand=StringType(),
    category=StringType(),
    sub_category=StringType(),
    segment=StringType(),
    package=StringType(),
    size=DoubleType(),
)

PAIRS = _build_schema(customer_id=LongType(), product_id=LongType())

RECOMMENDATIONS = StructType(
    [*PAIRS, *_build_schema(week=IntegerType(), probability=DoubleType())]
)

PAST_PREDICTIONS = StructType([StructField("batch_date", DateType()), *RECOMMENDATIONS])

UPLOADS = _build_schema(
    upload_id=LongType(),
    run_date=DateType(),
    file_name=StringType(),
    sent_bytes=LongType(),
    content=BinaryType(),
)

RUN_ARTIFACTS = _build_schema(
    run_date=DateType(), path=StringType(), content=StringType()
)

MODEL_NODES = _build_schema(
    model_date=DateType(),
    tree_no=IntegerType(),
    node_no=IntegerType(),
    feature=StringType(),
    split_value=DoubleType(),
    yes_node=IntegerType(),
    no_node=IntegerType(),
    missing_node=IntegerType(),
    gain=DoubleType(),
    cover=DoubleType(),
    leaf_value=DoubleType(),
)

EXPLANATION_RULES = _build_schema(
    rule_id=LongType(),
    predicted_class=IntegerType(),
    conditions=ArrayType(StringType()),
)

TABLES = {
    "purchases": PURCHASES,
    "purchase_batches": PURCHASE_BATCHES,
    "undated_purchases": UNDATED_PURCHASES,
    "outlets": OUTLETS,
    "products": PRODUCTS,
    "past_predictions": PAST_PREDICTIONS,
    "uploads": UPLOADS,
    "run_artifacts": RUN_ARTIFACTS,
    "model_nodes": MODEL_NODES,
    "explanation_rules": EXPLANATION_RULES,
}

# Purchase lines arrive in one of two layouts: with a timestamp, or with only a week number.
PURCHASE_LAYOUTS = {"dated": PURCHASES, "undated": UNDATED_PURCHASES}
