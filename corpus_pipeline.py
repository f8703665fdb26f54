"""Turn raw documents into packed training sequences, after removing toxic, low-quality and near-duplicate ones.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cratecast.llm.corpus import read_corpus, exclude_documents
from cratecast.llm.near_duplicates import remove_near_duplicates
from cratecast.llm.packing import pack_documents
from cratecast.llm.quality import evaluate_quality
from cratecast.llm.queries import END_ID, PACKING_TOKENIZER, TOXICITY_THRESHOLD
from cratecast.llm.tokenization import resolve_tokenizer_path
from cratecast.llm.toxicity import ToxicityModel
from cratecast.sources.scratch import materialize


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop those it flags. Without labels, nothing is dropped."""
    return ToxicityModel.fit(docs, read_corpus(spark, sf_dir, "labels")).keep_below(
        docs, TOXICITY_THRESHOLD
    )


def filter_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including all null, empty and very short texts."""
    return exclude_documents(
        docs,
        evaluate_quality(docs, read_corpus(spark, sf_dir, "labels")).filter(
            ~col("kept")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the lowest-id document in each near-duplicate cluster. Blank texts are never clustered."""
    return remove_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its token ids and their checksum."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("quality_rules", filter_low_quality_documents),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory.

    Toxicity is filtered per row. The other filters work by `doc_id`: rows that share an id are kept or dropped
    together, except for duplicates with the same id and text. Rows with a null id are kept.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
