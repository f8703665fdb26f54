"""Corpus operators with their production settings. Each query takes a session and a directory of Parquet tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    sort_array,
)

from cratecast.llm.corpus import read_corpus
from cratecast.llm.license_templates import LICENSE_FAMILY_TEMPLATES
from cratecast.llm.licenses import scan_licenses
from cratecast.llm.near_duplicates import SimilarityConfig, near_duplicates
from cratecast.llm.neighbours import nearest_neighbours
from cratecast.llm.packing import pack_documents
from cratecast.llm.quality import evaluate_quality
from cratecast.llm.sentence_pieces import encode_pieces
from cratecast.llm.sharding import shard_documents
from cratecast.llm.site_templates import extract_main_text
from cratecast.llm.tokenization import resolve_tokenizer_path
from cratecast.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.3
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 0


def load_duckdb_sql(name: str) -> str:
    """Load `sql/<name>.sql`, the DuckDB reference that tests use for a query's exactly reproducible columns."""
    return (resources.files("cratecast.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles overlap by 80 percent, and keep the first of each group."""
    return near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and best match score. Base columns cover only licence family names."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match.template < len(LICENSE_FAMILY_TEMPLATES)
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and flag whether it round-trips losslessly."""
    encoded_df = encode_pieces(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality rules whose cutoffs are calibrated per language from the labels."""
    evaluated_df = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    violations = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", violations)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 25 percent holdout."""
    documents = read_corpus(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = ToxicityModel.fit(
        documents, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, using every twentieth one as a query."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 shards balanced by bytes, tokens and rows, co-locating identical texts."""
    return shard_documents(read_corpus(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of up to 1,024 tokens, and list every piece with a checksum of its ids."""
    pieces_df = pack_documents(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    placement_cols = "doc_tokens", "sequence_id", "offset", "window", "step_group"
    return pieces_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_cols
    )
