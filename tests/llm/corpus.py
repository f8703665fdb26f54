"""Synthetic texts and helpers for building test corpora."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cratecast.llm.queries import load_duckdb_sql
from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "label words score size group pool row host bucket tile part position stratum vector features".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tTHREE",
    "one two three",
    "Été ÉTÉ \u00a0 straße İ \u212a 日本語 😀 e\u0301 \x00 \x1f \u2028 end",
    " leading  and trailing \n\n",
    "x" * 5000,
    "echo " * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Different seeds share common words but no passages."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tul va wen yo zar".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. IDs default to 0, 1, 2, ..."""
    rows = [
        (doc_id, text, "xx")
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )


def write_corpus(
    output_dir: Path, texts: Sequence[str | None], labels: Sequence[tuple] = ()
) -> str:
    """Write the `documents` and `labels` (doc_id, quality, toxic) tables to `output_dir` and return its path."""
    ids = pa.array(range(len(texts)), pa.int64())
    languages = pa.array(["xx"] * len(texts), pa.string())
    documents = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), "lang": languages}
    )
    pq.write_table(documents, output_dir / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    records = [dict(zip(schema.names, label, strict=True)) for label in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), output_dir / "labels.parquet")
    return str(output_dir)


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql_statement(data_dir: str, name: str) -> list[dict]:
    """Run one of the package's SQL statements in DuckDB and return the rows as dicts."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    relation = connection.sql(load_duckdb_sql(name))
    columns = relation.columns
    return [dict(zip(columns, row, strict=True)) for row in relation.fetchall()]
