"""Test handling of invalid UTF-8, which Spark strings allow and web crawls contain. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from cratecast.llm.chat import audit_chats, format_chats
from cratecast.llm.licenses import scan_licenses
from cratecast.llm.near_duplicates import near_duplicates
from cratecast.llm.packing import pack_documents
from cratecast.llm.quality import evaluate_quality
from cratecast.llm.queries import END_ID, PACKING_TOKENIZER, SENTENCEPIECE_MODEL_FILE
from cratecast.llm.sentence_pieces import encode_pieces
from cratecast.llm.sharding import shard_documents
from cratecast.llm.site_templates import extract_main_text
from cratecast.llm.tokenization import resolve_tokenizer_path
from cratecast.llm.toxicity import ToxicityModel
from tests.support import create_df, records, run_concurrently

ENCODING_CASES = [
    b"caf\xe9 au lait",
    b"\xff\xfe all rights reserved",
    b"cut short \xe2\x82",
    b"\x80",
    "sound é".encode(),
]

OPERATORS = {
    "near_duplicates": near_duplicates,
    "licenses": scan_licenses,
    "chat": lambda df: audit_chats(format_chats(df)),
    "pieces": lambda df: encode_pieces(
        df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ),
    "quality": lambda df: evaluate_quality(df, df),
    "pages": extract_main_text,
    "toxicity": lambda df: ToxicityModel.fit(df, df).score(df),
    "shards": lambda df: shard_documents(df, 2),
    "packing": lambda df: pack_documents(
        df, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
    ),
}


def make_multi_schema_table(spark, contents):
    """Build one DataFrame that satisfies the document, label, page and chat turn schemas."""
    doc_id = col("doc_id")
    text = col("content").cast("string")
    numeric_cols = dict.fromkeys(
        ["page_id", "conv_id", "turn"], doc_id
    ) | dict.fromkeys(["quality", "toxic"], doc_id % 2)
    string_cols = dict.fromkeys(["text", "html", "role", "lang"], text) | {
        "url": lit("https://news.example")
    }
    return create_df(
        spark, list(enumerate(contents)), "doc_id long, content binary"
    ).withColumns(numeric_cols | string_cols)


@pytest.fixture(scope="module")
def results(request, spark):
    def run_on_raw_and_sanitized(name):
        sanitized = [
            content.decode(errors="replace").encode() for content in ENCODING_CASES
        ]
        return [
            sorted(
                records(OPERATORS[name](make_multi_schema_table(spark, rows))), key=str
            )
            for rows in (ENCODING_CASES, sanitized)
        ]

    with run_concurrently(request, run_on_raw_and_sanitized) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_decodes_to_replacement_character(results, name):
    raw_output, sanitized_output = results[name].result()
    assert raw_output == sanitized_output and len(raw_output) == len(ENCODING_CASES)
