"""Detect license notices with a positional inverted index of rare words, using only built-in Spark functions.

The first scan weights the template words by their inverse document frequency (IDF) in the corpus. The rarest become
anchors, with (template, offset) postings. The second scan looks up the anchors in each document, and each posting
gives a candidate start position for a template. The template's remaining words are compared with the document's at
those relative positions, and its key phrases are verified. No text is shuffled, and the index is a literal whose size
depends only on the templates.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    pmod,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cratecast.llm.corpus import (
    split_non_empty,
    repartition_if_small,
    select_text_columns,
    with_columns_evaluated_once,
)
from cratecast.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# The only non-ASCII character that lowercases to a plain ASCII letter.
KELVIN_SIGN = "\u212a"

POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
INDEX_ENTRIES_SCHEMA = (
    "array<struct<label: string, words: array<struct<word: string, offset: int, weight: double>>,"
    " weight: double, key_phrases: array<string>, min_share: double, slack: int>>"
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Return `n_words` and license `matches`, ordered by position, for each (`doc_id`, `text`) row.

    Each match has `start` (the zero-based index of its first word), `template` (an index into `templates`), `label`
    and `score` (the matched fraction of the template's weight). Words are case-insensitive sequences of digits,
    letters and non-ASCII characters. A null or empty text has no words and no matches. Duplicate rows are treated as
    separate documents. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    lowercase_text = lower(replace("text", lit(KELVIN_SIGN), lit("\ufffd")))
    tokenized_df = with_columns_evaluated_once(
        repartition_if_small(select_text_columns(documents)),
        words=split_non_empty(lowercase_text, SEPARATORS),
    ).drop("text")
    idf_weights = _compute_idf(
        tokenized_df,
        {word for template in templates for word in _words(template.wording)},
    )
    entries = [_build_index_entry(template, idf_weights) for template in templates]
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        for anchor in _select_anchor_words(entry):
            postings[anchor["word"]].append(
                {"template": template_id, "offset": anchor["offset"]}
            )

    words = col("words")
    template_index = _json_literal(entries, INDEX_ENTRIES_SCHEMA)
    scored_alignments = transform(
        _candidate_alignments(words, postings, len(entries)),
        lambda alignment: _score_alignment(words, alignment, template_index),
    )
    matches = F.filter(
        scored_alignments,
        lambda match: _is_valid_match(words, match, template_index[match.template]),
    )
    clamped_matches = transform(
        matches, lambda match: match.withField("start", greatest(match.start, lit(0)))
    )
    matches_df = with_columns_evaluated_once(
        tokenized_df, n_words=size(words).cast("long"), matches=clamped_matches
    )
    return matches_df.select("doc_id", "n_words", "matches")


def _words(text: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", text.lower())


def _json_literal(value: list | dict, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _compute_idf(tokenized_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. An empty-string sentinel counts the total documents."""
    distinct_words = array_distinct(
        F.filter("words", lambda word: word.isin(*sorted(vocabulary)))
    )
    doc_freqs = dict(
        tokenized_df.select(explode(array_append(distinct_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entry(
    template: LicenseTemplate, idf_weights: dict[str, float]
) -> dict:
    words = _words(template.wording)
    return {
        "label": template.label,
        "words": [
            {"word": word, "offset": offset, "weight": idf_weights[word]}
            for offset, word in enumerate(words)
        ],
        "weight": sum(idf_weights[word] for word in words),
        "key_phrases": [
            f" {' '.join(_words(key_phrase))} " for key_phrase in template.key_phrases
        ],
        "min_share": template.min_share,
        "slack": template.slack,
    }


def _select_anchor_words(entry: dict) -> list[dict]:
    """Select just enough of a template's rarest words that every match must contain one (prefix filtering)."""
    anchors, remaining_weight = [], entry["weight"]
    for word in sorted(entry["words"], key=lambda word: -word["weight"]):
        if remaining_weight < entry["min_share"] * entry["weight"]:
            break
        anchors.append(word)
        remaining_weight -= word["weight"]
    return anchors


def _candidate_alignments(
    words: Column, postings: dict[str, list[dict]], n_templates: int
) -> Column:
    """Return the sorted, deduplicated (`start`, `template`) candidates implied by the anchors in `words`."""
    inverted_index = _json_literal(postings, POSTINGS_SCHEMA)
    anchor_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(*postings), pos.cast("long")))
    )

    def encode_alignments(pos: Column) -> Column:
        return transform(
            inverted_index[words[pos]],
            lambda posting: (pos - posting.offset) * n_templates + posting.template,
        )

    def decode_alignment(encoded: Column) -> Column:
        template_id = pmod(encoded, lit(n_templates)).cast("int")
        return struct(
            floor(encoded / n_templates).alias("start"), template_id.alias("template")
        )

    # Encode alignments as integers for deduplication, because `array_distinct` takes quadratic time on structs.
    return transform(
        sort_array(
            array_distinct(flatten(transform(anchor_positions, encode_alignments)))
        ),
        decode_alignment,
    )


def _score_alignment(
    words: Column, alignment: Column, template_index: Column
) -> Column:
    """Add `label` and `score`, the fraction of the template's weight matched within `slack`, to an alignment."""
    entry = template_index[alignment.template]

    def add_matched_weight(acc: Column, posting: Column) -> Column:
        expected_pos = alignment.start + posting.offset
        nearby_positions = sequence(
            expected_pos - entry.slack, expected_pos + entry.slack
        )
        is_present = exists(
            nearby_positions, lambda pos: get(words, pos).eqNullSafe(posting.word)
        )
        return acc + when(is_present, posting.weight).otherwise(0.0)

    score = F.round(
        aggregate(entry.words, lit(0.0), add_matched_weight) / entry.weight, 9
    )
    return alignment.withField("label", entry.label).withField("score", score)


def _is_valid_match(words: Column, match: Column, entry: Column) -> Column:
    """Check that an alignment scores at least `min_share` and contains every key phrase verbatim."""
    passage_start = greatest(match.start - entry.slack, lit(0))
    passage = F.slice(
        words,
        passage_start + 1,
        match.start + size(entry.words) + entry.slack - passage_start,
    )
    passage_text = concat(lit(" "), array_join(passage, " "), lit(" "))
    return (match.score >= entry.min_share) & forall(
        entry.key_phrases, lambda key_phrase: passage_text.contains(key_phrase)
    )
