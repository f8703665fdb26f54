"""Text statistics that indicate whether a text is prose, and the quality rules based on them. Uses no UDFs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cratecast.functions.numeric import safe_divide
from cratecast.llm.corpus import (
    WHITE_SPACE,
    split_non_empty,
    with_columns_evaluated_once,
)

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
# For prefiltering, each n-gram is packed into a long: its hash in the high bits, its position in this many low bits.
START_BITS = 31


@dataclass(frozen=True)
class QualityRule:
    """A rule that flags a text when the ratio `count` / `per` exceeds a cutoff, which is at least `strictest`."""

    name: str
    count: str
    per: str
    strictest: float

    @property
    def signal(self) -> Column:
        """The ratio `count` / `per`, or 0 for a text without words."""
        return safe_divide(self.count, self.per)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.25),
    QualityRule("digits", "n_digits", "word_chars", 0.25),
    QualityRule("exclamations", "n_exclamations", "n_words", 0.2),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("long_words", "word_chars", "n_words", 10.0),
    QualityRule("short_words", "n_words", "word_chars", 1 / 3),
    QualityRule("few_distinct_words", "n_words", "n_distinct_words", 4.0),
)


def measure(df: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with its text statistics.

    Words are split on ASCII whitespace, and `word_chars` is their total length in code points. Blank lines are
    ignored, and a line is a duplicate if it equals an earlier one. `n_repeat_words` is the number of words covered by
    word 8-grams that occur more than once.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = with_columns_evaluated_once(
        df,
        words=split_non_empty(text, WHITE_SPACE),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")),
        # Text is mostly lowercase letters and spaces. Strip those first so the character counts scan less input.
        marks=regexp_replace(text, r"[a-z\x20.,]+", ""),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("marks", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": regexp_count("marks", lit(r"\p{Lu}")),
        "n_digits": regexp_count("marks", lit("[0-9]")),
        "n_exclamations": regexp_count("marks", lit("!")),
    }
    stats_df = with_columns_evaluated_once(
        tokenized_df, **{name: count.cast("long") for name, count in counts.items()}
    )
    return stats_df.select(*df.drop("text").columns, *counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams that share a hash are compared as strings."""

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(ngram.alias("window"), start.alias("start"))

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        n_new_words = least(start - acc.start, lit(REPEAT_WINDOW))
        return struct(start.alias("start"), (acc.words + n_new_words).alias("words"))

    repeated_ngrams = _filter_duplicate_keys(
        transform(
            _evaluate_once(_window_hashes(words), _duplicate_hash_positions),
            build_ngram,
        ),
        lambda entry: entry.window,
    )
    initial_value = struct(lit(-REPEAT_WINDOW).alias("start"), lit(0).alias("words"))
    return aggregate(
        sort_array(repeated_ngrams.start), initial_value, accumulate_coverage
    ).words


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words. Hashes are combined pairwise, so 8-grams take only three passes."""

    def widen_windows(hashes: Column, step: int) -> Column:
        def combine_pairs(ngram_hashes: Column) -> Column:
            n = greatest(size(ngram_hashes) - step, lit(0))
            left = F.slice(ngram_hashes, 1, n)
            right = F.slice(ngram_hashes, step + 1, n)
            return zip_with(left, right, lambda a, b: shiftleft(a, step).bitwiseXOR(b))

        return _evaluate_once(hashes, combine_pairs)

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = widen_windows(hashes, step), width + step
    return hashes


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the positions of the hashes that occur more than once."""
    packed = transform(
        hashes, lambda value, index: value.bitwiseAND(-(2**START_BITS)).bitwiseOR(index)
    )
    duplicates = _filter_duplicate_keys(
        packed, lambda entry: shiftright(entry, START_BITS)
    )
    positions = transform(
        duplicates, lambda entry: entry.bitwiseAND(2**START_BITS - 1).cast("int")
    )
    return when(size(array_distinct(hashes)) < size(hashes), positions).otherwise(
        array()
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. The key must be a prefix of the entries' sort order."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(get(sorted_entries, index - 1)) == key(entry)) | (
                key(get(sorted_entries, index + 1)) == key(entry)
            )

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(sort_array(entries), filter_adjacent_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]
