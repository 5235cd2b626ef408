"""Word, character and repetition statistics, implemented as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
_WORD = r"[^\x20\x09-\x0D]+"
_NGRAM_SIZE = 3
_NOISY_WORD_END = r"\p{Punct}(?<![^\s\p{Punct}].)(?!\S)"


def split_words(text: Column) -> Column:
    """Split text into words (none for null). A single delimiter is much faster than a character class."""
    normalized = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return size(split_words(text)).cast("bigint")


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with these counts over its full text, all 0 for null text.

    - ``n_words``, ``word_chars``: words, and the code points in them.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    - ``n_lines``, ``n_ended_lines``: non-blank lines, and those with terminal punctuation.
    - ``n_capitals``, ``n_non_letters``: uppercase letters, and non-letter characters in words.
    - ``n_noisy_words``: words that are a single punctuation mark or end in several.

    Requires no shuffle and takes O(n log n) time for a text of n words.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized_df = docs.select(
        "doc_id",
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        regexp_replace(text, r"[a-z\s]+", "").alias("unusual"),
    )
    terminated_lines = F.filter(
        "lines", lambda line: right(line, lit(8)).rlike(r"[.!?。]\p{P}?\s*\z")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": length(regexp_replace("unusual", "[^#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_lines": size("lines"),
        "n_ended_lines": size(terminated_lines),
        "n_capitals": length(regexp_replace("unusual", r"\P{Lu}+", "")),
        "n_non_letters": length(regexp_replace("unusual", r"[\p{L}\p{M}]+", "")),
        "n_noisy_words": regexp_count("text", lit(_NOISY_WORD_END)),
    }
    return _with_repeated_ngrams(tokenized_df).select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _with_repeated_ngrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the sorted start positions of repeated trigrams in ``words``.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so n-grams are
    first sorted by a short hash with the position packed into the low bits. Only those that share
    a hash are then sorted by their text, which makes the result exact.

    Each intermediate array is a separate column that the next step references at least twice.
    Catalyst therefore evaluates it once per row instead of inlining it into the loop that reads it.
    """
    words = col("words")

    def get_ngram(position: Column) -> list[Column]:
        return [
            get(words, position + offset if offset else position)
            for offset in range(_NGRAM_SIZE)
        ]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("run"), position.alias("place")
        )

    first_words = F.slice(words, 1, greatest(size(words) - _NGRAM_SIZE + 1, lit(0)))
    keys = transform(
        first_words,
        lambda _, position: shiftleft(xxhash64(*get_ngram(position)), 32).bitwiseOR(
            position
        ),
    )
    candidates = _filter_repeated_keys(col("keys"), lambda key: shiftright(key, 32))
    repeats = _filter_repeated_keys(col("suspects"), lambda candidate: candidate["run"])
    return (
        df.withColumn("keys", sort_array(keys))
        .withColumn("suspects", sort_array(transform(candidates, decode_key)))
        .withColumn("repeats", sort_array(repeats["place"]))
    )


def _filter_repeated_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share their key with an adjacent element."""
    return F.filter(
        sorted_array,
        lambda x, i: key(x).isin(
            key(get(sorted_array, i - 1)), key(get(sorted_array, i + 1))
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the given sorted start positions."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
