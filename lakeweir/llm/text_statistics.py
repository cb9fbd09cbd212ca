"""Text statistics (counts and ratios) computed with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakeweir.llm.frames import bind_once

WINDOW_WORDS = 5

_WORD = r"[^\x20\x09-\x0D]+"


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the whole text, all zero if it is null or empty.

    - ``n_words``: runs of characters other than ASCII whitespace.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``: letters A-Z.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    - ``n_echoes``: words equal to the previous word.
    """
    text = coalesce(text, lit(""))
    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                _word_ngrams(words), _count_repeated_ngram_words
            ),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind_once(struct(words.alias("words"), lines.alias("lines")), build_counts)


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return length-normalized ratios of :func:`text_counts`, treating 0 / 0 as 0."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "duplicate_line_share": safe_divide("n_dup_lines", "n_lines"),
        "echo_share": safe_divide("n_echoes", "n_words"),
    }


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return transform(
        start_words, lambda _, i: array_join(F.slice(words, i + 1, WINDOW_WORDS), " ")
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, which keeps the cost at O(n log n) for very long texts.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["window"] == prev_ngram["window"]) | (
                ngram["window"] == next_ngram["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    indexed_ngrams = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
