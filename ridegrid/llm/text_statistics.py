"""Counts and ratios for text quality filtering, as column expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.llm.corpus import WHITESPACE_CHARS, bind_once, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

# Maps each ratio to its (numerator, denominator) fields in the text_counts struct.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
}


def text_counts(text: Column) -> Column:
    """Compute a struct of integer counts for a non-null text. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    - ``n_letters``, ``n_capitals``, ``n_digits`` and ``n_symbols`` (``SYMBOL_PATTERN`` matches);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by any trigram that occurs more than once).
    """
    parsed_text = F.struct(
        extract_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
        # Strip a-z and whitespace once, so the character counts only scan the few characters left.
        F.regexp_replace(text, f"[a-z{WHITESPACE_CHARS}]+", "").alias("rest"),
    )

    def compute_counts(parsed: Column) -> Column:
        word_chars = F.length(F.array_join(parsed.words, ""))
        counts = {
            "n_words": F.size(parsed.words),
            "n_distinct_words": F.size(F.array_distinct(parsed.words)),
            "word_chars": word_chars,
            "n_letters": word_chars - _count_characters(parsed.rest, r"[^\p{L}\p{M}]"),
            "n_capitals": _count_characters(parsed.rest, r"\p{Lu}"),
            "n_digits": _count_characters(parsed.rest, r"\p{Nd}"),
            "n_symbols": _count_characters(parsed.rest, SYMBOL_PATTERN),
            "n_lines": F.size(parsed.lines),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": bind_once(parsed.words, _count_repeated_ngram_words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return bind_once(parsed_text, compute_counts)


def text_ratios(counts: Column) -> dict[str, Column]:
    """Compute ``RATIOS`` from a ``text_counts`` struct. A zero denominator gives a ratio of 0."""
    return {
        name: F.zeroifnull(F.try_divide(counts[numerator], counts[denominator]))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Integers sort faster than strings, so only n-grams with a duplicate hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + n) for n in range(REPEAT_NGRAM_SIZE)]

    def to_hash_entry(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def to_text_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE)
    candidates = _filter_duplicate_keys(
        F.transform(starts, to_hash_entry), lambda entry: F.shiftright(entry, 32)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, to_text_entry), lambda entry: entry.text
    )
    positions = F.transform(
        repeated,
        lambda entry: F.sequence(entry.start, entry.start + REPEAT_NGRAM_SIZE - 1),
    )
    num_covered = F.size(F.array_distinct(F.flatten(positions)))
    return F.when(F.size(words) > REPEAT_NGRAM_SIZE, num_covered).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            prev_key = key(F.get(sorted_entries, index - 1))
            next_key = key(F.get(sorted_entries, index + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, has_duplicate_key)

    return bind_once(F.sort_array(entries), keep_duplicates)
