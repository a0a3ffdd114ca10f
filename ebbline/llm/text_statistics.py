"""Per-row text statistics as native Spark SQL expressions, with no shuffles or Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.llm.words import WORD

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of counts (longs) for a non-null text. Characters are counted as code points.

    - `n_words` and `word_chars`: words, and the characters in them.
    - `n_symbols`, `n_upper` and `n_nonletters`: word characters that are markup symbols, uppercase, or non-letters.
    - `n_lines` and `n_dup_lines`: lines containing a word, and those of them that duplicate an earlier line.
    - `n_repeat_words`: words covered by n-grams of `REPEAT_WINDOW` words that occur more than once.
    - `n_echo_words`: words equal to the preceding word.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_nonletters": F.regexp_count(text, F.lit(r"[^\pL\x20\x09-\x0D\pM]")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    def split_and_count(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return _let(
            F.array(words, lines), lambda parts: build_counts(text, parts[0], parts[1])
        )

    return _let(text, split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, compared by 64-bit hash. Texts without repeats skip the sort."""

    def hash_ngrams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - REPEAT_WINDOW + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        )

    def count_covered(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda key, start: F.struct(key.alias("key"), start.alias("start"))
        )
        n_covered = _let(
            _let(F.sort_array(indexed), _find_repeated_window_starts),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(_let(hashes, hash_ngrams), count_covered)
    ).otherwise(0)


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the start positions of repeated n-grams in ascending order. `ordered` must be sorted by key."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram["key"] == F.get(ordered, i - 1)["key"]) | (
            ngram["key"] == F.get(ordered, i + 1)["key"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps only once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once. The optimiser may otherwise inline it into a lambda and re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]
