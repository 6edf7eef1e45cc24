"""Counts and ratios that tell prose from junk. Each comes from its own row, by built-in functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from orderlake.llm.documents import with_columns_evaluated_once

# The white space between words, and the characters that count as symbols.
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3

# Each ratio with the counts that it divides. It is 0 where the divisor is.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(rows: DataFrame) -> DataFrame:
    """Replace `text` by these counts and the `RATIOS` of them. All are 0 for a null or blank text.

    - `n_words` lie between ASCII white space and have `word_chars` code points.
    - `n_symbols`, `n_capitals` and `n_digits` count characters.
    - `n_lines` have a word, and `n_dup_lines` of them equal an earlier line.
    - `n_repeat_words` stand in a run of three words that occurs more than once, as told by a 64-bit hash.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    split = with_columns_evaluated_once(
        rows,
        words=array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), ""),
        lines=lines,
    )
    counted = with_columns_evaluated_once(
        with_columns_evaluated_once(split, windows=_sorted_windows(col("words"))),
        n_words=size("words"),
        word_chars=length(concat_ws("", "words")),
        n_symbols=regexp_count(text, lit(f"[{_SYMBOLS}]")),
        n_capitals=regexp_count(text, lit(r"\p{Lu}")),
        n_digits=regexp_count(text, lit("[0-9]")),
        n_lines=size("lines"),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
        n_repeat_words=_count_repeated_words(col("windows")),
    ).drop("text", "words", "lines", "windows")
    counts = {
        name: col(name).cast("long")
        for name in counted.columns
        if name not in rows.columns
    }
    ratios = {
        name: coalesce(try_divide(*parts), lit(0.0)) for name, parts in RATIOS.items()
    }
    return counted.withColumns(counts | ratios)


def _sorted_windows(words: Column) -> Column:
    """The `hash` and `start` of each run of words. Sorting puts equal runs side by side."""

    def window(start: Column) -> Column:
        members = (get(words, start + place) for place in range(_WINDOW_WORDS))
        return struct(xxhash64(*members).alias("hash"), start.alias("start"))

    windows = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), window)
    return when(size(words) > _WINDOW_WORDS, sort_array(windows))


def _count_repeated_words(windows: Column) -> Column:
    def has_equal_neighbour(window: Column, place: Column) -> Column:
        before, after = (get(windows, place + step)["hash"] for step in (-1, 1))
        return (window["hash"] == before) | (window["hash"] == after)

    starts = F.filter(windows, has_equal_neighbour)["start"]
    covered = flatten(
        transform(starts, lambda start: sequence(start, start + (_WINDOW_WORDS - 1)))
    )
    return coalesce(array_size(array_distinct(covered)), lit(0))
