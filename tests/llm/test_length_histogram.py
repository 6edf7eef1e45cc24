"""Histogram statistics match those computed directly from the full list of lengths."""

import math
from fractions import Fraction

from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.length_histogram import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from orderlake.llm.tokenizer import encoded_lengths
from tests.comparison import assert_same_rows
from tests.llm.corpora import ODD_TEXTS


def expected_histogram(encoding, texts):
    tokenizer = Tokenizer.from_str(encoding.definition)
    lengths = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for text in texts
    ]
    for limit in set(lengths):
        at_least = [n for n in lengths if n >= limit]
        n_longer = sum(n > limit for n in lengths)
        totals = len(at_least), sum(at_least), len(lengths), sum(lengths)
        truncation_stats = n_longer, sum(min(n, limit) for n in lengths)
        yield limit, lengths.count(limit), *totals, 1 - n_longer / len(
            lengths
        ), *truncation_stats


def test_sample_histogram(spark, sample_tables, sample_rows, encoding):
    expected = expected_histogram(encoding, [row.text for row in sample_rows])
    assert_same_rows(queries.token_length_histogram(spark, sample_tables), expected)


def test_quantiles_and_truncation_at_every_context_limit(spark):
    lengths = [0, 0, 1, 5, 5, 5, 5, 9, 30, 31]
    histogram = length_histogram(
        spark.createDataFrame(zip([None, *lengths[1:]]), "n_tokens long")
    )
    probabilities = {
        f"p{percent}": Fraction(percent, 100) for percent in (1, 30, 31, 50, 90, 100)
    }
    quantiles = [
        lengths[math.ceil(probability * len(lengths)) - 1]
        for probability in probabilities.values()
    ]
    assert_same_rows(length_quantiles(histogram, probabilities), [quantiles])
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in range(35)
    ]
    assert_same_rows(truncation_report(histogram, range(35)), expected)


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, encoding):
    assert_same_rows(
        length_histogram(encoded_lengths(odd_docs, encoding)),
        expected_histogram(encoding, ODD_TEXTS),
    )
    empty_df = length_histogram(encoded_lengths(no_docs, encoding))
    assert (
        empty_df.isEmpty()
        and length_quantiles(empty_df, {"median": Fraction(1, 2)}).first().median
        is None
    )
