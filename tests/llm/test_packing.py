"""Bucket boundaries minimize padding, and batches contain every token exactly once."""

import os
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm.packing import (
    assign_bucketed_batches,
    optimal_boundaries,
    pack_documents,
)
from orderlake.llm.tokenizer import Encoding, encoded_lengths
from orderlake.session import conf_defaults
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import ODD_IDS, ODD_TEXTS, generate_text


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 4),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    def padded_tokens(boundaries):
        return sum(
            count * min(b for b in boundaries if b >= size)
            for size, count in histogram.items()
        )

    sizes = sorted(histogram)
    actual = optimal_boundaries(
        np.array(sizes), np.array([histogram[size] for size in sizes]), n_buckets
    )
    candidates = (
        [*inner, sizes[-1]]
        for count in range(n_buckets)
        for inner in combinations(sizes[:-1], count)
    )
    assert len(actual) <= n_buckets and padded_tokens(actual) == min(
        map(padded_tokens, candidates)
    )


def test_batches_fill_token_budget_and_preserve_all_tokens(spark):
    lengths = [(doc_id, 7 if doc_id % 3 else doc_id) for doc_id in range(200)] + [
        (1, 7),
        (None, 65),
        (300, None),
    ]
    df = spark.createDataFrame(lengths, "doc_id long, n_tokens long").selectExpr(
        "*", "1 AS bucket", "2 AS place"
    )
    packed = assign_bucketed_batches(
        df, max_length=64, buckets=4, batch_tokens=150
    ).collect()
    tokens = Counter(
        (row.doc_id, row.token_offset + pos)
        for row in packed
        for pos in range(row.n_tokens)
    )
    assert tokens == Counter(
        (doc_id, pos) for doc_id, length in lengths for pos in range(length or 0)
    )

    batches = defaultdict(list)
    boundaries = sorted({row.padded_length for row in packed})
    for row in packed:
        batches[row.batch_id].append(row)
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        (padded_length,) = {row.padded_length for row in rows}
        is_last = batch_id == max(
            row.batch_id for row in packed if row.padded_length == padded_length
        )
        assert sorted(row.batch_row for row in rows) == list(range(len(rows)))
        assert len(rows) == 150 // padded_length or (
            len(rows) < 150 // padded_length and is_last
        )
    repacked_df = assign_bucketed_batches(
        df.repartition(3), max_length=64, buckets=4, batch_tokens=150
    )
    assert Counter(repacked_df.collect()) == Counter(packed)


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, encoding):
    lengths = encoded_lengths(odd_docs, encoding)
    packed = assign_bucketed_batches(lengths).collect()
    assert sum(row.n_tokens for row in packed) == sum(
        row.n_tokens for row in lengths.collect()
    )
    assert sum(row.token_offset == 0 for row in packed) == odd_docs.count()
    assert assign_bucketed_batches(encoded_lengths(no_docs, encoding)).isEmpty()


@pytest.mark.parametrize(
    ("vocabulary", "end"), [("word_bpe_49k.json", [1]), ("byte_bpe_50k.json", [])]
)
def test_packed_ids_match_tokenizer_and_batch_assignments(
    odd_docs, no_docs, vocabulary, end
):
    encoding = Encoding.load(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), *end
    )
    tokenizer = Tokenizer.from_str(encoding.definition)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + end
        for text in ODD_TEXTS
    ]
    expected = [
        (doc_id, offset, ids[offset : offset + 100])
        for doc_id, ids in zip(ODD_IDS, encoded)
        for offset in range(0, len(ids), 100)
    ]
    packed = pack_documents(odd_docs, encoding, max_length=100, batch_tokens=500)
    assignments = assign_bucketed_batches(
        encoded_lengths(odd_docs, encoding), max_length=100, batch_tokens=500
    )
    assert_same_rows(packed.select("doc_id", "token_offset", "token_ids"), expected)
    assert_same_rows(packed.drop("token_ids"), assignments.collect())
    assert pack_documents(no_docs, encoding).isEmpty()


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_batches_are_contiguous_and_ordered_and_duplicates_do_not_skew_partitions(
    spark, encoding
):
    rows = [(0, generate_text(0, 5))] * 400 + [
        (None, generate_text(i, i)) for i in range(40)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    with conf_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed = pack_documents(
            docs, encoding, max_length=64, buckets=3, batch_tokens=128
        )
        assert get_physical_plan(packed).count(
            "Exchange"
        ) == 1 and "from_json" not in get_physical_plan(packed)
        actual = packed.selectExpr("*", "spark_partition_id() AS task").collect()
    batches = [
        [row.batch_row for row in batch]
        for _, batch in groupby(actual, lambda row: (row.task, row.batch_id))
    ]
    assert len(batches) == len({row.batch_id for row in actual})
    assert all(positions == list(range(len(positions))) for positions in batches)
    assert max(Counter(row.task for row in actual if row.doc_id == 0).values()) < 200
    repacked_df = pack_documents(
        docs.repartition(3), encoding, max_length=64, buckets=3, batch_tokens=128
    )
    assert_same_rows(repacked_df, [row[:-1] for row in actual])
