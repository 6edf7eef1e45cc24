"""Tests that benchmark items are detected in documents of any length, with no false positives."""

import pytest

from orderlake.llm import queries
from orderlake.llm.decontamination import (
    ContainmentSearchConfig,
    build_contamination_report,
    drop_contaminated,
    join_benchmark,
    apply_bloom_filter,
)
from orderlake.llm.documents import with_doc_key
from orderlake.session import conf_defaults
from orderlake.sources.datasets import read_snapshot
from tests.comparison import assert_same_rows
from tests.llm.brute_force import shingle_set
from tests.llm.corpora import (
    ODD_IDS,
    ODD_TEXTS,
    documents,
    generate_text,
    uses_python_workers,
)


def expected_report(docs, items):
    item_sets = [
        (item_id, shingle_set(text)) for item_id, text in items if shingle_set(text)
    ]
    for doc_id, text in docs:
        doc_shingles = shingle_set(text)
        containment_scores = (
            (item_id, len(doc_shingles & item_shingles) / len(item_shingles))
            for item_id, item_shingles in item_sets
        )
        matches = {
            item_id: score for item_id, score in containment_scores if score >= 0.8
        }
        yield doc_id, bool(matches), sorted(matches.keys() - {None}), max(
            matches.values(), default=0.0
        )


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_sample_matches_brute_force(spark, sample_tables, sample_rows):
    items = read_snapshot(spark, sample_tables, "benchmark").collect()
    report = queries.benchmark_contamination(spark, sample_tables)
    assert_same_rows(report, expected_report([row[:2] for row in sample_rows], items))
    assert not report.filter("contaminated").isEmpty() and not uses_python_workers(
        report
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_detects_items_at_threshold_for_every_size_partition_pair(spark):
    items = [
        (num_shingles, generate_text(f"item {num_shingles}", num_shingles + 4))
        for num_shingles in (5, 10, 35, 130, 300)
    ]
    texts = [
        f"{generate_text((size, num_shingles), size)} {', '.join(item.upper().split()[: num_shingles * 4 // 5 + extra_words])}"
        for size in (0, 100, 6_000)
        for num_shingles, item in items
        for extra_words in (3, 4)
    ]
    report = (
        build_contamination_report(
            documents(spark, texts), make_benchmark(spark, items)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in report] == [False, True] * 15
    assert_same_rows(report, expected_report(enumerate(texts), items))


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_benchmark_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr("id AS doc", "0L AS digest", "1L AS item")
    with conf_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_benchmark(skewed_df, spark.range(3).toDF("item"), "item")
        _, partition_sizes = zip(
            *joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 2_000


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(-(10**6), 10**6), spark.range(10**6), "id"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert true_positives == 10**6 and false_positives < 1_000


def test_shared_instruction_causes_no_extra_candidates_or_missed_items(spark):
    instruction = generate_text("instruction", 30)
    search_config = ContainmentSearchConfig()
    items = [
        (item_id, f"{instruction} q{item_id} {generate_text(item_id, 13)}")
        for item_id in range(30)
    ]
    texts = [
        f"{generate_text(('page', doc_id), 200)} {instruction}" for doc_id in range(40)
    ]
    texts += [
        f"{generate_text(num_words, 3_000)} {' '.join(items[3][1].split()[:num_words])}"
        for num_words in (35, 36)
    ]
    docs = documents(spark, texts)
    candidates = search_config.candidates(
        with_doc_key(docs), search_config.index(make_benchmark(spark, items))
    )
    assert {(row.doc, row.item_id) for row in candidates.collect()} <= {
        (40, 3),
        (41, 3),
    }

    items += [
        (30, instruction),
        (31, f"{instruction} {generate_text(31, 6)}"),
        (32, f"{instruction} {generate_text(32, 7)}"),
    ]
    expected = list(expected_report(enumerate(texts), items))
    assert [row[2] for row in expected[-2:]] == [[30, 31], [3, 30, 31]]
    assert_same_rows(
        build_contamination_report(docs, make_benchmark(spark, items)), expected
    )


def test_signature_length_decreases_with_item_size(spark):
    sizes_df = spark.createDataFrame(
        [(1024, 1), (1024, 8), (1024, 64)], "most long, least long"
    )
    lengths = [
        row[0]
        for row in sizes_df.select(
            ContainmentSearchConfig().signature_length(sizes_df.most, sizes_df.least)
        ).collect()
    ]
    assert 1024 == lengths[0] > lengths[1] > 3 * lengths[2]


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    items = [
        (1, None),
        (2, " !"),
        (3, "one, TWO"),
        (4, "la"),
        (None, generate_text(8, 20)),
        *[(5, generate_text(6, 30, "east"))] * 2,
    ]
    items += [(6, generate_text(9, 30)), (7, generate_text(5, 30_000)[-300:])]
    expected = list(expected_report(zip(ODD_IDS, ODD_TEXTS), items))
    assert [row[0] for row in expected if row[1]] == [-5, 5, 6, 6, 7, None]
    assert_same_rows(
        build_contamination_report(odd_docs, make_benchmark(spark, items)), expected
    )
    clean_rows = [
        row
        for row, report_row in zip(odd_docs.collect(), expected)
        if not report_row[1]
    ]
    assert_same_rows(
        drop_contaminated(odd_docs, make_benchmark(spark, items)), clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert build_contamination_report(
        no_docs, make_benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert_same_rows(
        build_contamination_report(
            documents(spark, ["a b"]), make_benchmark(spark, [])
        ),
        [(0, False, [], 0.0)],
    )
