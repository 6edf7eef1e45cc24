"""Text statistics are exact, and learned rules separate high-quality from low-quality documents."""

import numpy as np

from orderlake.llm import queries
from orderlake.llm.decision_list import Condition, DecisionList
from orderlake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from orderlake.sources.datasets import read_snapshot
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import (
    ODD_IDS,
    ODD_TEXTS,
    documents,
    generate_text,
    uses_python_workers,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_rows(ids, texts):
    doc_counts = zip(ids, map(quality_counts, texts))
    return [
        (doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for doc_id, counts in doc_counts
    ]


def test_sample_counts_are_exact(spark, sample_tables, sample_rows):
    result_df = queries.learned_quality_verdicts(spark, sample_tables)
    expected = expected_base_rows(
        [row.doc_id for row in sample_rows], [row.text for row in sample_rows]
    )
    assert_same_rows(
        result_df.filter("NOT (base_failed AND kept)").select(BASE_COLUMNS), expected
    )


def test_predicts_held_out_labels_without_shuffle_or_python_workers(
    spark, large_tables
):
    docs, labels = (
        read_snapshot(spark, large_tables, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id >= 1000"), max_examples=800)
    result_df = apply_quality_rules(docs.filter("doc_id < 1000"), rules)
    assert not uses_python_workers(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    labeled = np.array(
        result_df.filter("NOT base_failed")
        .join(labels, "doc_id")
        .select("quality", "kept")
        .collect()
    )
    assert (
        labeled[labeled[:, 0] == 1, 1].mean() >= 0.99
        and labeled[labeled[:, 0] == 0, 1].mean() <= 0.05
    )


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    x, y, z, noise = np.random.default_rng(0).random((4, 3_000))
    true_labels = ((x > 0.6) & (y <= 0.3)) | (z > 0.9)
    model = DecisionList.learn(
        {"x": x, "y": y, "z": z, "constant": 0 * x}, true_labels ^ (noise < 0.01)
    )
    assert sorted(
        sorted({condition.statistic for condition in rule}) for rule in model.rules
    ) == [["x", "y"], ["z"]]
    df = spark.createDataFrame(
        np.stack((x, y, z), axis=1).tolist(), "x double, y double, z double"
    )
    assert (
        np.mean(
            np.ravel(df.select(model.first_match().isNotNull()).collect())
            == true_labels
        )
        > 0.995
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 2.0), Condition("y", False, 0.5)),
            (Condition("x", True, 1.0),),
        )
    )
    df = spark.createDataFrame(
        [(3, 0), (3, 1), (1, 0), (None, None)], "x int, y int"
    ).select(rules.first_match())
    assert [row[0] for row in df.collect()] == [
        "x > 2.0 AND y <= 0.5",
        "x > 1.0",
        None,
        None,
    ]


def test_counts_at_boundary_values(spark):
    repeated = generate_text("half", 13)
    texts = [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "a b c A b c",
        "x\nx\r\nx\n \n \nx",
        "#*$%&|<>!",
        generate_text(0, 49),
    ]
    texts += [
        generate_text(0, 50),
        f"{repeated} {generate_text(1, 26)} {repeated}",
        f"{repeated} {generate_text(1, 25)} {repeated}",
    ]
    result_df = apply_quality_rules(documents(spark, texts), DecisionList()).orderBy(
        "doc_id"
    )
    assert_same_rows(
        result_df.select(BASE_COLUMNS), expected_base_rows(range(10), texts)
    )
    assert [row.kept for row in result_df.collect()[-4:]] == [False, True, True, False]


def test_edge_case_rows_and_labels_and_empty_input(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(None, 0), (4, None), (6, 1), (6, 0), (7, 1), (99, 0)],
        "doc_id long, quality int",
    )
    assert (
        learn_quality_rules(odd_docs, labels)
        == learn_quality_rules(no_docs, labels.limit(0))
        == DecisionList()
    )
    result_df = apply_quality_rules(odd_docs, DecisionList()).filter(
        "kept != base_failed"
    )
    assert_same_rows(
        result_df.select(BASE_COLUMNS), expected_base_rows(ODD_IDS, ODD_TEXTS)
    )
    assert apply_quality_rules(no_docs, DecisionList()).isEmpty()
