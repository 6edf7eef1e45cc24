"""Tests that each corpus pipeline stage operates on the output of the previous stage."""

from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.sources.datasets import get_snapshot_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text


def test_packed_batches_reflect_every_stage(spark, tmp_path, encoding):
    original = generate_text(0, 3_000)
    passage = generate_text("passage", 70)
    benchmark_item = generate_text("item", 25)
    unique_text = generate_text("own", 200)
    expected_texts = {
        0: original,
        2: f"{generate_text(2, 150)} {passage}",
        3: unique_text,
        6: generate_text(6, 8, "south"),
    }
    dropped_texts = {
        1: f"{original} and more",
        4: f"{generate_text(4, 300)} {benchmark_item}",
        5: "404 - 404 - 404",
        7: None,
    }
    texts = {**expected_texts, **dropped_texts, 3: f"{passage} {unique_text}"}
    rows = [
        (doc_id, text, "south" if doc_id == 6 else "north")
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (rows, ["doc_id", "text", "lang"]),
        "benchmark": ([(1, benchmark_item)], ["item_id", "text"]),
    }
    for name, (table_rows, columns) in tables.items():
        spark.createDataFrame(table_rows, columns).write.parquet(
            get_snapshot_path(str(tmp_path), name)
        )

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_str(encoding.definition)
    for row in (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("token_offset").collect()
    ):
        assert row.n_tokens == len(row.token_ids)
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.token_ids)
    encoded = tokenizer.encode_batch(
        list(expected_texts.values()), add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*tokens.ids, encoding.end_id]
        for doc_id, tokens in zip(expected_texts, encoded)
    }


def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, sample_tables, odd_docs, no_docs
):
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for docs, expected_ids in ((odd_docs, [4, 5, 6, 7, 7, None]), (no_docs, [])):
        for _, stage in filter_stages:
            filtered_df = stage(spark, docs, sample_tables)
            assert filtered_df.dtypes == docs.dtypes
            docs = spark.createDataFrame(
                [tuple(row) for row in filtered_df.collect()], filtered_df.schema
            ).coalesce(2)
        packed_df = pack(spark, docs, sample_tables).filter(
            "token_offset = 0 AND (doc_id BETWEEN 0 AND 7) IS NOT FALSE"
        )
        assert_same_rows(packed_df.select("doc_id"), zip(expected_ids))
