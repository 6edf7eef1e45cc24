"""Token ids match the reference tokenizer, round-trip through shard files, and can be queried in the shards."""

import os
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderlake.llm import queries, tokenizer
from orderlake.llm.token_shards import TokenShards
from orderlake.llm.wavelet_matrix import BitPlane, WaveletMatrix
from orderlake.session import conf_defaults
from tests.comparison import assert_same_rows
from tests.llm.corpora import ODD_IDS, ODD_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [*"aeZΣİß1.,!' \n\x0b\x1c\x85\xa0́ 😀語", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids(encoding):
    reference_tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def encode_to_lists(encoding, texts):
    ids, offsets = encoding.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoding, plain_ids, texts):
    assert encode_to_lists(encoding, texts) == [plain_ids(text) for text in texts]


def test_word_cache_eviction_does_not_change_ids(encoding, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2_000)
    for seed in range(4):
        assert encode_to_lists(encoding, [generate_text(seed, 300)]) == [
            plain_ids(generate_text(seed, 300))
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  words,\n\tand more."
    assert encode_to_lists(tokenizer.Encoding.load(path), [text, None]) == [
        Tokenizer.from_file(path).encode(text).ids,
        [],
    ]


@pytest.mark.parametrize(
    "size, greatest",
    [(0, 0), (1, 0), (511, 1), (512, 5), (1_500, 255), (9_000, 70_000)],
)
def test_wavelet_matrix_queries_match_plain_array(size, greatest):
    values = np.random.default_rng(size).choice(
        [0, 0, 0, greatest // 3, greatest // 2, greatest], size
    )
    matrix = WaveletMatrix(
        [
            BitPlane.from_bytes(size, plane.to_bytes())
            for plane in WaveletMatrix.of(values).planes
        ]
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in (-1, 0, 1, greatest // 2, greatest, 2**20):
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value) == np.sum(values == value)


def test_sample_round_trip_matches_tokenizer(
    spark, sample_tables, sample_rows, plain_ids
):
    encoded = [plain_ids(row.text) for row in sample_rows]
    rows_with_offsets = zip(
        sample_rows, accumulate(map(len, encoded), initial=0), encoded
    )
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in rows_with_offsets
    ]
    assert_same_rows(queries.wavelet_token_shards(spark, sample_tables), expected)


def test_lookups_across_shards(spark, tmp_path, encoding, plain_ids):
    texts = [generate_text(i, i * 7) for i in range(20)]
    shards = TokenShards.write(
        documents(spark, texts).repartition(3),
        str(tmp_path),
        encoding,
        shard_tokens=400,
    )
    tokens = [
        (doc_id, *token)
        for doc_id, text in enumerate(texts)
        for token in enumerate(plain_ids(text))
    ]
    target_id = tokens[5][2]
    hits = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(tokens)
        if token == target_id
    ]
    assert (
        len(list(Path(tmp_path, "shards").glob("*.zstd.parquet"))) >= len(tokens) // 500
    )
    assert_same_rows(shards.occurrences(target_id), hits)
    assert_same_rows(
        shards.counts([target_id, 1, 10**6]),
        [(target_id, len(hits)), (1, 20), (10**6, 0)],
    )
    assert_same_rows(
        shards.tokens_at(range(-1, len(tokens) + 1)),
        enumerate(token for *_, token in tokens),
    )
    with pytest.raises(AnalysisException):
        TokenShards.write(documents(spark, texts), str(tmp_path), encoding)


def test_duplicate_rows_are_written_by_multiple_tasks(
    spark, tmp_path, encoding, plain_ids
):
    duplicates_df = spark.range(1_200, numPartitions=12).selectExpr(
        "7L AS doc_id", "'the same row' AS text"
    )
    with conf_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = TokenShards.write(
            duplicates_df, str(tmp_path), encoding
        ).documents()
    length = len(plain_ids("the same row"))
    assert_same_rows(stored_df.select("start"), zip(range(0, 1_200 * length, length)))
    assert (
        spark.read.parquet(str(tmp_path / "shards"))
        .selectExpr("max(size(doc_ids))")
        .first()[0]
        <= 500
    )


def test_edge_case_rows_and_empty_input(
    tmp_path, odd_docs, no_docs, encoding, plain_ids
):
    rows = (
        TokenShards.write(odd_docs, str(tmp_path / "odd"), encoding, 1_000)
        .documents()
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == ODD_IDS
    assert [row.start for row in rows] == [
        *chain([0], accumulate(row.n_tokens for row in rows[:-1]))
    ]
    stored = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert_same_rows(stored, zip(ODD_IDS, map(plain_ids, ODD_TEXTS)))
    assert (
        TokenShards.write(no_docs, str(tmp_path / "none"), encoding)
        .documents()
        .isEmpty()
    )
