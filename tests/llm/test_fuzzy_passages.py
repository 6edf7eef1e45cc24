"""Near-duplicate passages are removed from later documents, and all other text is preserved."""

import random
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import anchors as anchoring
from orderlake.llm import queries
from orderlake.llm.chaining import chain_anchors, edit_distance
from orderlake.llm.fuzzy_passages import remove_shared_passages, find_shared_passages
from tests.comparison import assert_same_rows
from tests.llm.brute_force import levenshtein, tokenize_lowercase, ngrams
from tests.llm.corpora import ODD_IDS, ODD_TEXTS, documents, generate_text

SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_edit_distance(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=8)
)
def test_first_chain_is_optimal_and_chains_cover_all_anchors(pairs):
    def is_collinear(chain):
        return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(chain))

    def score(chain):
        return 20 * len(chain) - sum(chain[-1]) + sum(chain[0])

    anchors = sorted(pairs)
    chains = list(chain_anchors(anchors, max_gap=10))
    subsets = (
        subset
        for size in range(len(anchors))
        for subset in combinations(anchors, size + 1)
    )
    assert score(chains[0]) == max(map(score, filter(is_collinear, subsets)))
    assert all(map(is_collinear, chains)) and sorted(sum(chains, [])) == anchors


def test_removes_50_grams_seen_in_earlier_sample_documents(
    spark, sample_tables, sample_rows
):
    first_doc_ids = {}

    def count_duplicate_words(doc, length):
        grams = enumerate(ngrams(tuple(tokenize_lowercase(doc.text)), length))
        starts = [
            start
            for start, gram in grams
            if first_doc_ids.setdefault(gram, doc.doc_id) != doc.doc_id
        ]
        return len({start + offset for start in starts for offset in range(length)})

    rows = sorted(queries.fuzzy_passage_removal(spark, sample_tables).collect())
    assert sum(row.n_removed > 0 for row in rows) > 10
    for row, doc in zip(rows, sample_rows, strict=True):
        assert row.n_removed >= count_duplicate_words(doc, 50)
        assert count_duplicate_words(doc, 8) or row.n_removed == 0


def test_removes_edited_and_reordered_passages_and_preserves_surrounding_text(spark):
    words = generate_text("one", 400).split()
    passage = generate_text("two", 90)
    unique = [generate_text(seed, 30, "east") for seed in range(4)]
    edited = [
        *words[:100],
        "changed",
        *words[101:170],
        *words[172:250],
        "two",
        "more",
        *words[250:],
    ]
    texts = [
        f"{' '.join(words)} {passage}",
        f"{unique[0]} {passage.upper()}\n{unique[1]}  {' '.join(edited)} {unique[2]}",
    ]
    texts += [
        f"{unique[3]} {' '.join(words[start:end])}"
        for start, end in ((20, 69), (300, 350))
    ]
    rows = find_shared_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        texts[0],
        f"{unique[0]} {unique[1]}  {unique[2]}",
        texts[2],
        f"{unique[3]} ",
    ]
    assert_same_rows(
        rows[1].passages, [(0, 30, 120, 400, 490, 0), (0, 150, 550, 0, 400, 5)]
    )


def test_fully_removes_passages_with_evenly_spaced_edits(spark):
    texts, lengths = [], []
    for n_words, n_edits, edit_type in product(
        (50, 60, 75, 100), range(2, 11), ("changed", "added", "dropped")
    ):
        copy = generate_text((n_words, n_edits, edit_type), n_words).split()
        edit_positions = {
            n_words * (edit + 1) // (n_edits + 1) for edit in range(n_edits)
        }
        template = {"changed": "other", "added": "", "dropped": "other {}"}[edit_type]
        source = " ".join(
            template.format(word) if pos in edit_positions else word
            for pos, word in enumerate(copy)
        )
        assert levenshtein(copy, source.split()) == n_edits
        texts += [
            source,
            f"{generate_text(len(texts), 9, 'east')} {' '.join(copy)} end{len(texts)}",
        ]
        lengths += [0, n_words]
    assert [
        row.n_removed
        for row in find_shared_passages(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == lengths


def test_earlier_fragment_does_not_mask_duplicates(spark):
    passage = generate_text("passage", 50)
    docs = documents(
        spark,
        [
            passage.rpartition(" ")[0],
            f"{passage} one",
            f"{passage} two",
            f"{passage} three",
        ],
    )
    assert [
        row.n_removed for row in find_shared_passages(docs).orderBy("doc_id").collect()
    ] == [0, 0, 50, 50]


def test_interleaved_fragments_do_not_mask_duplicates(spark):
    passage = generate_text("passage", 50).split()
    fragments = [" ".join(passage[:-1]), " ".join(passage[1:])]
    docs = documents(
        spark,
        [
            *fragments,
            f"one {' '.join(passage)} two",
            *fragments,
            f"three {' '.join(passage)} four",
        ],
    )
    assert [
        row.n_removed for row in find_shared_passages(docs).orderBy("doc_id").collect()
    ] == [0, 0, 0, 0, 0, 50]


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_removes_all_duplicate_50_grams_from_repetitive_texts(spark):
    rng, first_doc_ids = random.Random(0), {}
    phrases = [
        *(generate_text(n_words, n_words) for n_words in (3, 7, 9, 12, 14, 17, 21)),
        "la " * 19,
        "ti ta " * 13,
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(3, 14))) for _ in range(400)]
    for row, text in zip(
        find_shared_passages(documents(spark, texts)).orderBy("doc_id").collect(),
        texts,
        strict=True,
    ):
        grams = enumerate(ngrams(tuple(text.split()), 50))
        starts = [
            start
            for start, gram in grams
            if first_doc_ids.setdefault(gram, row.doc_id) != row.doc_id
        ]
        removed = {
            pos for passage in row.passages for pos in range(passage.first, passage.end)
        }
        assert removed >= {start + offset for start in starts for offset in range(50)}


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text("passage", 60)
    docs = documents(
        spark,
        [f"head{doc_id} {passage} tail{doc_id}" for doc_id in range(1_200)] + [passage],
    )
    result_df = remove_shared_passages(docs.selectExpr("*", "length(text) AS n_chars"))
    expected_texts = [
        f"head0 {passage} tail0",
        *(f"head{doc_id} tail{doc_id}" for doc_id in range(1, 1_200)),
    ]
    assert_same_rows(
        result_df,
        [(doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)],
    )


@pytest.mark.parametrize("holders_per_slice", [2, 1_000])
def test_finds_source_of_edited_copy_despite_fragments_and_slicing(
    spark, monkeypatch, holders_per_slice
):
    monkeypatch.setattr(anchoring, "HOLDERS_PER_SLICE", holders_per_slice)
    passage = generate_text("passage", 60).split()
    fragments = [
        passage[:40],
        passage[20:],
        [*passage[:10], *generate_text("between", 40, "east").split(), *passage[50:]],
    ]
    texts = [
        *fragments,
        passage,
        *fragments,
        ["one", *passage[:30], "changed", *passage[31:], "two"],
    ]
    last_row = (
        find_shared_passages(documents(spark, [" ".join(words) for words in texts]))
        .filter("doc_id = 7")
        .first()
    )
    assert last_row.text == "one two"
    assert_same_rows(last_row.passages, [(3, 1, 61, 0, 60, 1)])


def test_removes_all_brute_force_matches_from_edited_repetitive_texts(spark):
    rng = random.Random(1)
    phrases = [generate_text(n_words, n_words) for n_words in (9, 14, 17)]
    texts = [" ".join(rng.choices(phrases, k=6)).split() for _ in range(30)]
    texts = [
        [word if rng.random() > 0.06 else f"typo{rng.random()}" for word in text]
        for text in texts
    ]
    rows = (
        find_shared_passages(documents(spark, [" ".join(text) for text in texts]))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.n_removed > 0 for row in rows) > 5
    for (_, source), (row, target) in combinations(zip(rows, texts), 2):
        removed = {
            pos for passage in row.passages for pos in range(passage.first, passage.end)
        }
        position_pairs = product(range(len(target) - 3), range(len(source) - 3))
        seeds = [
            (i, j) for i, j in position_pairs if target[i : i + 4] == source[j : j + 4]
        ]
        for head, tail in combinations(seeds, 2):
            copy = target[head[0] : tail[0] + 4]
            original = source[head[1] : tail[1] + 4]
            if len(copy) >= 50 and not removed.issuperset(range(head[0], tail[0] + 4)):
                assert edit_distance(copy, original) * 5 > len(copy)


def test_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    assert_same_rows(remove_shared_passages(odd_docs), odd_docs.collect())
    duplicates = [
        (None, generate_text(5, 30_000)[-3_000:].partition(" ")[2]),
        (2**41, "la " * 500),
    ]
    result_df = find_shared_passages(
        spark.createDataFrame(
            [*zip(ODD_IDS, ODD_TEXTS), *duplicates], "doc_id long, text string"
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [*zip(ODD_IDS, ODD_TEXTS), (None, ""), (2**41, "")],
    )
    assert find_shared_passages(no_docs).isEmpty()
