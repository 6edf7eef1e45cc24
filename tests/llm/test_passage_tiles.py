"""The passage search bounds the size of each shuffle and returns the same results regardless of batching."""

from orderlake.llm import anchors
from orderlake.llm.fuzzy_passages import find_shared_passages
from tests.llm.corpora import documents, generate_text
from tests.shuffles import track_shuffle_bytes


def test_shuffle_size_is_bounded_for_many_near_duplicates(spark, monkeypatch):
    # Synthetic data: each copy has a typo at a different position, so that every seed starts a match.
    words = generate_text("passage", 300).split()
    texts = [
        " ".join([*words[:pos], f"typo{pos}", *words[pos + 1 :]])
        for pos in range(10, 290)
    ]
    docs = documents(spark, texts)
    unbatched = sorted(find_shared_passages(docs).collect())
    assert [row.n_removed for row in unbatched] == [0] + [300] * 279

    monkeypatch.setattr(anchors, "MIN_LOT_BYTES", 0, raising=False)
    with track_shuffle_bytes(spark) as shuffle_bytes:
        batched = sorted(find_shared_passages(docs).collect())
    assert batched == unbatched
    assert max(shuffle_bytes) < 4 * sum(map(len, texts))
