"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

See Mikolov et al., "Strategies for training large scale neural network language models" (2011), and Goodman,
"Classes for fast maximum entropy training" (2001). Texts are ASCII-lowercased, split on ASCII whitespace and terminated
with an end token. Tokens are identified by a 64-bit hash. The probability of a token is

    P(class | context) * P(slot | class, context) * (count + 1) / mass of the slot.

The most frequent words get dedicated slots. The rest share slots by suffix and are weighted within a slot by their
exact corpus counts. Those counts grow with the corpus, so they stay in a distributed table. Only the weights and the
counts of a fixed number of common words are broadcast, so the join that looks up all other words has no hot key.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from orderlake.llm.arrays import sizes_to_offsets, mix64
from orderlake.llm.batches import (
    Batches,
    Words,
    map_batches,
    text_bytes,
    iter_text_chunks,
    append_columns,
)
from orderlake.llm.documents import select_id_and_text
from orderlake.llm.softmax_tables import (
    Tokens,
    add_feature_counts,
    slot_log_probabilities,
)
from orderlake.sources.scratch import materialize

_END_TOKEN = ""
_SUFFIX_BYTES = 2
_WORDS_PER_FLUSH = 2**19
_WEIGHTS_PER_BLOCK = 2**12


@dataclass(frozen=True)
class MaxEntSettings:
    """Model size and training hyperparameters.

    There are `classes` classes of `classes` slots each, and half of all slots are dedicated to single words. The weight
    matrix has shape (`classes`, `table_size`). Training runs one epoch in `steps` batches. Each task processes about
    `tokens_per_task` tokens of a batch, so the gradient it sends is small relative to its input.
    """

    classes: int = 16
    table_size: int = 2**16
    steps: int = 4
    learning_rate: float = 0.35
    l2: float = 4.0
    common_words: int = 2**19
    tokens_per_task: int = 2_500_000

    @property
    def endings(self) -> int:
        """The number of shared suffix slots."""
        return (self.classes**2 + 1) // 2


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the common `words` with their `counts` and `slots`, and the slot of each suffix bucket.

    `masses` sums count + 1 over the words in each slot, with one unknown word per shared slot. `n_tokens` and `n_types`
    are the total and distinct training token counts. Words that occur at most `rare_limit` times are excluded.
    """

    words: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    ending_slots: np.ndarray
    masses: np.ndarray
    n_tokens: int
    n_types: int
    rare_limit: int

    @classmethod
    def of(cls, word_counts: DataFrame, settings: MaxEntSettings) -> "Lexicon":
        """Build a lexicon of at most `settings.common_words` words, grouping slots of similar mass into classes."""
        rare_limit = _rare_word_threshold(word_counts, settings.common_words)
        common = word_counts.filter(col("count") > rare_limit).toArrow().sort_by("word")
        words, slots, counts = (
            common[name].to_numpy().astype(np.int64)
            for name in ("word", "ending", "count")
        )

        token_counts, type_counts = np.zeros((2, settings.classes**2), np.int64)
        for suffix, *sums in (
            word_counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
        ):
            token_counts[suffix], type_counts[suffix] = sums
        masses = (
            token_counts
            + type_counts
            + (np.arange(len(token_counts)) < settings.endings)
        )
        top_indices = np.argsort(-counts, kind="stable")[
            : len(masses) - settings.endings
        ]
        np.subtract.at(masses, slots[top_indices], counts[top_indices] + 1)
        slots[top_indices] = settings.endings + np.arange(len(top_indices))
        masses[slots[top_indices]] = counts[top_indices] + 1

        by_mass = np.argsort(-masses, kind="stable")
        ranks = np.argsort(by_mass)
        mass_matrix = masses[by_mass].reshape(settings.classes, -1)
        totals = int(token_counts.sum()), int(type_counts.sum())
        return cls(
            words,
            counts,
            ranks[slots],
            ranks[: settings.endings],
            mass_matrix,
            *totals,
            rare_limit,
        )

    def read(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Tokenize texts and return the tokens with their corpus counts. Words not in the lexicon get a count of 0."""
        words = _tokenize(texts)
        hashes = words.vocabulary_hashes().view(np.int64)
        slots = self.ending_slots[
            _hash_suffixes(words.vocabulary, len(self.ending_slots))
        ]
        counts = np.zeros(len(hashes), np.int64)
        positions = np.searchsorted(self.words, hashes)
        matched = np.flatnonzero(np.append(self.words, 0)[positions] == hashes)
        slots[matched], counts[matched] = (
            self.slots[positions[matched]],
            self.counts[positions[matched]],
        )
        return Tokens(
            hashes.take(words.codes), slots.take(words.codes), words.bounds
        ), counts.take(words.codes)


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model: the materialized word counts, the lexicon broadcast to tasks, and the feature weights."""

    word_counts: DataFrame
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: MaxEntSettings = MaxEntSettings()
    ) -> "MaxEntModel":
        """Train on every token of every row, including duplicate rows. Empty input gives a uniform model.

        Each step sums the exact gradient of one batch of texts across the cluster and scales it per weight by a
        curvature estimate. Apart from rounding, the model does not depend on how the rows are partitioned.
        """
        texts = select_id_and_text(docs)
        sc = docs.sparkSession.sparkContext
        partial_counts = map_batches(
            texts.select("text"),
            _count_words,
            "word long, ending int, count long",
            settings.endings,
        )
        word_counts = materialize(
            partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        )
        lexicon = Lexicon.of(word_counts, settings)

        broadcast_lexicon = sc.broadcast(lexicon)
        n_partitions = max(
            1, math.ceil(lexicon.n_tokens / settings.steps / settings.tokens_per_task)
        )
        weights = np.zeros((settings.classes, settings.table_size), np.float32)
        for step in range(settings.steps):
            batch = texts.filter(
                pmod(xxhash64("doc_id"), lit(settings.steps)) == step
            ).select("text")
            observed, expected = _batch_feature_counts(
                batch.coalesce(n_partitions), broadcast_lexicon, weights
            )
            gradient = observed - expected - settings.l2 * weights
            weights = weights + settings.learning_rate * gradient / (
                (observed + expected) / 2 + settings.l2
            )
        broadcast_lexicon.destroy()
        return cls(word_counts, lexicon, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score`, `score` and `perplexity` per row.

        `score` is the log10 probability of the whole text. `base_score` is the same under a unigram model with add-one
        smoothing and one unknown word. A null or empty text has only the end token.
        """
        sc = docs.sparkSession.sparkContext
        lexicon = self.lexicon
        schema = "doc_id long, n_tokens long, n_common long, common_logs double, slot_logs double, rare array<long>"
        partial_scores = map_batches(
            select_id_and_text(docs),
            _score_batches,
            schema,
            sc.broadcast(lexicon),
            sc.broadcast(self.weights),
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )

        rare_counts = self.word_counts.filter(col("count") <= lexicon.rare_limit)
        known_rare_words = partial_scores.select(
            "row", explode("rare").alias("word")
        ).join(rare_counts, "word")
        rare_aggs = count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias(
            "rare_logs"
        )
        joined = partial_scores.join(
            known_rare_words.groupBy("row").agg(*rare_aggs), "row", "left"
        ).fillna(0, ["n_rare", "rare_logs"])

        log_count_sum = col("common_logs") + col("rare_logs")
        score = log_count_sum + col("slot_logs")
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_common") + col("n_rare")).alias("n_known"),
            (
                log_count_sum
                - col("n_tokens") * math.log10(lexicon.n_tokens + lexicon.n_types + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.bounds + np.arange(len(words.bounds)))


def _hash_suffixes(vocabulary: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each word's suffix into one of `n_buckets` buckets."""
    data, offsets = text_bytes(vocabulary)
    content = np.frombuffer(data + b"\0", np.uint8)
    suffixes = np.zeros(len(vocabulary), np.uint64)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | content[
                np.where(np.diff(offsets) >= from_end, offsets[1:] - from_end, -1)
            ]
        )
    return (mix64(suffixes) % n_buckets).astype(np.int32)


def _count_words(batches: Batches, n_buckets: int) -> Batches:
    """Aggregate word counts map-side before the shuffle, flushing when the buffer exceeds `_WORDS_PER_FLUSH` words."""
    buffer = []
    for chunk in iter_text_chunks(batches):
        words = _tokenize(chunk["text"])
        keys = {
            "word": words.vocabulary_hashes().view(np.int64),
            "ending": _hash_suffixes(words.vocabulary, n_buckets),
        }
        counts = pa.concat_tables(
            [*buffer, pa.table(keys | {"count": np.bincount(words.codes)})]
        )
        sums = counts.group_by("word", use_threads=False).aggregate(
            [("ending", "min"), ("count", "sum")]
        )
        buffer = [sums.rename_columns(counts.column_names)]
        if sums.num_rows > _WORDS_PER_FLUSH:
            yield from buffer.pop().to_batches()
    for counts in buffer:
        yield from counts.to_batches()


def _rare_word_threshold(word_counts: DataFrame, max_words: int) -> int:
    """Return the lowest count that at most `max_words` words exceed. N tokens have under sqrt(2N) distinct counts."""
    histogram = word_counts.groupBy("count").agg(count("*").alias("words"))
    top_counts = histogram.orderBy(desc("count")).limit(max_words + 1).toArrow()
    exceeds_limit = np.cumsum(top_counts["words"].to_numpy()) > max_words
    return int(top_counts["count"].to_numpy()[exceeds_limit].max(initial=0))


def _batch_feature_counts(
    batch: DataFrame, lexicon: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Return the observed and expected feature counts for a batch.

    Executors sum the counts by block, so the driver collects only one copy.
    """
    broadcast_weights = batch.sparkSession.sparkContext.broadcast(weights)
    schema = "first long, sums binary"
    per_task = map_batches(batch, _count_features, schema, lexicon, broadcast_weights)
    counts = np.zeros(2 * weights.size, np.float32)
    for start, sums in map_batches(
        per_task.repartition("first"), _sum_blocks, schema
    ).collect():
        counts[start : start + _WEIGHTS_PER_BLOCK] = np.frombuffer(sums, np.float32)
    broadcast_weights.destroy()
    return counts.reshape(2, *weights.shape)


def _count_features(
    batches: Batches, lexicon: Broadcast, weights: Broadcast
) -> Batches:
    counts = np.zeros((2, *weights.value.shape), np.float32)
    for chunk in iter_text_chunks(batches):
        add_feature_counts(
            counts,
            lexicon.value.read(chunk["text"])[0],
            weights.value,
            lexicon.value.masses,
        )
    starts = range(0, counts.size, _WEIGHTS_PER_BLOCK)
    yield _blocks_to_record_batch(
        dict(zip(starts, np.split(counts.ravel(), starts[1:])))
    )


def _sum_blocks(batches: Batches) -> Batches:
    blocks = {}
    for batch in batches:
        for start, sums in zip(batch["first"].to_pylist(), batch["sums"]):
            blocks[start] = blocks.get(start, 0) + np.frombuffer(
                sums.as_buffer(), np.float32
            ).astype(float)
    yield _blocks_to_record_batch(blocks)


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        start: sums.astype(np.float32).tobytes()
        for start, sums in blocks.items()
        if sums.any()
    }
    return pa.record_batch(
        {
            "first": pa.array(nonzero, pa.int64()),
            "sums": pa.array(nonzero.values(), pa.binary()),
        }
    )


def _score_batches(batches: Batches, lexicon: Broadcast, weights: Broadcast) -> Batches:
    masses = lexicon.value.masses
    log_masses = np.log10(np.maximum(masses.ravel(), 1))
    for chunk in iter_text_chunks(batches):
        tokens, counts = lexicon.value.read(chunk["text"])
        slot_logs = (
            slot_log_probabilities(tokens, weights.value, masses)
            - log_masses[tokens.slots]
        )
        rare_offsets = sizes_to_offsets(counts == 0)[tokens.bounds]
        yield append_columns(
            chunk.select(["doc_id"]),
            n_tokens=np.diff(tokens.bounds),
            n_common=np.diff(tokens.bounds - rare_offsets),
            common_logs=np.add.reduceat(np.log10(counts + 1), tokens.bounds[:-1]),
            slot_logs=np.add.reduceat(slot_logs, tokens.bounds[:-1]),
            rare=pa.ListArray.from_arrays(
                rare_offsets.astype(np.int32), tokens.words[counts == 0]
            ),
        )
