"""Detect benchmark items in documents using only built-in Spark functions.

A document contains an item if it has at least a `threshold` fraction of the item's distinct word shingles. A short
item inside a long document has a very low Jaccard similarity with it, so no single MinHash length suits all pairs. As
in Zhu et al., "LSH Ensemble" (2016), both sides are partitioned by size, here by powers of two, and the signature
length for each pair of partitions is derived from their size bounds.

A signature is the k smallest shingle hashes of a set (a bottom-k sketch). If an item must share s shingles with a
document that has at most u, the smallest shared hash is

- always in the item's signature, whose length is one more than the number of shingles allowed to be missing;
- in the document's signature, except with probability at most (1 - k/u)^s; k is chosen to keep this below `miss_rate`.

Candidate pairs with overlapping signatures are then verified against the actual shingles.

A *common phrase* is a shingle shared by many items, such as the instruction before each question. Including it in
their signatures would pair all those items with every document that has it. An item's signature therefore excludes
its c common phrases, c < s, and the item is partitioned as if it had to share s - c of the remaining shingles. This
finds the same pairs.
"""

from dataclasses import dataclass
from functools import reduce
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from orderlake.functions.salting import explode_salts, assign_salt
from orderlake.llm.documents import (
    DOC_KEY,
    broadcast_if_small,
    with_columns_evaluated_once,
    with_doc_key,
    select_and_cast,
    restore_columns,
)
from orderlake.operators.joins import fits_broadcast, lookup
from orderlake.sources.scratch import materialize

# Words are runs of letters, marks and digits, so differences in punctuation, spacing and case do not affect matching.
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_COMMON_PHRASE_ITEM_THRESHOLD = 8
_ROWS_PER_SALT = 200
_MAX_SALTS = 10_000

# The blocked Bloom filter has at most 2^20 64-bit words. Each key sets four bits in a single word.
_BLOOM_WORD_BITS = 20
_BLOOM_BITS_PER_KEY = 4


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Shingle size, containment threshold, and maximum false negative rate for a pair exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.miss_rate < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and miss_rate are shares"
            )

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the `DOC_KEY`, `item_id` and exact `containment` of each matching document-item pair."""
        keyed_docs = with_doc_key(docs).select(*DOC_KEY, "text")
        item_index = materialize(self.index(items))
        candidates = materialize(self.candidates(keyed_docs, item_index))
        candidate_keys = broadcast_if_small(
            materialize(candidates.select(*DOC_KEY).distinct())
        )
        item_shingles = materialize(
            item_index.select("item", explode("shingles").alias("shingle"))
        )

        tokenized_docs = self._with_words(
            keyed_docs.join(candidate_keys, DOC_KEY, "left_semi")
        )
        doc_shingles = tokenized_docs.select(
            *DOC_KEY, explode(self._shingles(_join_words)).alias("shingle")
        )
        doc_shingles = join_benchmark(
            doc_shingles, item_shingles.select("shingle"), "shingle", "left_semi"
        )
        candidate_shingles = join_benchmark(candidates, item_shingles, "item")
        overlap_counts = (
            candidate_shingles.join(doc_shingles, [*DOC_KEY, "shingle"], "left_semi")
            .groupBy(*candidates.columns)
            .count()
        )
        verified = overlap_counts.filter(
            col("count") >= self._least_shared(col("size"))
        )
        return verified.groupBy(*DOC_KEY, "item_id").agg(
            F.max(col("count") / col("size")).alias("containment")
        )

    def signature_length(
        self, max_doc_shingles: Column, min_item_shingles: Column
    ) -> Column:
        """Return the document signature length required for a pair of document and item size partitions."""
        sample_fraction = 1 - F.pow(
            self.miss_rate, 1 / self._least_shared(min_item_shingles)
        )
        return ceil(max_doc_shingles * sample_fraction).cast("int")

    def index(self, items: DataFrame) -> DataFrame:
        """Build an index of distinct items with their shingles, size partition lower bound and signature."""
        tokenized_items = self._with_words(
            select_and_cast(items, item_id="long", text="string").distinct()
        )
        shingle_sets = with_columns_evaluated_once(
            tokenized_items,
            shingles=self._shingles(_join_words),
            hashes=self._shingles(xxhash64),
        )
        shingle_sets = materialize(
            shingle_sets.select(
                xxhash64("item_id", "text").alias("item"),
                "item_id",
                "shingles",
                "hashes",
            )
        )
        size = F.size("shingles")
        min_overlap = self._least_shared(size).cast("int")
        excluded_hashes = F.slice(coalesce("stock", array()), 1, min_overlap - 1)
        effective_size = least(
            size,
            floor(
                (min_overlap - F.size(excluded_hashes)) / self._exact_threshold()
            ).cast("int"),
        )
        return shingle_sets.join(
            _find_common_phrases(shingle_sets), "item", "left"
        ).select(
            "item",
            "item_id",
            "shingles",
            size.alias("size"),
            F.pow(2, length(F.bin(effective_size)) - 1)
            .cast("long")
            .alias("least_size"),
            F.slice(
                sort_array(array_except("hashes", excluded_hashes)),
                1,
                size - min_overlap + 1,
            ).alias("signature"),
        )

    def candidates(self, keyed_docs: DataFrame, item_index: DataFrame) -> DataFrame:
        """Return the document-item pairs whose signatures overlap. `item_index` must be materialized.

        Each document's signature is computed once, for the smallest items. Larger items match only a prefix of it.
        """
        min_item_size = lit(item_index.agg(F.min("least_size")).first()[0] or 1)
        hashed_docs = with_columns_evaluated_once(
            self._with_words(keyed_docs), hashes=sort_array(self._shingles(xxhash64))
        )
        sized_docs = hashed_docs.withColumn(
            "most_size", F.pow(2, length(F.bin(F.size("hashes") - 1)))
        )
        signature = F.slice(
            "hashes", 1, self.signature_length(col("most_size"), min_item_size)
        )
        doc_hashes = sized_docs.select(
            *DOC_KEY, "most_size", posexplode(signature).alias("rank", "hash")
        )

        item_hashes = item_index.select(
            "item", "item_id", "size", "least_size", explode("signature").alias("hash")
        )
        hash_matches = join_benchmark(doc_hashes, item_hashes, "hash")
        is_in_prefix = col("rank") < self.signature_length(
            col("most_size"), col("least_size")
        )
        return (
            hash_matches.filter(is_in_prefix)
            .select(*DOC_KEY, "item", "item_id", "size")
            .distinct()
        )

    def _least_shared(self, size: Column) -> Column:
        return greatest(ceil(size * self._exact_threshold()).cast("long"), lit(1))

    def _exact_threshold(self) -> Column:
        return lit(str(self.threshold)).cast("decimal(10, 9)")

    def _with_words(self, df: DataFrame) -> DataFrame:
        words = array_remove(split(lower("text"), _WORD_SEPARATOR_PATTERN), "")
        return with_columns_evaluated_once(df, words=words).filter(F.size("words") > 0)

    def _shingles(self, combine) -> Column:
        """Return the distinct shingles of `words`, each reduced to a single value by `combine`.

        A text with fewer than `shingle_words` words yields one shingle.
        """
        starts = sequence(
            lit(0), greatest(F.size("words") - self.shingle_words, lit(0))
        )
        offsets = range(self.shingle_words)
        shingles = transform(
            starts,
            lambda start: combine(
                *(get("words", start + offset) for offset in offsets)
            ),
        )
        return array_distinct(shingles)


def build_contamination_report(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the sorted matching `item_ids` and the maximum `containment` per row.

    `items` must have `item_id` and `text` columns. On either side, text that is null or has no words matches nothing.
    An item shorter than a shingle matches only a document with the same words. Duplicate items count once. An item
    with a null ID still flags a document but is omitted from `item_ids`. If `items` is empty, every document is clean
    with a containment of 0.
    """
    agg_exprs = sort_array(collect_set("item_id")).alias("item_ids"), F.max(
        "containment"
    ).alias("containment")
    matches_by_doc = materialize(
        config.matches(docs, items).groupBy(*DOC_KEY).agg(*agg_exprs)
    )
    joined = (
        with_doc_key(docs)
        .select(*DOC_KEY, "doc_id")
        .join(matches_by_doc, DOC_KEY, "left")
    )
    return joined.select(
        "doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Drop the rows that `build_contamination_report` would flag as contaminated."""
    contaminated_keys = materialize(
        config.matches(docs, items).select(*DOC_KEY).distinct()
    )
    return restore_columns(
        with_doc_key(docs).join(
            broadcast_if_small(contaminated_keys), DOC_KEY, "left_anti"
        ),
        docs,
    )


def join_benchmark(
    df: DataFrame, benchmark: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join document rows to a benchmark table, broadcasting the table if its measured size allows.

    For a larger table, only a fixed-size Bloom filter is broadcast, to drop non-matching rows before the shuffle. Hot
    keys in the remaining rows are salted so that documents quoting a popular item do not all land in one task.
    """
    if fits_broadcast(benchmark):
        return df.join(broadcast(benchmark), on, how)
    filtered_df = materialize(apply_bloom_filter(df, benchmark, on))
    key_counts = filtered_df.groupBy(on).agg(
        least(count("*"), lit(_ROWS_PER_SALT * _MAX_SALTS)).alias("count")
    )
    hot_keys = materialize(key_counts.filter(col("count") > _ROWS_PER_SALT))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_counts = lookup(side_df, hot_keys, [on], "left", weight="count").fillna(
            1, "count"
        )
        return with_counts.withColumn("salt", salt).drop("count")

    salted_df = add_salt(
        filtered_df, assign_salt(struct(*DOC_KEY), "count", _ROWS_PER_SALT)
    )
    replicated_benchmark = add_salt(benchmark, explode_salts("count", _ROWS_PER_SALT))
    return salted_df.join(replicated_benchmark.hint("merge"), [on, "salt"], how).drop(
        "salt"
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose key may be in `keys_df`, without shuffling `df`.

    There are no false negatives. With a million keys, the false positive rate is about 1 in 1,000.
    """
    key_hash = xxhash64(on)
    word_idx = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_filter = keys_df.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(key_mask).alias("filter_bits")
    )
    might_contain = (word_idx == col("filter_word")) & (
        key_mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _find_common_phrases(shingle_sets: DataFrame) -> DataFrame:
    """Return each `item` that has common phrases, with their hashes in `stock`, most frequent first."""
    item_hashes = shingle_sets.select("item", explode("hashes").alias("hash"))
    common_hashes = materialize(
        item_hashes.groupBy("hash")
        .count()
        .filter(col("count") >= _COMMON_PHRASE_ITEM_THRESHOLD)
    )
    by_frequency = sort_array(collect_list(struct("count", "hash")), asc=False)
    return (
        lookup(item_hashes, common_hashes, ["hash"], weight="count")
        .groupBy("item")
        .agg(by_frequency["hash"].alias("stock"))
    )


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)
