"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from orderlake.sources.scratch import materialize

# Session config key for the maximum size, in uncompressed bytes, of a table that is broadcast in full.
BROADCAST_LIMIT = "spark.orderlake.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_HASH_ENTRY_BYTES = 64

# No key outside this many most frequent keys can account for more than 0.1% of the rows.
HOT_KEYS = 1_000

_KEYS_PER_CELL = 4
_MAX_SIEVE_CELLS = 2**20


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within `BROADCAST_LIMIT`. Measures row sizes, since file sizes reflect compression."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = octet_length(struct(*df.columns).cast("string")) + _HASH_ENTRY_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


class KeyBloomFilter:
    """A Bloom filter over a materialized table of keys, used to identify non-matching rows without a shuffle.

    Each key sets three bits in one of at most 2**20 cells. The false positive rate grows with the keys per cell.
    """

    def __init__(self, keys_df: DataFrame):
        self._types = keys_df.dtypes
        self._size = min(keys_df.count() // _KEYS_PER_CELL + 1, _MAX_SIEVE_CELLS)
        cell, mask = self._marks()
        self._cells = materialize(
            keys_df.groupBy(cell.alias("_cell")).agg(bit_or(mask).alias("_bits"))
        )

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Flag possible matches in column `name`. There are no false negatives, and equal keys get the same flag."""
        if not set(self._types) <= set(df.dtypes):
            # Equal values of different types hash differently.
            return df.withColumn(name, lit(True))
        cell, mask = self._marks()
        joined = df.join(broadcast(self._cells), cell == col("_cell"), "left")
        return joined.withColumn(
            name, coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
        ).drop("_cell", "_bits")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        flagged = self.marked(df, "_passes")
        return flagged.filter("_passes").drop("_passes"), flagged.filter(
            "NOT _passes"
        ).drop("_passes")

    def _marks(self) -> tuple[Column, Column]:
        key_hash = xxhash64(*(name for name, _ in self._types))
        mask = lit(0)
        for shift in (40, 46, 52):
            bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        return pmod(key_hash, lit(self._size)), mask


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Perform a skew-aware `join_nulls_equal` against a lookup table with at most one row per key.

    A small lookup table is broadcast in full. For a larger one, only the entries for the `hot_keys` most frequent
    keys are broadcast, so their rows avoid the shuffle, and the remaining keys use a regular join. `weight` names a
    column of `lookup_df` with precomputed key frequencies; without it they are counted from `df`. `lookup_df` is
    read more than once, so it should be materialized or cheap to compute. A semi or anti join shuffles only the
    rows that pass a `KeyBloomFilter`.
    """
    if fits_broadcast(lookup_df):
        return join_nulls_equal(df, broadcast(lookup_df), keys, how)
    if how not in ("left_semi", "left_anti"):
        return _skew_join(df, lookup_df, keys, how, weight, hot_keys)
    candidates, unmatched = KeyBloomFilter(lookup_df.select(*keys)).split(df)
    joined = _skew_join(candidates, lookup_df, keys, how, weight, hot_keys)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def _skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    weight: str | None,
    hot_keys: int,
) -> DataFrame:
    key_weights = lookup_df if weight else df.groupBy(*keys).count()
    top_keys = broadcast(
        materialize(
            key_weights.orderBy(desc(weight or "count")).limit(hot_keys).select(*keys)
        )
    )
    hot_entries = materialize(join_nulls_equal(lookup_df, top_keys, keys, "left_semi"))
    hot_df, other_df = (
        join_nulls_equal(df, top_keys, keys, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    broadcast_joined = join_nulls_equal(hot_df, broadcast(hot_entries), keys, how)
    return broadcast_joined.unionByName(
        join_nulls_equal(other_df, lookup_df, keys, how)
    )
