"""Latest-wins upsert into a partitioned table, rewriting only the affected partitions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from orderlake.operators.evolution import compare_schemas, cast_to_stored_schema
from orderlake.operators.joins import KeyBloomFilter, join_nulls_equal, lookup
from orderlake.operators.latest import latest_per_key
from orderlake.sources.scratch import materialize, temporary_scratch
from orderlake.sources.table import Partition, PartitionedTable

log = logging.getLogger(__name__)

# Include this flag column in a rule's precedence to rank incoming rows above stored ones.
INCOMING_COLUMN = "_incoming"

# Up to this many rows, a full shuffle is cheaper than finding the conflicting keys first.
SMALL_MERGE_ROWS = 200_000


class MissingColumnsError(ValueError):
    """Raised when the input is missing a column required for the merge."""


@dataclass(frozen=True)
class MergeRule:
    """The merge keys and the precedence used to deduplicate rows.

    `precedence` columns are compared from left to right and the highest wins. `transient` columns of the incoming
    rows are used for ranking but are not stored. The whole table is scanned for duplicate keys, unless an earlier
    upsert recorded that the keys are unique or `stored_keys_unique` is set.
    """

    keys: tuple[str, ...]
    precedence: tuple[str, ...]
    transient: tuple[str, ...] = ()
    stored_keys_unique: bool = False


@dataclass(frozen=True)
class PreparedUpsert:
    """The merged `rows` and existing `stored` rows of the affected `partitions`. An initial load sets only `rows`."""

    rows: DataFrame
    partitions: frozenset[Partition] | None = None
    stored: DataFrame | None = None

    def write(self, table: PartitionedTable) -> None:
        """Write the rows. They cannot be recomputed afterwards, since their input has been overwritten."""
        if self.partitions is None:
            table.replace(self.rows)
        elif self.partitions:
            table.rewrite(self.rows, self.partitions, before=self.stored)


def merge_rows(
    stored: DataFrame | None, incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    """Union stored and incoming rows by column name and deduplicate by key. Missing columns are filled with null."""
    deduplicated = latest_per_key(
        _union_versions(stored, incoming), rule.keys, rule.precedence
    )
    return deduplicated.drop(*_transient_columns(stored, rule))


class TableUpserter:
    """Upserts into a table using a merge rule, creating the table if it does not exist.

    Upserts are idempotent, so an interrupted one can be completed by rerunning it. The table's schema is read from
    its files only for the first upsert and then cached, which matters for a stream that merges every minute.
    """

    def __init__(self, table: PartitionedTable, rule: MergeRule):
        self._table = table
        self._rule = rule
        self._schema: StructType | None = None

    def upsert(self, incoming: DataFrame) -> StructType:
        """Merge the rows into the table and return the table's schema."""
        with temporary_scratch():
            return self.write(self.prepare(incoming))

    def prepare(self, incoming: DataFrame) -> PreparedUpsert:
        """Determine the partitions affected by an upsert and their merged contents.

        The scan reads only key and partition columns. Both a key's old and new partitions are included,
        so a row that moves between partitions leaves no stale duplicate.
        """
        table, rule = self._table, self._rule
        require_columns(incoming, (*rule.keys, *table.layout))
        table.recover()
        if not table.exists():
            return PreparedUpsert(_merge_conflicting_keys(None, incoming, rule))

        stored, metadata = (
            table.state() if self._schema is None else (table.read(self._schema), {})
        )
        change = compare_schemas(
            stored.drop(*rule.transient).schema,
            incoming.drop(*rule.transient).schema,
            rule.keys,
        )
        if change:
            log.warning(
                "the incoming columns differ from those of %s: %s", table.path, change
            )
        stored = change.apply(stored)
        incoming = change.apply(incoming)
        if change.widens_table:
            affected = table.partitions() | table.partitions_of(incoming)
        elif rule.stored_keys_unique or has_unique_keys(metadata, rule.keys):
            affected = _partitions_of_incoming_keys(table, stored, incoming, rule.keys)
        else:
            affected = _partitions_of_contested_keys(table, stored, incoming, rule.keys)
        log.info("the upsert touches %d partitions of %s", len(affected), table.path)
        stored = stored.filter(table.within(affected))
        return PreparedUpsert(
            _merge_conflicting_keys(stored, incoming, rule), frozenset(affected), stored
        )

    def write(self, prepared: PreparedUpsert) -> StructType:
        """Write a prepared upsert and return the table's schema."""
        prepared.write(self._table)
        self._schema = prepared.rows.schema
        return self._schema


def upsert(table: PartitionedTable, incoming: DataFrame, rule: MergeRule) -> StructType:
    """Merge a single batch into the table with a `TableUpserter` and return the table's schema."""
    schema = TableUpserter(table, rule).upsert(incoming)
    record_unique_keys(table, schema, rule.keys)
    return schema


def record_unique_keys(
    table: PartitionedTable, schema: StructType, keys: Sequence[str]
) -> None:
    """Record in the table's metadata that it is unique on `keys`. Any other write invalidates this entry."""
    table.note(schema, unique_keys=list(keys))


def has_unique_keys(metadata: Mapping[str, object], keys: Sequence[str]) -> bool:
    """Return whether the metadata marks the table as unique on `keys`."""
    return metadata.get("unique_keys") == list(keys)


def replace_keys(table: PartitionedTable, keys_df: DataFrame, rows: DataFrame) -> None:
    """Replace all rows matching `keys_df`, a materialized DataFrame of distinct keys, with `rows`.

    Keys with no replacement row are deleted. Only partitions with deleted or inserted rows are rewritten.
    """
    table.recover()
    stored = table.read()
    rows = materialize(cast_to_stored_schema(rows, stored.schema))
    outdated = lookup(stored, keys_df, keys_df.columns, "left_semi")
    if affected := table.partitions_of(
        outdated.select(*table.layout).union(rows.select(*table.layout))
    ):
        unchanged = lookup(
            stored.filter(table.within(affected)), keys_df, keys_df.columns, "left_anti"
        )
        table.rewrite(
            unchanged.unionByName(rows, allowMissingColumns=True),
            affected,
            before=stored,
        )


def require_columns(rows: DataFrame, names: tuple[str, ...]) -> None:
    """Raise `MissingColumnsError` if any of the named columns is missing."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnsError(
            f"the rows cannot be merged without {', '.join(missing)}"
        )


def _merge_conflicting_keys(
    stored: DataFrame | None, incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    """Merge like `merge_rows`, but count candidates per key first so that rows with no conflict skip the shuffle.

    A row has no conflict if it is its key's only version, or the only incoming one when incoming rows always take
    precedence. A Bloom filter false positive marks a stored row as replaced and leaves its key with zero candidates,
    so such keys are ranked in full, like those with multiple candidates.
    """
    versions = _union_versions(stored, incoming)
    if versions.count() <= SMALL_MERGE_ROWS:
        return merge_rows(stored, incoming, rule)
    if stored is not None and rule.precedence[:1] == (INCOMING_COLUMN,):
        versions = KeyBloomFilter(materialize(incoming.select(*rule.keys))).marked(
            versions, "_replaced"
        )
    else:
        versions = versions.withColumn("_replaced", lit(False))
    is_candidate = col(INCOMING_COLUMN) | ~col("_replaced")
    counts = versions.groupBy(*rule.keys).agg(count_if(is_candidate).alias("_rivals"))
    conflicts, resolved = KeyBloomFilter(
        materialize(counts.filter("_rivals != 1").select(*rule.keys))
    ).split(versions)
    deduplicated = latest_per_key(conflicts, rule.keys, rule.precedence).unionByName(
        resolved.filter(is_candidate)
    )
    return deduplicated.drop("_replaced", *_transient_columns(stored, rule))


def _union_versions(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    versions = incoming.withColumn(INCOMING_COLUMN, lit(True))
    if stored is None:
        return versions
    return stored.withColumn(INCOMING_COLUMN, lit(False)).unionByName(
        versions, allowMissingColumns=True
    )


def _transient_columns(stored: DataFrame | None, rule: MergeRule) -> list[str]:
    return [
        INCOMING_COLUMN,
        *(
            name
            for name in rule.transient
            if stored is None or name not in stored.columns
        ),
    ]


def _partitions_of_contested_keys(
    table: PartitionedTable,
    stored: DataFrame,
    incoming: DataFrame,
    keys: tuple[str, ...],
) -> set[Partition]:
    """Return the partitions with an incoming or duplicate key. Each key's set is bounded by the partition count."""
    partition = struct(*table.layout).alias("_place")
    key_locations = stored.select(
        *keys, partition, lit(False).alias(INCOMING_COLUMN)
    ).unionByName(incoming.select(*keys, partition, lit(True).alias(INCOMING_COLUMN)))
    per_key = key_locations.groupBy(*keys).agg(
        collect_set("_place").alias("_places"),
        (bool_or(INCOMING_COLUMN) | (count("*") > 1)).alias("_contested"),
    )
    return table.partitions_of(per_key.filter("_contested").select(inline("_places")))


def _partitions_of_incoming_keys(
    table: PartitionedTable,
    stored: DataFrame,
    incoming: DataFrame,
    keys: tuple[str, ...],
) -> set[Partition]:
    """Return the partitions with an incoming key. Filtering on the incoming key range lets Parquet skip row groups."""
    if set(table.layout) <= set(keys):
        return table.partitions_of(incoming)
    if isinstance(incoming.schema[keys[0]].dataType, (IntegralType, StringType)):
        key = col(keys[0])
        min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
        stored = stored.filter(key.between(min_key, max_key) | key.isNull())
    matched = join_nulls_equal(
        stored, incoming.select(*keys).distinct(), keys, "left_semi"
    )
    return table.partitions_of(
        matched.select(*table.layout).unionByName(incoming.select(*table.layout))
    )
