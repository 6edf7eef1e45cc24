"""Helpers for mapping documents to an operator's internal column names and restoring the original schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    xxhash64,
)

from orderlake.operators.joins import fits_broadcast
from orderlake.sources.datasets import read_snapshot, get_snapshot_path
from orderlake.sources.folders import Folder

# Non-null composite key that identifies and orders documents even when IDs are null or duplicated.
DOC_KEY = ["doc", "digest"]
DOC_KEY_SCHEMA = "doc long, digest long"
NULL_ID = 2**63 - 1

_MAX_HOT_KEYS = 10_000
_HOT_KEY_ROW_THRESHOLD = 200
_SMALL_TABLE_BYTES = 64 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` snapshot, repartitioning a small one with few files to avoid leaving most cores idle."""
    docs = read_snapshot(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    folder = Folder(spark, get_snapshot_path(data_dir, "documents"))
    if (
        len(docs.inputFiles()) < parallelism
        and sum(folder.file_sizes()) < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def select_and_cast(df: DataFrame, **types: str) -> DataFrame:
    """Select columns by exact name and cast them to the given types, even if other names differ only in case."""
    columns = (
        col(f"_{df.columns.index(name)}").cast(data_type).alias(name)
        for name, data_type in types.items()
    )
    return _rename_columns_by_position(df).select(*columns)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return select_and_cast(docs, doc_id="long", text="string")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `DOC_KEY`, with the other columns renamed by position to avoid name collisions.

    Use `restore_columns` to recover the original schema.
    """
    id_col_name, text_col_name = (
        f"_{docs.columns.index(name)}" for name in ("doc_id", "text")
    )
    doc_id = col(id_col_name).cast("long")
    text = col(text_col_name).cast("string")
    internal_columns = {
        "doc_id": doc_id,
        "text": text,
        "doc": coalesce(doc_id, lit(NULL_ID)),
        "digest": xxhash64(text),
    }
    return (
        _rename_columns_by_position(docs)
        .withColumns(internal_columns)
        .drop(text_col_name)
    )


def restore_columns(
    keyed_docs: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore rows from `with_doc_key(docs)` to the columns of `docs`. Non-null `overrides` replace existing values."""
    columns = []
    for position, field in enumerate(docs.schema):
        value = col("text" if field.name == "text" else f"_{position}")
        if field.name in overrides:
            value = coalesce(overrides[field.name].try_cast(field.dataType), value)
        columns.append(value.alias(field.name))
    return keyed_docs.select(*columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Spark may inline a regular column's expression into a later filter or lambda, so a text could be split again for
    each of its words. Generator output is never inlined this way.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size allows. Otherwise its joins shuffle."""
    return broadcast(df) if fits_broadcast(df) else df


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join two materialized DataFrames on skewed keys.

    `lookup_df` must have one narrow row per key, with the number of matching `df` rows in `count_col`. A bounded
    number of the hottest keys use a broadcast join to avoid shuffling their rows. The rest are shuffled.
    """
    frequent_keys = lookup_df.filter(col(count_col) > _HOT_KEY_ROW_THRESHOLD)
    hot_keys = broadcast(
        frequent_keys.orderBy(desc(count_col), *join_keys).limit(_MAX_HOT_KEYS)
    )
    return df.join(hot_keys, list(join_keys)).unionByName(
        df.join(hot_keys, list(join_keys), "left_anti").join(lookup_df, list(join_keys))
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))
