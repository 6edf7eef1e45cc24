"""Streaming deduplication of redelivered records."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.text import hash_columns
from orderlake.schema import LINE_FIELDS
from orderlake.streaming.runner import StreamSettings


def start_distinct_records(
    records_df: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each distinct record to a Parquet folder once, no matter how late a duplicate arrives.

    Corrections differ from the original record, so they are kept. State is never evicted, so it stores a
    32-byte SHA-256 digest of each record rather than the full record.
    """
    hashed_df = records_df.select(
        *LINE_FIELDS, hash_columns(*LINE_FIELDS).alias("digest")
    )
    deduped_df = (
        _deduplicate_within_batches(hashed_df, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return settings.start(
        records_df.sparkSession,
        deduped_df.writeStream.format("parquet").option("path", output_path),
    )


def _deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by `key`. Streaming `dropDuplicates` alone would shuffle every copy to one task."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)
