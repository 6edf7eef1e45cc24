"""Backfill a streaming job by replaying a table in batches through the same landing folder as live files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery


def split_into_batches(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` similarly sized batches by consecutive ranges of `arrival_column`."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(
            percentile_approx(arrival_column, quantiles).cast("array<string>")
        ).first()[0]
        or [None] * num_batches
    )
    arrival_value = col(arrival_column)
    data_type = df.schema[arrival_column].dataType
    batches = []
    for upper_bound in bounds[:-1]:
        in_batch = arrival_value <= lit(upper_bound).cast(data_type)
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch | arrival_value.isNull())
    return [*batches, df]


def replay(
    df: DataFrame,
    arrival_column: str,
    write_batch: Callable[[DataFrame], None],
    start_query: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write each batch of `df` to the landing folder with `write_batch`, then process it with `start_query`.

    The query stops after each batch and resumes from its checkpoint for the next, like a scheduled job.
    """
    for batch_df in split_into_batches(df, arrival_column, num_batches):
        write_batch(batch_df)
        query = start_query()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
