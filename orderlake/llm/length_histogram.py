"""Corpus token statistics from an exact histogram of encoded document lengths.

The corpus is encoded once and aggregated, map-side first, to one row per length. Cumulative sums in descending length
order then give totals, quantiles and the effect of any context limit without another pass.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from orderlake.llm.documents import select_and_cast
from orderlake.operators.ordered import lower_quantile, running_totals


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens` value in the output of `encoded_lengths`.

    - `n_docs` counts documents of that length; `docs_at_least` and `tokens_at_least` also include longer ones.
    - `quantile` is the fraction of documents of that length or shorter.
    - With that length as the context limit, `truncated_docs` documents are truncated and `truncated_total` tokens
      remain. Up to the next length, each extra token of context adds `truncated_docs` tokens to that total.
    - `total_docs` and `total_tokens` are corpus-wide totals.

    Null lengths count as 0, duplicate rows are each counted, and other columns are ignored. Empty input gives no rows.
    """
    counts = (
        select_and_cast(lengths, n_tokens="long")
        .fillna(0)
        .groupBy("n_tokens")
        .agg(count("*").alias("docs"))
    )
    token_counts = counts.withColumn("tokens", col("n_tokens") * col("docs"))
    longer_docs = col("running_docs") - col("docs")
    cumulative = running_totals(
        token_counts, [desc("n_tokens")], ["docs", "tokens"]
    ).select(
        "n_tokens",
        col("docs").alias("n_docs"),
        col("running_docs").alias("docs_at_least"),
        col("running_tokens").alias("tokens_at_least"),
        "total_docs",
        "total_tokens",
        ((col("total_docs") - longer_docs) / col("total_docs")).alias("quantile"),
        longer_docs.alias("truncated_docs"),
    )
    return cumulative.withColumn(
        "truncated_total", col("total_tokens") - _truncated_token_count(col("n_tokens"))
    )


def length_quantiles(
    histogram: DataFrame, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row with the smallest length covering each named fraction of documents, or nulls for empty input."""
    cumulative = histogram.withColumn(
        "docs_at_most", col("total_docs") - col("truncated_docs")
    )
    quantiles = {
        name: lower_quantile("n_tokens", "docs_at_most", "total_docs", p)
        for name, p in probabilities.items()
    }
    return cumulative.agg(
        *(quantile.alias(name) for name, quantile in quantiles.items())
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `truncated_docs` and `truncated_total` for each `context_limit`, even if no document has that length."""
    limit = col("context_limit")
    too_long = col("n_tokens") > limit
    per_limit = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    ).groupBy(limit)
    return per_limit.agg(
        F.max(when(too_long, col("docs_at_least")).otherwise(0)).alias(
            "truncated_docs"
        ),
        F.min(
            col("total_tokens")
            - when(too_long, _truncated_token_count(limit)).otherwise(0)
        ).alias("truncated_total"),
    )


def _truncated_token_count(limit: Column) -> Column:
    """Count tokens truncated from documents of the row's length or longer. `limit` must not exceed that length."""
    return col("tokens_at_least") - limit * col("docs_at_least")
