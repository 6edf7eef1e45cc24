"""Sub-category classification from product names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from orderlake.functions.aggregates import max_by_weight
from orderlake.functions.text import is_non_blank, words
from orderlake.models import HISTORY_END
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

# Votes are scaled to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 1_000_000


def predict_sub_categories(lines: DataFrame, cutoff: date = HISTORY_END) -> DataFrame:
    """Return the predicted and actual sub-category for each product name that had no label before `cutoff`.

    Each word in a name votes for the sub-categories it appeared with in training, weighted by its squared smoothed
    share in each. A highly predictive word such as "kettle" therefore outweighs ambiguous ones like brands and sizes.
    Names with no known words fall back to the most frequent sub-category. The vocabulary stays in a DataFrame, so it
    can be any size.
    """
    label = when(is_non_blank("sub_category"), col("sub_category"))
    name_labels = materialize(
        lines.filter(is_non_blank("product_name"))
        .groupBy("product_name", label.alias("label"))
        .agg(
            count("*").alias("lines"),
            (count_if(col("order_date") < cutoff) > 0).alias("early"),
        )
        .withColumn("is_example", col("early") & col("label").isNotNull())
    )
    examples = name_labels.filter("is_example")
    names = name_labels.groupBy("product_name").agg(
        max_by_weight("label", "lines").alias("actual_sub_category"),
        bool_or("is_example").alias("is_example"),
    )
    new_names = names.filter("NOT is_example").drop("is_example")

    word = explode(array_distinct(words("product_name"))).alias("word")
    per_word = (
        examples.select(word, "label").groupBy("word", "label").count().groupBy("word")
    )
    vocabulary = per_word.agg(
        F.sum("count").alias("examples"),
        collect_list(struct("label", "count")).alias("labels"),
    )
    vote = (F.pow(col("count") / (col("examples") + 1), 2) * _VOTE_SCALE).cast("bigint")
    predictions = (
        lookup(
            new_names.select("product_name", word), materialize(vocabulary), ["word"]
        )
        .select("product_name", "examples", inline("labels"))
        .groupBy("product_name", "label")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("product_name")
        .agg(max_by_weight("label", "votes").alias("voted"))
    )
    fallback_label = lit(
        examples.groupBy("label")
        .count()
        .agg(max_by_weight("label", "count"))
        .first()[0]
    )
    predicted = coalesce("voted", fallback_label).alias("predicted_sub_category")
    return new_names.join(predictions, "product_name", "left").select(
        "product_name", "actual_sub_category", predicted
    )
