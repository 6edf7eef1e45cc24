"""A quality filter that combines two fixed rules with a decision list learned from labelled documents.

The decision list is fitted on a bounded sample and applied as one conditional expression, so classifying a corpus
takes a single scan with no Python UDFs and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64

from orderlake.llm.decision_list import DecisionList
from orderlake.llm.documents import select_and_cast, select_id_and_text
from orderlake.llm.text_statistics import RATIOS, with_statistics

FEATURES = [*RATIOS, "n_words"]


@dataclass(frozen=True)
class BaseRules:
    """Fixed rules that reject texts with fewer than `min_words` words or over `max_repeated_percent` repeated words."""

    min_words: int = 50
    max_repeated_percent: int = 50

    def failed(self) -> Column:
        """Return a predicate over the `with_statistics` columns that is true when a text fails either rule."""
        word_count = col("n_words")
        return (word_count < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeated_percent * word_count
        )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rules: BaseRules = BaseRules(),
    max_examples: int = 20_000,
) -> DecisionList:
    """Learn rules that reject documents with `quality` 0 in `labels`, using at most `max_examples` labelled documents.

    Examples are sampled by a hash of `doc_id`. Those that fail the base rules are excluded, since the decision list is
    never applied to them. Labels with a null id or quality are ignored, and the lowest quality is used when an id has
    several labels. Unless both classes are present, the decision list is empty and rejects nothing.
    """
    sample_key = xxhash64("doc_id")
    valid_labels = select_and_cast(labels, doc_id="long", quality="int").dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    stats = with_statistics(select_id_and_text(docs).join(broadcast(sample), "doc_id"))
    examples = stats.filter(~base_rules.failed()).select("doc_id", "quality", *FEATURES)
    rows = examples.orderBy(sample_key, *FEATURES).limit(max_examples).collect()
    _, quality, *features = np.array(rows, float).reshape(-1, len(examples.columns)).T
    return DecisionList.learn(dict(zip(FEATURES, features)), quality == 0)


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Return each row's `doc_id`, `with_statistics` columns, `base_failed` flag, rejecting `rule` and `kept` flag.

    A text is kept if it passes the base rules and matches no learned rule. Null and empty texts fail the base rules.
    """
    result_cols = {
        "base_failed": base_rules.failed(),
        "rule": when(~base_rules.failed(), rules.first_match()),
    }
    classified = with_statistics(select_id_and_text(docs)).withColumns(result_cols)
    return classified.withColumn("kept", ~col("base_failed") & col("rule").isNull())
