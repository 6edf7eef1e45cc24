"""Build training batches from raw documents: language filtering, deduplication, decontamination and packing.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of `docs`. `data_dir` is a directory containing the `documents` and `benchmark` table snapshots.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.documents import read_documents
from orderlake.llm.fuzzy_passages import remove_shared_passages
from orderlake.llm.language_id import LanguageProfiles, filter_by_language_score
from orderlake.llm.packing import pack_documents
from orderlake.llm.queries import END_ID
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.tokenizer import Encoding
from orderlake.sources.datasets import read_snapshot
from orderlake.sources.scratch import materialize_result


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the `lang` column.

    Rows with a null `lang` are scored like any other. If `lang` is null in every row, there are no language
    profiles and all rows are dropped.
    """
    return filter_by_language_score(docs, LanguageProfiles.fit(docs))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first row of each near-duplicate cluster.

    Exact duplicates share a cluster, and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. Drop a row only if all its words are removed."""
    return remove_shared_passages(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_snapshot(spark, data_dir, "benchmark"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into batches of sequences. Null or empty text yields only the end token."""
    return pack_documents(docs, Encoding.load(end_id=END_ID))


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("substring_dedup", remove_duplicate_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory.

    A stage's other intermediate data is released before the next stage starts.
    """
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir))
    return docs
