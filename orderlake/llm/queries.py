"""End-to-end queries that run each corpus operator with its production settings on a directory of table snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
)

from orderlake.llm.decontamination import build_contamination_report
from orderlake.llm.documents import read_documents
from orderlake.llm.exact_repeats import remove_duplicate_substrings
from orderlake.llm.fuzzy_passages import find_shared_passages
from orderlake.llm.language_id import LanguageProfiles, identify_languages
from orderlake.llm.length_histogram import length_histogram
from orderlake.llm.maxent import MaxEntModel
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from orderlake.llm.simhash import near_duplicate_components
from orderlake.llm.token_shards import TokenShards
from orderlake.llm.tokenizer import Encoding, encoded_lengths
from orderlake.sources.datasets import read_snapshot
from orderlake.sources.scratch import create_scratch_folder

END_ID = 1


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=7)
    model = MaxEntModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.lexicon.n_tokens).cast("long").alias("train_tokens")
    columns = (
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
    return model.score(docs).select("doc_id", *columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    return build_contamination_report(
        read_documents(spark, data_dir), read_snapshot(spark, data_dir, "benchmark")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on four of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    predictions = identify_languages(docs, LanguageProfiles.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document removal counts and a hash of the remaining text."""
    summary_cols = size("spans").cast("long").alias("n_spans"), sha2("kept", 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", *summary_cols
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training sequence with its token ids, batch id and row within the batch."""
    return pack_documents(read_documents(spark, data_dir), Encoding.load(end_id=END_ID))


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as shards, and read back every document's position, length and checksum."""
    path = create_scratch_folder(spark, "tokens").path
    stored_docs = TokenShards.write(
        read_documents(spark, data_dir), path, Encoding.load(end_id=END_ID)
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def fuzzy_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that nearly match earlier documents and return removal counts and a hash of the remaining text."""
    return find_shared_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        size("passages").cast("long").alias("n_passages"),
        sort_array(array_distinct("passages.source_id")).alias("source_doc_ids"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = near_duplicate_components(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def learned_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    docs = read_documents(spark, data_dir)
    classified = apply_quality_rules(
        docs, learn_quality_rules(docs, read_snapshot(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals and each length's quantile and effect as a context limit."""
    return length_histogram(
        encoded_lengths(read_documents(spark, data_dir), Encoding.load(end_id=END_ID))
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
