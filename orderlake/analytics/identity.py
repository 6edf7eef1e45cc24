"""Entity resolution for customer accounts.

Accounts that share a blocking key (the `clue` column) are linked to the lowest customer_id with that key rather
than pairwise, so the number of links grows linearly with block size.
"""

import string
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from orderlake.functions.reshape import stack_named_rows
from orderlake.functions.text import normalize_case_and_spaces, is_non_blank, words
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.operators.latest import latest_per_key
from orderlake.sources.scratch import materialize

# Match scores for same-name accounts by type of shared location, and the penalty factor when names differ by a typo.
LOCATION_MATCH_SCORES = {"postal_code": 0.95, "city": 0.8, "market": 0.5}
TYPO_FACTOR = 0.9

# Short names often differ by one letter by chance. At this name length, the score of a typo match is halved.
CHANCE_TYPO_LENGTH = 5


def build_identity_clusters(lines: DataFrame) -> DataFrame:
    """Cluster accounts into connected components linked by matching normalized name and postal code."""
    blocking_key = struct(
        normalize_case_and_spaces("customer_name").alias("name"),
        normalize_case_and_spaces("postal_code").alias("postal_code"),
    )
    variants = (
        lines.filter(is_non_blank("customer_id"))
        .select("customer_id", "customer_name", "postal_code")
        .distinct()
    )
    account_keys = materialize(
        variants.select("customer_id", blocking_key.alias("clue"))
    )
    valid_keys = account_keys.filter("clue.name != '' AND clue.postal_code != ''")
    blocks = valid_keys.groupBy("clue").agg(
        F.min("customer_id").alias("hub"), count("*").alias("holders")
    )
    links = lookup(
        valid_keys,
        materialize(blocks.filter("holders > 1")),
        ["clue"],
        weight="holders",
    )
    clusters = connected_components(links, "customer_id", "hub").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        account_keys.select("customer_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("component_size", lit(1)).alias("cluster_size"),
        )
    )


def find_probable_duplicates(lines: DataFrame) -> DataFrame:
    """Return probable duplicate accounts for review, each linked to a lower `matched_customer_id`.

    Name matching ignores case, accents, punctuation and word order, and allows one deletion, insertion,
    substitution or transposition. The accounts must also share a current or past postal code or city, so customers
    still match after an address change. Sharing only segment and country (`shared_place` 'market') is enough for
    an exact name match, but scores lower the more accounts in that market have the name. Typo matches score lower
    for shorter names. `score` ranks the matches; it is not a calibrated probability.
    """
    shared_keys = _filter_shared_keys(
        _build_blocking_keys(lines), "clue", "customer_id"
    )
    account = struct("customer_id", "is_typo", "name", "customer_name")
    blocks = shared_keys.groupBy("clue").agg(
        F.min(account).alias("hub"), count_distinct("customer_id").alias("accounts")
    )
    links = lookup(
        shared_keys, materialize(blocks), ["clue"], weight="accounts"
    ).filter("customer_id != hub.customer_id")
    rarity_factor = when(
        F.col("shared_place") == "market", 2 / F.col("accounts")
    ).otherwise(1.0)
    typo_factor = TYPO_FACTOR / (1 + (CHANCE_TYPO_LENGTH / F.col("letters")) ** 3)
    same_name = F.col("name") == F.col("hub.name")
    scored_links = links.select(
        "customer_id",
        F.col("hub.customer_id").alias("matched_customer_id"),
        "customer_name",
        F.col("hub.customer_name").alias("matched_customer_name"),
        when(same_name, "same").otherwise("typo").alias("name_match"),
        "shared_place",
        (
            F.col("place_score")
            * rarity_factor
            * when(same_name, 1.0).otherwise(typo_factor)
        ).alias("score"),
    )
    return latest_per_key(
        scored_links, ["customer_id", "matched_customer_id"], ["score"]
    )


def screen_signups(signups: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the best `find_probable_duplicates` match for each signup that matches another new or existing account."""
    match_columns = [
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "city",
        "postal_code",
    ]
    links = materialize(
        find_probable_duplicates(
            signups.select(*match_columns).union(lines.select(*match_columns))
        )
    )
    swapped_columns = (
        "matched_customer_id",
        "customer_id",
        "matched_customer_name",
        "customer_name",
    )
    symmetric_links = links.union(
        links.select(*swapped_columns, *links.columns[len(swapped_columns) :])
    )
    signup_links = lookup(
        symmetric_links,
        signups.select("customer_id").distinct(),
        ["customer_id"],
        "left_semi",
    )
    return latest_per_key(signup_links, ["customer_id"], ["score"])


def _build_blocking_keys(lines: DataFrame) -> DataFrame:
    """Build blocking keys (`clue`) from each account location paired with the name or one of its deletion variants."""
    postal_code = regexp_replace(lower("postal_code"), r"\A[ 0]+|[^\p{L}\p{N}]", "")
    locations = {
        "postal_code": postal_code,
        "city": when(F.col("city") != "", concat_ws("|", "country", "city")),
        "market": concat("country", lit("|"), "segment"),
    }
    scored_locations = {
        kind: {"place": col, "place_score": lit(LOCATION_MATCH_SCORES[kind])}
        for kind, col in locations.items()
    }
    account_records = materialize(
        lines.filter(is_non_blank("customer_id"))
        .select(
            "customer_id", "customer_name", "postal_code", "city", "country", "segment"
        )
        .distinct()
        .withColumns(
            {name: _normalize_name(name) for name in ("city", "country", "segment")}
        )
        .withColumn("spelling", _normalize_name("customer_name"))
    ).filter("spelling != ''")
    deletion_variants = coalesce(
        when(F.col("shared_place") != "market", F.col("typo_forms")), array()
    )
    return (
        lookup(
            account_records,
            _build_deletion_variants(account_records),
            ["spelling"],
            "left",
        )
        .withColumns(
            {
                "name": _hash_sorted_words(F.col("spelling")),
                "letters": length("spelling"),
            }
        )
        .select("*", stack_named_rows("shared_place", scored_locations))
        .filter("place != ''")
        .withColumn("form", explode(array_append(deletion_variants, F.col("name"))))
        .withColumns(
            {
                "clue": xxhash64("shared_place", "place", "form"),
                "is_typo": F.col("form") != F.col("name"),
            }
        )
        .select(
            "clue",
            "customer_id",
            "customer_name",
            "name",
            "letters",
            "is_typo",
            "shared_place",
            "place_score",
        )
    )


def _build_deletion_variants(account_records: DataFrame) -> DataFrame:
    """For each `spelling`, return the hashes of its single-character deletion variants shared with another name.

    Computing these once per distinct name avoids joining the many unmatched variants to the account records.
    """
    spelling = F.col("spelling")
    delete_pos = F.col("dropped")
    variant = when(delete_pos == 0, spelling).otherwise(
        overlay(spelling, lit(""), delete_pos, 1)
    )
    variants = (
        account_records.select(spelling)
        .distinct()
        .withColumn("name", _hash_sorted_words(spelling))
        .withColumn("dropped", explode(sequence(lit(0), length(spelling))))
        .withColumn("form", _hash_sorted_words(variant))
    )
    shared_variants = _filter_shared_keys(variants, "form", "name").filter(
        delete_pos > 0
    )
    return materialize(
        shared_variants.groupBy("spelling").agg(collect_set("form").alias("typo_forms"))
    )


def _filter_shared_keys(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Materialize and return the rows whose `key` occurs with more than one distinct `id_column` value."""
    df = materialize(df)
    id_hash = xxhash64(id_column)
    key_stats = df.groupBy(key).agg(
        (F.min(id_hash) < F.max(id_hash)).alias("is_shared"), count("*").alias("rows")
    )
    return materialize(
        lookup(
            df,
            materialize(key_stats.filter("is_shared")),
            [key],
            "left_semi",
            weight="rows",
        )
    )


def _hash_sorted_words(text: Column) -> Column:
    return xxhash64(sort_array(array_remove(split(text, " "), "")))


def _normalize_name(column: str) -> Column:
    """Lowercase a text column, strip accents and join its words with single spaces."""
    return translate(
        array_join(words(column), " "),
        "".join(_UNACCENT_MAP),
        "".join(_UNACCENT_MAP.values()),
    )


def _build_unaccent_map() -> dict[str, str]:
    """Map accented lowercase Latin letters to ASCII, based on Unicode names of the form "<letter> WITH <mark>"."""
    ascii_by_name = {
        unicodedata.name(letter): letter for letter in string.ascii_lowercase
    }
    base_names = {
        chr(code): unicodedata.name(chr(code)).partition(" WITH ")[0]
        for code in range(0xC0, 0x250)
    }
    return {
        letter: ascii_by_name[base]
        for letter, base in base_names.items()
        if base in ascii_by_name
    }


_UNACCENT_MAP = _build_unaccent_map()
