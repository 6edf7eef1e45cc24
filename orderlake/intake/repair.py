"""Recover order lines from records with malformed quoting or unquoted commas.

A malformed record is split into tokens using lenient rules. More tokens than columns means that some commas belong
inside a value. A model of each column's token shapes is fitted on the valid records, and the most likely alignment of
tokens to columns identifies those commas. Processing is linear in record length and runs entirely in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from orderlake.functions.csv_text import QUOTED_FIELD, split_fields
from orderlake.functions.text import concat_matching_names
from orderlake.intake.records import (
    EXPECTED_COLUMNS,
    column_positions,
    extract_typed_fields,
    with_error_reason,
)
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

# A token is a correctly quoted field, text from a quote to the first quote before a comma, or text up to a comma.
_TOKEN_PATTERN = rf'(?s)({QUOTED_FIELD}|"(?:[^",]++|,(?!")|"(?!,))*+"|[^,]*+),'

# Log-likelihoods of a token shape never observed in a column, and of a surplus field after the last column.
_UNSEEN_LOG_LIKELIHOOD = -14.0
_SURPLUS_LOG_LIKELIHOOD = -9.0


def repair_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Recover an order line from each record with bad quoting or too many fields, keeping its `reason` and raw text.

    `repairs` lists the fixes applied: 'requoted', 'rejoined', 'dropped_surplus' or 'cut_short'. A truncated record
    keeps its leading fields, drops the last, partial field, and has `is_complete` set to false.
    """
    validated = with_error_reason(files, records)
    malformed = validated.filter(col("reason").isin("bad_quoting", "too_many_fields"))
    malformed = materialize(
        malformed.withColumn("pieces", _tokenize_record(col("record_text")))
    )
    column_count = col("expected_fields")
    tokens = col("pieces")
    starts = col("starts")
    aligned = _align_tokens_to_columns(
        malformed.filter(size(tokens) > column_count),
        _fit_shape_model(validated.filter("reason IS NULL")),
    )

    is_complete = size(tokens) >= column_count
    fallback_fields = when(is_complete, tokens).otherwise(
        F.slice(tokens, 1, size(tokens) - 1)
    )
    repair_conditions = {
        "requoted": col("reason") == "bad_quoting",
        "rejoined": coalesce(get(starts, column_count), size(tokens)) > column_count,
        "dropped_surplus": array_size(starts) > column_count,
        "cut_short": ~is_complete,
    }
    status_cols = concat_matching_names(repair_conditions).alias(
        "repairs"
    ), is_complete.alias("is_complete")
    return (
        malformed.join(aligned, "record_id", "left")
        .withColumn("fields", coalesce(_rejoin_tokens(tokens, starts), fallback_fields))
        .withColumn("positions", column_positions(EXPECTED_COLUMNS))
        .select(
            "record_id",
            "file_id",
            "reason",
            *status_cols,
            *extract_typed_fields(EXPECTED_COLUMNS),
            "record_text",
        )
    )


def _tokenize_record(record: Column) -> Column:
    def unquote(token: Column) -> Column:
        stripped = regexp_replace(token, r'\A"|"\z', "")
        return when(
            token.startswith('"'), regexp_replace(stripped, r'["\\]"', '"')
        ).otherwise(token)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_TOKEN_PATTERN), 1), unquote
    )


def _token_shape(token: Column) -> Column:
    """Return a token's shape: runs of words become `a` and runs of digits `9`, so ` 21 cm` becomes ` 9 a`."""
    return regexp_replace(
        regexp_replace(token, r"\p{L}++(?: \p{L}++)*+", "a"), "[0-9]++", "9"
    )


def _fit_shape_model(valid_records: DataFrame) -> DataFrame:
    """Estimate each shape's per-column log-likelihood as a value's first (`opens`) or later (`continues`) token."""
    values = valid_records.select(
        inline(arrays_zip("names", split_fields(col("record_text"))))
    ).toDF("name", "value")
    role_conditions = {"opens": col("index") == 0, "continues": col("index") > 0}
    shape_counts = materialize(
        values.select("name", posexplode(split("value", ",")).alias("index", "piece"))
        .groupBy("name", _token_shape(col("piece")).alias("shape"))
        .agg(
            *(
                count_if(condition).alias(role)
                for role, condition in role_conditions.items()
            )
        )
    )
    column_totals = shape_counts.groupBy("name").agg(F.sum("opens").alias("values"))
    log_likelihood = struct(
        *(log(col(role) / col("values")).alias(role) for role in ("opens", "continues"))
    )
    likelihoods_by_column = map_from_entries(
        collect_list(struct("name", log_likelihood))
    )
    grouped_by_shape = lookup(shape_counts, column_totals, ["name"]).groupBy("shape")
    return materialize(grouped_by_shape.agg(likelihoods_by_column.alias("likelihoods")))


def _align_tokens_to_columns(
    overlong_records: DataFrame, shape_model: DataFrame
) -> DataFrame:
    """For each record, return the index of each column's first token, followed by the start index of any surplus."""
    tokens = overlong_records.select(
        "record_id", "names", posexplode("pieces").alias("index", "piece")
    )
    scored = lookup(
        tokens.withColumn("shape", _token_shape(col("piece"))),
        shape_model,
        ["shape"],
        "left",
    )

    def score_columns(role: str, surplus_score: float) -> Column:
        min_score = lit(_UNSEEN_LOG_LIKELIHOOD)
        scores = transform(
            "names",
            lambda name: greatest(try_element_at("likelihoods", name)[role], min_score),
        )
        return array_append(scores, surplus_score).alias(role)

    step = struct(
        "index",
        score_columns("opens", _SURPLUS_LOG_LIKELIHOOD),
        score_columns("continues", _UNSEEN_LOG_LIKELIHOOD),
    )
    steps = scored.groupBy("record_id").agg(
        sort_array(collect_list(step)).alias("steps")
    )
    return steps.select(
        "record_id", _viterbi_column_starts(col("steps")).alias("starts")
    )


def _viterbi_column_starts(steps: Column) -> Column:
    """Find column start indices with Viterbi decoding: each token starts the next column or continues the current one.

    Entry i of the state is the best path so far that has started i columns.
    """

    def make_path(score: Column, starts: Column) -> Column:
        return struct(score.alias("score"), starts.alias("starts"))

    empty_starts = array().cast("array<int>")
    unreachable = make_path(lit(float("-inf")), empty_starts)

    def update_state(state: Column, step: Column) -> Column:
        def select_best_path(start_score: Column, column_index: Column) -> Column:
            previous = get(state, column_index)
            current = get(state, column_index + 1)
            return greatest(
                make_path(
                    previous["score"] + start_score,
                    array_append(previous["starts"], step["index"]),
                ),
                make_path(
                    current["score"] + get(step["continues"], column_index),
                    current["starts"],
                ),
            )

        return concat(array(unreachable), transform(step["opens"], select_best_path))

    initial_state = concat(
        array(make_path(lit(0.0), empty_starts)),
        array_repeat(unreachable, size(steps[0]["opens"])),
    )
    initial_state = initial_state.cast(
        "array<struct<score: double, starts: array<int>>>"
    )
    return aggregate(
        steps,
        initial_state,
        update_state,
        lambda state: array_max(F.slice(state, -2, 2))["starts"],
    )


def _rejoin_tokens(tokens: Column, starts: Column) -> Column:
    def build_field(start: Column, column_index: Column) -> Column:
        end = coalesce(get(starts, column_index + 1), size(tokens))
        return array_join(F.slice(tokens, start + 1, end - start), ",")

    return transform(starts, build_field)
