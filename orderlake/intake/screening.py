"""Validate bronze input from feeds whose files vary in schema and may be malformed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderlake.intake.headers import validate_files
from orderlake.intake.records import combine_files, with_error_reason
from orderlake.schema import LINE_FIELDS
from orderlake.sources.deliveries import with_typed_key
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def filter_loadable_records(
    files: DataFrame, records: DataFrame, text_keys: bool = False
) -> DataFrame:
    """Return the structurally valid records of the files accepted for bronze, each with its file's `loaded_at`.

    Rejected files and malformed records are skipped without failing the load, and their counts are logged. With
    `text_keys`, keys are typed as in any other delivery; otherwise non-integer keys become null.
    """
    file_statuses = materialize(validate_files(files, records))
    accepted_files = materialize(
        files.join(file_statuses.filter("verdict = 'accepted'"), "file_id", "left_semi")
    )
    valid_records = (
        with_error_reason(accepted_files, records)
        .filter("reason IS NULL")
        .select(*records.columns)
    )
    order_lines = materialize(
        combine_files(
            accepted_files,
            valid_records,
            LINE_FIELDS,
            ("file_path", "loaded_at"),
            text_keys=text_keys,
        )
    )
    for status, file_count, record_count in (
        file_statuses.groupBy("verdict")
        .agg(count("*"), F.sum("record_count"))
        .collect()
    ):
        if status != "accepted":
            log.warning(
                "refused %d files with %d records: %s", file_count, record_count, status
            )
        elif malformed_count := record_count - order_lines.count():
            log.warning(
                "left out %d broken records of the %d in accepted files",
                malformed_count,
                record_count,
            )
    return with_typed_key(order_lines)
