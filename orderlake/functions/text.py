"""String predicates, silver text standardisation and customer name splitting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    to_json,
    trim,
    unhex,
    upper,
    when,
)

# Silver text standardisation rules: the columns to trim, the columns to upper-case,
# and the separators that are each replaced with a space in every string column.
TRIMMED_FIELDS = (
    "country",
    "state",
    "city",
    "segment",
    "category",
    "sub_category",
    "product_name",
)
UPPER_CASE_FIELDS = ("country",)
_SEPARATOR_CHARACTERS = "\n\r\t,"
SEPARATORS = f"[{_SEPARATOR_CHARACTERS}]"


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string matches `pattern`. Unlike a `$` anchor, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def is_non_blank(text: Column | str) -> Column:
    """Check that the string contains a non-space character. Null input returns null."""
    return trim(text) != ""


def normalize_case_and_spaces(text: Column | str) -> Column:
    """Lower-case and trim the text and collapse repeated spaces, so that spellings can be compared."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def words(text: Column | str) -> Column:
    """Tokenise the text into lower-case sequences of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def standardise_text(text: Column, column_name: str) -> Column:
    """Apply the silver text standardisation rules for `column_name`.

    Separators are replaced after trimming, so a leading tab becomes a leading space.
    """
    if column_name in TRIMMED_FIELDS:
        text = trim(text)
    if column_name in UPPER_CASE_FIELDS:
        text = upper(text)
    for separator in _SEPARATOR_CHARACTERS:
        text = replace(text, lit(separator), lit(" "))
    return make_valid_utf8(text)


def split_full_name(full_name: Column | str) -> tuple[Column, Column, Column]:
    """Split a name on its first two spaces into first name, last name and remainder. Missing parts are null."""
    name_parts = split(full_name, " ", 3)
    return get(name_parts, 0), get(name_parts, 1), get(name_parts, 2)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def hash_columns(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 of column names and values for comparing wide rows. Null and empty strings differ."""
    return unhex(sha2(to_json(struct(*columns)), 256))
