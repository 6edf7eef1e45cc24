"""Small test corpora. All words, languages and noise in them are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import get_physical_plan

SYLLABLES = {
    "north": "kal rik sko tun vek dro hal gry".split(),
    "south": "ma li ño ra que bu é sia".split(),
    "east": "жи ра ку ло не ща по ту".split(),
}

# Names that collide with the operators' own columns, plus some that need care in column references.
CONFLICTING_COLUMN_NAMES = "doc digest score lang_pred group words seed count n_tokens rank passages TEXT _0 a.b".split()


def generate_text(seed: object, num_words: int, lang: str = "north") -> str:
    """Generate `num_words` words of two to four syllables each, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


# Covers nulls in every column, texts without words, a very long text, a duplicate row and a duplicate ID. Sorted by ID.
EDGE_CASE_ROWS = [
    (-5, "One two", "north"),
    (0, None, "north"),
    (1, "", None),
    (2, " \t\r\n\x0b\x0c", "south"),
    (3, "12 + 34 = $46!", "east"),
    (
        4,
        f"ÉCOLE école x\x00y 😀 it's done, a.b\n\n{generate_text(4, 70, 'south')}\n",
        "south",
    ),
    (5, generate_text(5, 30_000), "north"),
    (6, generate_text(6, 80, "east"), "east"),
    (6, generate_text(6, 80, "east"), "east"),
    (7, generate_text(7, 60), "north"),
    (7, generate_text(8, 60), None),
    (8, "w" * 5_000, "north"),
    (2**40, "la " * 300, "south"),
    (None, generate_text(9, 90), "north"),
    (None, None, None),
]
ODD_IDS, ODD_TEXTS, _ = map(list, zip(*EDGE_CASE_ROWS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `EDGE_CASE_ROWS` with an extra column for each name in `CONFLICTING_COLUMN_NAMES`."""
    df = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id bigint, text string, lang string"
    ).coalesce(2)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return any(node in get_physical_plan(df) for node in ("Python", "Arrow", "Pandas"))
