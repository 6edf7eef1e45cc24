"""Read and write fully quoted CSV that round-trips without data loss."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.folders import Folder

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
ROWS_PER_FILE = 500_000

# Quotes are escaped by doubling. Without the second option, the reader drops NUL characters next to a quote.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class CsvDialect:
    """UTF-8 CSV in which every field is quoted and quotes are escaped by doubling.

    Nulls and empty strings are written identically unless a `null_marker` is given.
    """

    header: bool = True
    delimiter: str = ","
    null_marker: str = ""

    def options(self) -> dict[str, str | bool]:
        """Return the options that Spark's CSV writer and reader must share."""
        return {
            "header": self.header,
            "sep": self.delimiter,
            "nullValue": self.null_marker,
            **DOUBLED_QUOTES,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        }


def write_csv(
    df: DataFrame,
    path: str,
    dialect: CsvDialect = CsvDialect(),
    single_file: bool = False,
) -> None:
    """Write `df` to the folder `path`, overwriting any previous CSV output.

    `single_file` repartitions all rows into one write task. It is meant for small extracts.
    """
    Folder(df.sparkSession, path).require_only("part-*.csv")
    writer = df.repartition(1).write if single_file else df.write
    rows_per_file = 0 if single_file else ROWS_PER_FILE
    writer.options(
        **dialect.options(), quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(path, mode="overwrite")


def append_csv(df: DataFrame, path: str, dialect: CsvDialect = CsvDialect()) -> None:
    """Append `df` to the folder `path` as new files."""
    df.write.options(
        **dialect.options(), quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, mode="append")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read CSV files written in `dialect`. Without a `schema`, all columns are strings."""
    return spark.read.options(**dialect.options(), multiLine=True).csv(
        path, schema=schema
    )
