"""CSV exports of stored layers, for tools that do not read Parquet."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from orderlake.functions.aggregates import total
from orderlake.sources.csv_files import CsvDialect, read_csv, write_csv
from orderlake.sources.datasets import read_dataset
from orderlake.sources.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """Location, format and statistics of a completed CSV export."""

    path: str
    schema: StructType
    dialect: CsvDialect
    row_count: int
    file_count: int
    size_bytes: int
    preview: list[Row]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export back with its original schema."""
        return read_csv(spark, self.path, self.schema, self.dialect)


def export_csv(
    df: DataFrame,
    path: str,
    dialect: CsvDialect = CsvDialect(),
    single_file: bool = False,
    preview_rows: int = 10,
) -> ExportResult:
    """Write `df` as fully quoted CSV to the directory `path`, overwriting any previous export.

    Logs a preview, the shape, the location and the size. The row count is collected during the write.
    """
    observation = Observation()
    try:
        preview = df.take(preview_rows)
        log.info(
            "first %d rows for %s:%s",
            len(preview),
            path,
            "".join(f"\n{row.asDict()}" for row in preview),
        )
        write_csv(
            df.observe(observation, count("*").alias("rows")),
            path,
            dialect,
            single_file,
        )
        folder = Folder(df.sparkSession, path)
        if not folder.holds_data():
            raise FileNotFoundError(f"the export wrote no file to {path}")
    except Exception:
        log.exception("the export to %s failed", path)
        raise
    file_count, size_bytes = folder.files().agg(count("*"), total("length")).first()
    export = ExportResult(
        path,
        df.schema,
        dialect,
        observation.get["rows"],
        file_count,
        size_bytes,
        preview,
    )
    log.info(
        "exported %d rows of %d columns: %s",
        export.row_count,
        len(df.columns),
        ", ".join(df.columns),
    )
    log.info(
        "%s holds %d bytes in %d files", path, export.size_bytes, export.file_count
    )
    return export


def export_layers(
    spark: SparkSession,
    paths: Mapping[str, str],
    export_root: str,
    dialect: CsvDialect = CsvDialect(),
    single_file: bool = False,
    preview_rows: int = 10,
) -> dict[str, ExportResult]:
    """Export each layer in `paths` to a `<layer>.csv` directory under `export_root`, stopping at the first failure."""
    root = Folder(spark, export_root)
    return {
        layer: export_csv(
            read_dataset(spark, path),
            root.child(f"{layer}.csv"),
            dialect,
            single_file,
            preview_rows,
        )
        for layer, path in paths.items()
    }


def measure_exports(
    spark: SparkSession, exports: Mapping[str, ExportResult]
) -> DataFrame:
    """Read each export back and count its rows and columns, to confirm that no records were lost or split."""
    count_dfs = []
    for layer, export in exports.items():
        csv_df = read_csv(spark, export.path, dialect=export.dialect)
        column_count = lit(len(csv_df.columns)).alias("column_count")
        count_dfs.append(
            csv_df.agg(
                lit(layer).alias("layer"), count("*").alias("row_count"), column_count
            )
        )
    return reduce(DataFrame.unionByName, count_dfs)


def sample_orders(
    lines_df: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the orders and return all of their lines.

    Orders are selected by a hash of order_id and the seed, so the sample needs no shuffle, is deterministic,
    and is a superset of the sample for any smaller fraction.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    scaled_hash = shiftrightunsigned(xxhash64(lit(seed), "order_id"), 11) / float(2**53)
    return lines_df.filter(col("order_id").isNotNull() & (scaled_hash < fraction))
