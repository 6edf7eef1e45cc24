"""I/O for datasets that need no declared layout: snapshots, plain Parquet outputs and user-supplied paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.schema import DAY_PARTITION_COLUMNS
from orderlake.session import conf_defaults
from orderlake.sources.csv_files import DOUBLED_QUOTES
from orderlake.sources.folders import Folder
from orderlake.sources.table import require_no_pending_rewrites


def get_snapshot_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a folder of table snapshots."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_snapshot(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a folder of table snapshots."""
    return spark.read.parquet(get_snapshot_path(data_dir, table_name))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a path ending in `.csv` as CSV with a header and string columns, and any other path as Parquet.

    Partition values stay strings, so that a segment `007` does not become 7. Only the date partition columns are
    cast to integers. Raises an error if the table has a pending rewrite.
    """
    if path.rstrip("/").endswith(".csv"):
        return spark.read.csv(path, header=True, multiLine=True, **DOUBLED_QUOTES)
    require_no_pending_rewrites(spark, path)
    with conf_defaults(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        df = spark.read.parquet(path, mergeSchema=True)
    target_types = {name: "string" for name, dtype in df.dtypes if dtype == "void"}
    target_types |= {
        name: "int"
        for name, dtype in df.dtypes
        if name in DAY_PARTITION_COLUMNS and dtype in ("void", "string")
    }
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in target_types.items()}
    )


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as unpartitioned Parquet, overwriting any previous output, and read it back."""
    Folder(df.sparkSession, path).require_only("part-*.parquet")
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)
