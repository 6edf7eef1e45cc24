"""Result type returned by jobs that write a layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from orderlake.sources.table import PartitionedTable


@dataclass(frozen=True)
class LayerResult:
    """A job's output table, its schema and the data quality check results.

    A merge into silver can also report the `affected` order and customer IDs.
    """

    table: PartitionedTable
    schema: StructType
    quality: list[Row]
    affected: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.table.read(self.schema)
