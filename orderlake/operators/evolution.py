"""Schema evolution by column name."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    AtomicType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# In each chain a type may be widened to any later one.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType(), DoubleType()),
    (FloatType(), DoubleType()),
)
_TIMESTAMPS = (TimestampType(), TimestampNTZType())


class SchemaConflictError(TypeError):
    """Raised when an incoming column's type is incompatible with the stored type."""


@dataclass(frozen=True)
class ColumnTypeChange:
    """A column whose stored and incoming types differ, and its type after the merge."""

    name: str
    stored: DataType
    incoming: DataType
    merged: DataType

    def __str__(self) -> str:
        stored, incoming, merged = (
            dtype.simpleString() for dtype in (self.stored, self.incoming, self.merged)
        )
        return f"{self.name} (stored {stored}, delivered {incoming}, kept as {merged})"


@dataclass(frozen=True)
class SchemaChange:
    """The differences between an incoming schema and the table's schema."""

    added: tuple[str, ...] = ()
    absent: tuple[str, ...] = ()
    retyped: tuple[ColumnTypeChange, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.added or self.absent or self.retyped)

    def __str__(self) -> str:
        groups = {"added": self.added, "absent": self.absent, "retyped": self.retyped}
        return "; ".join(
            f"{label}: {', '.join(map(str, group)) or 'none'}"
            for label, group in groups.items()
        )

    @property
    def widens_table(self) -> bool:
        """Whether a stored column changes type. Parquet cannot mix types, so this requires rewriting every file."""
        return any(change.merged != change.stored for change in self.retyped)

    def apply(self, df: DataFrame) -> DataFrame:
        """Cast the retyped columns of the stored or incoming data to their merged types."""
        return df.withColumns(
            {
                change.name: col(change.name).cast(change.merged)
                for change in self.retyped
            }
        )


def compare_schemas(
    stored: StructType, incoming: StructType, keys: Collection[str] = ()
) -> SchemaChange:
    """Compare columns by name, rejecting type changes that a union would silently coerce or fail on at runtime.

    `keys` are only used in comparisons, so integral key columns may also be widened to string.
    """
    old = {field.name: field.dataType for field in stored}
    new = {field.name: field.dataType for field in incoming}
    return SchemaChange(
        added=tuple(name for name in new if name not in old),
        absent=tuple(name for name in old if name not in new),
        retyped=tuple(
            ColumnTypeChange(
                name,
                old[name],
                new[name],
                _merged_type(name, old[name], new[name], name in keys),
            )
            for name in old
            if name in new and old[name].simpleString() != new[name].simpleString()
        ),
    )


def cast_to_stored_schema(df: DataFrame, stored: StructType) -> DataFrame:
    """Cast columns to their stored types so that new files are compatible with the existing ones."""
    change = compare_schemas(stored, df.schema)
    if change.widens_table:
        raise SchemaConflictError(f"only a merge can widen stored columns; {change}")
    return change.apply(df)


def _merged_type(
    name: str, stored: DataType, incoming: DataType, is_key: bool
) -> DataType:
    if is_key and isinstance(stored, IntegralType) and incoming == StringType():
        return incoming
    casts_to_string = stored == StringType() and isinstance(incoming, AtomicType)
    if (
        casts_to_string
        or incoming == NullType()
        or (stored in _TIMESTAMPS and incoming in _TIMESTAMPS)
    ):
        return stored
    for chain in _WIDENING_CHAINS:
        if stored in chain and incoming in chain:
            return max(stored, incoming, key=chain.index)
    raise SchemaConflictError(
        f"{name} is stored as {stored.simpleString()} but delivered as {incoming.simpleString()}"
    )
