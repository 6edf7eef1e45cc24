"""Exact distinct counts of multiple ID columns at multiple grouping levels."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from orderlake.functions.reshape import stack_named_rows
from orderlake.session import choose_num_partitions

# Maximum number of (group, ID) pairs that one task should hold in memory.
ENTRIES_PER_TASK = 1_000_000

_MIN_ENTRIES_PER_TASK = 50_000


def ids_by_level(
    rows: DataFrame,
    levels: Mapping[str, Sequence[str]],
    ids: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per `grouping_level`, group, `id_column` and `id`, so that plain counts give distinct counts.

    `levels` maps each level to its grouping dimensions; the other dimensions are null. Each measure column is
    aggregated by its function, which must support re-aggregation, such as sum or max. Unlike a cube, this expands
    rows by level only after the shuffles on IDs. AQE cannot anticipate that expansion, so the rows are counted
    up front to give that stage enough tasks.
    """
    dimensions = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    entries = rows.count() * len(ids) * len(levels)
    tasks = max(
        choose_num_partitions(rows.sparkSession, entries, _MIN_ENTRIES_PER_TASK),
        -(-entries // ENTRIES_PER_TASK),
    )
    base_grain = rows.unpivot([*dimensions, *measures], list(ids), "id_column", "id")
    base_grain = (
        base_grain.groupBy(*dimensions, "id_column", "id")
        .agg(*agg_exprs)
        .repartition(tasks, "id_column", "id")
    )
    grouping_sets = {
        level: {name: when(lit(name in cols), col(name)) for name in dimensions}
        for level, cols in levels.items()
    }
    expanded = base_grain.select(
        stack_named_rows("grouping_level", grouping_sets), "id_column", "id", *measures
    )
    return expanded.groupBy("grouping_level", *dimensions, "id_column", "id").agg(
        *agg_exprs
    )
