"""Exact distinct counts over several trailing windows at once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderlake.schema import REFERENCE_DATE

# Maps each trailing window's column suffix to its lookback in days from the reference date.
WINDOW_DAYS = {"last_month": 30, "last_6_months": 180, "last_12_months": 365}
ALL_TIME = "all_time"


@dataclass(frozen=True)
class RecencyWindows:
    """Trailing windows that start a given number of days before a reference date. Bounds are inclusive.

    Dates after the reference date count in every window unless `bounded` is set. The all-time window includes
    all dates and nulls.
    """

    reference_date: date = REFERENCE_DATE
    days: Mapping[str, int] = field(default_factory=WINDOW_DAYS.copy)
    bounded: bool = False

    def columns(self, prefix: str) -> list[str]:
        """Return the count column names, from the shortest window to all time."""
        return [f"{prefix}_{suffix}" for suffix in (*self.days, ALL_TIME)]

    def countable(self, day: Column) -> Column:
        """Return the date, or null if `bounded` is set and the date is after the reference date."""
        return when(day <= self.reference_date, day) if self.bounded else day

    def membership(self, day: Column, prefix: str) -> dict[str, Column]:
        """Map each count column name to a predicate that checks whether the date is in its window."""
        starts = [
            self.reference_date - timedelta(days=lookback)
            for lookback in self.days.values()
        ]
        return dict(
            zip(
                self.columns(prefix),
                (*(self.countable(day) >= start for start in starts), lit(True)),
            )
        )


def count_distinct_by_recency(
    df: DataFrame,
    group_by: Sequence[str],
    id_col: str,
    date_col: str,
    prefix: str,
    windows: RecencyWindows,
) -> DataFrame:
    """Count the distinct non-null values of `id_col` per group in each window.

    The windows are nested, so an ID's latest date determines its membership in all of them. Aggregating to that
    date first avoids the fourfold row expansion of four distinct counts, and distributes a skewed group by ID.
    """
    last_seen = df.groupBy(*group_by, id_col).agg(
        F.max(windows.countable(col(date_col))).alias(date_col)
    )
    predicates = windows.membership(col(date_col), prefix)
    return last_seen.groupBy(*group_by).agg(
        *(count(when(p, col(id_col))).alias(n) for n, p in predicates.items())
    )
