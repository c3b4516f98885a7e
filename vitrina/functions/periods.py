"""Period helpers: month starts, as-of defaults and traffic-light comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.text import col
from vitrina.functions.values import value_of


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def as_of_or_latest(df: DataFrame, date_expr: Column, as_of: dt.date | str | None) -> Column:
    """The given as-of date, else the greatest date in ``df``, computed once as a constant."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is not None:
        return F.lit(as_of).cast("date")
    return value_of(df.agg(F.max(date_expr)))


def traffic_light(change_col: Column, base: Column, green: float = 0.05,
                  amber: float = -0.10) -> Column:
    """grey without a base, green at >= +5%, amber at >= -10%, else red."""
    return (F.when(F.coalesce(base, F.lit(0)) == 0, "grey")
            .when(change_col >= green, "green")
            .when(change_col >= amber, "amber")
            .otherwise("red"))


def with_year_before(df: DataFrame, keys: list[str], month_col: str, names: dict[str, str]) -> DataFrame:
    """Adds each ``names`` column's value from the same month a year before (NULL when that month has no row).

    ``df`` holds one row per key and month start.  A range window over a month
    number reads the row exactly twelve months back in the same pass, where a
    self-join would compute ``df`` twice.
    """
    number = F.year(month_col) * 12 + F.month(month_col)
    w = Window.partitionBy(*keys).orderBy(number).rangeBetween(-12, -12)
    return df.select("*", *[F.first(F.col(src)).over(w).alias(dst) for src, dst in names.items()])


def on_days(ts_col: str, first: Column, last: Column) -> Column:
    """``ts_col`` (a timestamp without zone) falls on the days ``first``..``last``.

    Written as a range on the raw column, so with constant bounds the Parquet
    scan skips row groups outside the days instead of reading every row and
    testing its date.
    """
    return ((F.col(ts_col) >= first.cast("timestamp_ntz"))
            & (F.col(ts_col) < F.date_add(last, 1).cast("timestamp_ntz")))


def usual_periods(as_of: Column) -> dict[str, tuple[Column, Column, Column, Column]]:
    """First and last day of each usual reporting period up to ``as_of``, and of the period it is compared with."""
    month, year = F.trunc(as_of, "month"), F.trunc(as_of, "year")

    def back(day: Column, months: int) -> Column:
        return F.add_months(day, -months)

    return {
        "last_7_days": (F.date_sub(as_of, 6), as_of, F.date_sub(as_of, 13), F.date_sub(as_of, 7)),
        "last_month": (back(month, 1), F.date_sub(month, 1), back(month, 2), F.date_sub(back(month, 1), 1)),
        "month_to_date": (month, as_of, back(month, 1), back(as_of, 1)),
        "month_last_year": (month, as_of, back(month, 12), back(as_of, 12)),
        "year_to_date": (year, as_of, back(year, 12), back(as_of, 12)),
    }
