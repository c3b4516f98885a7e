"""Ratios, rounding and money helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import col

# Peruvian sales tax: net = gross / TAX_FACTOR.
TAX_FACTOR = 1.18
# Estimated profit share of net sales when no till margin is known: 1 - 0.575 * 1.18.
DEFAULT_PROFIT_RATE = 0.3215


def ratio(num: str | Column, den: str | Column, digits: int | None = None,
          zero: Column | float | None = None) -> Column:
    """num / den as double; NULL (or ``zero``) when den is NULL or 0."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    value = F.when(d != 0, n / d)
    if zero is not None:
        value = F.coalesce(value, F.lit(zero) if not isinstance(zero, Column) else zero)
    return F.round(value, digits) if digits is not None else value


def change(current: str | Column, previous: str | Column, digits: int | None = None) -> Column:
    """current / previous - 1; NULL without a base."""
    p = col(previous).cast("double")
    value = F.when(p != 0, col(current).cast("double") / p - 1)
    return F.round(value, digits) if digits is not None else value


def net_of_tax(gross: str | Column) -> Column:
    return col(gross).cast("double") / TAX_FACTOR


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def to_cents(c: str | Column) -> Column:
    """Money to whole cents as a long."""
    return F.round(col(c).cast("decimal(20,2)") * 100).cast("long")


def from_cents(c: str | Column) -> Column:
    return (col(c).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
