"""Daily operations: demand, orders and invoicing lined up per site and day.

Each source is reduced to the (site, day) grain first — traffic after its
latest-extraction rule, orders after the line and order collapse, till lines
after the receipt-prefix site rule — and only then full-joined, so the joins
run on a few rows per site-day whatever the input size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.numbers import TAX_FACTOR, change, ratio
from vitrina.functions.periods import as_of_or_latest
from vitrina.functions.values import value_of
from vitrina.operators import orders as O
from vitrina.operators import sales as S
from vitrina.operators import traffic as T
from vitrina.operators.quality import tag_periods

COUNTS = ["paid_orders", "cancelled_orders", "pending_orders"]


def z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def pct(num, den):
    return F.round(ratio(num, den) * 100, 2)


def daily_operations(traffic: DataFrame, rows: DataFrame, pos: DataFrame,
                     prefixes: dict | None = None) -> DataFrame:
    """One row per site-day present in any source; an absent source leaves its columns NULL."""
    demand = T.traffic_by_site_day(T.current_traffic(traffic))
    orders = O.order_day_summary(O.orders_from_rows(rows))
    invoiced = S.pos_site_day(pos, prefixes)
    joined = demand.join(orders, ["site", "date"], "full").join(invoiced, ["site", "date"], "full")
    return joined.select(
        "site", "date", "sessions", "purchases", "paid_orders", "paid_sales", "cancelled_orders",
        "cancelled_sales", "pending_orders", "pos_net",
        ratio("purchases", "sessions", 6).alias("cr"),
        ratio(F.col("cancelled_orders"), F.col("paid_orders") + F.col("cancelled_orders"), 6)
        .alias("cancel_rate"),
        ratio(F.col("pos_net"), F.col("paid_sales").cast("double") / TAX_FACTOR, 6).alias("invoiced_ratio"))


def latest_activity_date(traffic: DataFrame, rows: DataFrame, pos: DataFrame):
    """Greatest day present in any source of daily operations, read from the date columns only.

    Equals the greatest date of ``daily_operations`` without computing it, so a
    report over its last days scans three narrow columns instead of running
    the whole daily plan twice.
    """
    days = (traffic.select(F.col("date").alias("d"))
            .unionByName(rows.select(F.to_date("created").alias("d")))
            .unionByName(pos.filter(S.pos_site().isNotNull()).select(F.to_date("sale_time").alias("d"))))
    return value_of(days.agg(F.max("d")))


def operations_funnel(daily: DataFrame, start: dt.date | str | None = None,
                      end=None, days: int = 30) -> DataFrame:
    """Re-sum daily operations per site over [start, end] with rates as percentages."""
    last = as_of_or_latest(daily, F.col("date"), end)
    first = F.lit(start).cast("date") if start else F.date_sub(last, days - 1)
    window = daily.filter((F.col("date") >= first) & (F.col("date") <= last))
    agg = window.groupBy("site").agg(
        F.sum(z("sessions")).alias("sessions"), F.sum(z("purchases")).alias("purchases"),
        F.sum(z("paid_orders")).alias("paid_orders"), F.sum(z("paid_sales")).alias("paid_sales"),
        F.sum(z("cancelled_orders")).alias("cancelled_orders"), F.sum(z("pos_net")).alias("pos_net"))
    return agg.select(
        "site", "sessions", "purchases", "paid_orders",
        F.col("paid_sales").cast("decimal(28,2)").alias("paid_sales"), "cancelled_orders",
        F.col("pos_net").cast("decimal(28,2)").alias("pos_net"),
        pct("purchases", "sessions").alias("cr_pct"),
        pct(F.col("cancelled_orders"), F.col("paid_orders") + F.col("cancelled_orders")).alias("cancel_pct"),
        pct(F.col("pos_net"), F.col("paid_sales").cast("double") / TAX_FACTOR).alias("invoiced_pct"))


def operations_trend(orders: DataFrame, current_traffic: DataFrame, as_of: dt.date | str | None = None,
                     days: int = 30) -> DataFrame:
    """Paid orders, their units and sessions per day from ``days`` days before ``as_of`` to it, all sites together.

    A date without orders has NULL orders and units, one without traffic NULL sessions.
    """
    day = F.to_date("created")
    last = as_of_or_latest(orders, day, as_of)

    def recent(date):
        return date.between(F.date_sub(last, days), last)

    sold = orders.filter(recent(day)).groupBy(day.alias("date")).agg(
        F.count(F.when(F.col("paid"), 1)).alias("paid_orders"),
        F.sum(F.when(F.col("paid"), F.coalesce("units", F.lit(0))).otherwise(0)).cast("decimal(28,2)").alias("units"))
    visits = current_traffic.filter(recent(F.col("date"))).groupBy("date").agg(F.sum("sessions").alias("sessions"))
    return sold.join(visits, "date", "full")


def period_overview(daily: DataFrame, as_of: Column) -> DataFrame:
    """Traffic, orders and sales of each site over the usual periods, beside the periods they are compared with."""
    measures = {"sessions": ("sessions", "double"), "purchases": ("purchases", "double"), "orders": ("paid_orders", "long"),
                "sales": ("paid_sales", "decimal(28,2)")}

    def sums(prefix: str, kept: Column) -> list[Column]:
        return [F.sum(F.when(kept, z(source)).otherwise(0)).cast(kind).alias(prefix + name) for name, (source, kind) in measures.items()]

    current = F.col("is_current")
    per = tag_periods(daily, "date", as_of).groupBy("period", "site").agg(*sums("", current), *sums("prev_", ~current))
    return per.withColumn("conversion", ratio("purchases", "sessions")).withColumn("sales_change", change("sales", "prev_sales"))
