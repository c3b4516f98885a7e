"""Delivery lead times per courier and zone, and complaint-book cleaning.

Lead-time records repeat for some orders; every job first keeps one record
per order (the latest delivery), then windows by creation date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.periods import as_of_or_latest
from vitrina.functions.text import clean, unaccent
from vitrina.functions.values import value_of

NO_COURIER = "SIN COURIER"
YES_WORDS = ("si", "yes", "true", "1")
NO_WORDS = ("no", "false", "0")


def dedupe_lead_times(lead_times: DataFrame) -> DataFrame:
    """One record per trimmed order id: greatest delivery_at (NULL lowest), then greatest dias_lead."""
    w = Window.partitionBy("order_id").orderBy(F.col("delivery_at").desc_nulls_last(),
                                               F.col("dias_lead").desc_nulls_last())
    return (lead_times.withColumn("order_id", F.trim("order_id"))
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn"))


def lead_time_window(lead_times: DataFrame, as_of: dt.date | str | None = None, days: int = 120):
    """(window condition, as-of column) over created_at dates: (as_of - days, as_of]."""
    day = F.to_date("created_at")
    end = as_of_or_latest(lead_times, day, as_of)
    return (day > F.date_sub(end, days)) & (day <= end)


def recent_lead_times(lead_times: DataFrame, as_of: dt.datetime | str | None = None, days: int = 90) -> DataFrame:
    """One record per order created in the ``days`` times 24 hours up to ``as_of`` (default: the latest creation time)."""
    end = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else value_of(lead_times.agg(F.max("created_at")))
    start = end - F.make_dt_interval(F.lit(days))
    return dedupe_lead_times(lead_times).filter((F.col("created_at") > start) & (F.col("created_at") <= end))


def courier_lead_times(lead_times: DataFrame, as_of: dt.date | str | None = None, days: int = 90,
                       min_deliveries: int = 30) -> DataFrame:
    """Per courier over the window: orders, deliveries, eligible rows and mean clean days."""
    rows = recent_lead_times(lead_times, as_of, days)
    courier = F.coalesce(F.upper(clean("courier")), F.lit(NO_COURIER))
    eligible = F.coalesce(F.col("incluida_en_promedio"), F.lit(False))
    agg = rows.groupBy(courier.alias("courier")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_at").alias("deliveries"),
        F.count(F.when(eligible, 1)).alias("eligible"),
        F.round(F.avg(F.when(eligible, F.col("dias_lead_limpio"))), 2).alias("mean_days"))
    return agg.filter(F.col("deliveries") >= min_deliveries)


def courier_gaps(lead_times: DataFrame, as_of: dt.date | str | None = None, days: int = 90,
                 min_eligible: int = 20, min_gap_days: float = 1.0, min_gap_pct: float = 0.20) -> DataFrame:
    """Per zone with two or more qualifying couriers: fastest, slowest and whether the gap is flagged."""
    rows = recent_lead_times(lead_times, as_of, days).filter(F.coalesce("incluida_en_promedio", F.lit(False)))
    courier = F.coalesce(F.upper(clean("courier")), F.lit(NO_COURIER))
    per = (rows.groupBy(F.upper(F.trim("logistics_zone")).alias("zone"), courier.alias("courier"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg("dias_lead_limpio").alias("days"))
           .filter(F.col("n") >= min_eligible))
    fast = Window.partitionBy("zone").orderBy(F.asc("days"), F.asc("courier"))
    slow = Window.partitionBy("zone").orderBy(F.desc("days"), F.asc("courier"))
    ranked = (per.withColumn("_f", F.row_number().over(fast)).withColumn("_s", F.row_number().over(slow))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("zone"))))
    fastest = ranked.filter("_f = 1 AND _n >= 2").select("zone", F.col("courier").alias("fastest"),
                                                          F.col("days").alias("fast_days"))
    slowest = ranked.filter("_s = 1 AND _n >= 2").select("zone", F.col("courier").alias("slowest"),
                                                          F.col("days").alias("slow_days"))
    both = fastest.join(slowest, "zone")
    gap = F.col("slow_days") - F.col("fast_days")
    gap_pct = F.when(F.col("fast_days") != 0, gap / F.col("fast_days"))
    return both.select("zone", "fastest", "fast_days", "slowest", "slow_days", gap.alias("gap_days"),
                       gap_pct.alias("gap_pct"),
                       F.coalesce((gap >= min_gap_days) & (gap_pct >= min_gap_pct), F.lit(False)).alias("flagged"))


def exact_time(text: Column) -> Column:
    """A text ``yyyy-MM-dd HH:mm:ss`` as a time; anything else is NULL."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text.try_cast("timestamp_ntz"))


def derive_lead_times(docs: DataFrame, max_days: int = 45) -> DataFrame:
    """Lead time per order from the dated comments in its status history, over all its documents.

    Delivery is the earliest comment that says so.  An order counts in averages if it
    was delivered and its latest event came within 0..max_days days.
    """
    events = F.filter(F.transform("status_histories", lambda e: F.struct(
        exact_time(e["created_at"]).alias("at"), F.lower(e["comment"]).rlike("entregado|delivered").alias("delivers"))),
        lambda e: e["at"].isNotNull())
    per = docs.select(F.trim("increment_id").alias("order_id"), exact_time(F.col("created_at")).alias("created_at"), events.alias("e")).select(
        "order_id", "created_at", F.array_max(F.transform("e", lambda e: e["at"])).alias("last_at"),
        F.array_min(F.transform(F.filter("e", lambda e: e["delivers"]), lambda e: e["at"])).alias("delivery_at"))
    orders = per.groupBy("order_id").agg(F.min("created_at").alias("created_at"), F.min("delivery_at").alias("delivery_at"),
                                         F.max("last_at").alias("last_at"))
    days = F.datediff("last_at", "created_at")
    return orders.select(
        "order_id", "created_at", "delivery_at", days.alias("dias_lead"), F.datediff("delivery_at", "created_at").alias("dias_lead_limpio"),
        (F.col("delivery_at").isNotNull() & F.coalesce(days.between(0, max_days), F.lit(False))).alias("incluida_en_promedio"))


def clean_complaints(complaints: DataFrame) -> DataFrame:
    """Typed complaint fields: decimal-comma amounts, yes/no words as booleans, parsed times."""
    raw = F.trim("product_amount")
    normalized = F.when(raw.contains(","), F.replace(F.replace(raw, F.lit("."), F.lit("")), F.lit(","),
                                                     F.lit("."))).otherwise(raw)
    amount = (F.nullif(normalized, F.lit(""))).try_cast("decimal(18,2)")
    word = unaccent(F.lower(F.trim("minor_age")))
    minor = F.when(word.isin(*YES_WORDS), True).when(word.isin(*NO_WORDS), False)
    return complaints.select(
        "entity_id", "id_complaintsbook", amount.alias("amount"), minor.alias("minor"),
        F.upper(F.trim("complaint_type")).alias("complaint_type"),
        F.try_to_timestamp("created_at").cast("timestamp_ntz").alias("created_at"))


def first_complaints(complaints: DataFrame) -> DataFrame:
    """One complaint per non-null entity id: earliest created_at, then smallest book id."""
    w = Window.partitionBy("entity_id").orderBy(F.asc_nulls_last("created_at"),
                                                F.asc_nulls_last("id_complaintsbook"))
    return (complaints.filter(F.col("entity_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn"))
