"""Data-quality checks and guarded helpers shared by the loads and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.periods import usual_periods
from vitrina.functions.text import clean
from vitrina.operators.order_docs import parse_rule_ids
from vitrina.operators.traffic import CHANNEL_OWNERS, NOT_SET


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key repeats (NULL equal to NULL), with the repeat count ``n``.

    Counted with a partial aggregate and joined back, so a hot key is split by
    the adaptive skew-join handling rather than held by one window task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").alias("c")
    rows = df.alias("r")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    return rows.join(counts, cond).select("r.*", "c.n")


def enrich(fact: DataFrame, dim: DataFrame, on: list[str], on_duplicate: str = "fail",
           max_growth: float = 0.05, null_safe: bool = False) -> DataFrame:
    """Many-to-one left join guarded against duplicate dimension keys.

    ``on_duplicate="fail"`` raises when a key repeats in ``dim``;
    ``"warn"`` joins anyway but raises if the fact grows by more than
    ``max_growth``.  ``null_safe`` joins NULL keys to each other.
    """
    dups = dim.groupBy(*on).count().filter("count > 1")
    if on_duplicate == "fail" and not dups.isEmpty():
        raise ValueError(f"dimension keys repeat on {on}")
    if null_safe:
        d = dim.alias("d")
        f = fact.alias("f")
        cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"d.{k}")) for k in on]
        joined = f.join(d, cond, "left").select("f.*", *[F.col(f"d.{c}") for c in dim.columns if c not in on])
    else:
        joined = fact.join(dim, on, "left")
    if on_duplicate == "warn":
        before, after = fact.count(), joined.count()
        if before and (after - before) / before > max_growth:
            raise ValueError(f"join on {on} grew rows by {(after - before) / before:.1%}")
    return joined


def unmapped_keys(traffic: DataFrame, docs: DataFrame, rules: DataFrame, order_rows: DataFrame, locations: DataFrame,
                  websites: int = 6) -> DataFrame:
    """Channel groups, promotions, warehouses and websites in the data that no lookup covers, with how often each is used."""
    def number(c: str) -> Column:
        return F.regexp_replace(clean(c), "^0+([0-9]+)$", "$1")

    def uses(kind: str, keys: DataFrame, count: Column) -> DataFrame:
        return keys.filter("key IS NOT NULL").groupBy(F.lit(kind).alias("kind"), F.col("key").cast("string").alias("key")).agg(count.alias("uses"))

    group = F.lower(F.coalesce(clean("session_default_channel_group"), F.lit(NOT_SET)))
    channels = traffic.select(group.alias("key")).filter(~F.col("key").isin(*CHANNEL_OWNERS))
    used = docs.select("entity_id", F.explode(parse_rule_ids(F.col("applied_rule_ids"))).alias("key"))
    promotions = used.join(rules.select(F.col("rule_id").alias("key")), "key", "left_anti")
    warehouses = order_rows.select("id", number("source_id").alias("key")).join(
        locations.select(number("id_tienda").alias("key")), "key", "left_anti")
    sites = rules.select("rule_id", F.explode("website_ids").alias("key")).filter(~F.col("key").between(1, websites))
    return (uses("channel", channels, F.count("*")).unionByName(uses("promotion", promotions, F.countDistinct("entity_id")))
            .unionByName(uses("warehouse", warehouses, F.countDistinct("id"))).unionByName(uses("website", sites, F.countDistinct("rule_id"))))


def batch_completeness(results: DataFrame, targets: DataFrame, keys: list[str], ok: Column) -> DataFrame:
    """Refuses a batch that lacks expected rows or where every measurement failed; returns it otherwise."""
    missing = targets.join(results.select(*keys), keys, "left_anti")
    if not missing.isEmpty():
        raise ValueError("batch lacks expected rows")
    if results.filter(ok).isEmpty():
        raise ValueError("every measurement in the batch failed")
    return results


def stack_sections(frames: dict[str, DataFrame], label: str = "section") -> DataFrame:
    """Concatenate labelled blocks with the same columns, keeping duplicates."""
    out = None
    for name, df in frames.items():
        block = df.withColumn(label, F.lit(name))
        out = block if out is None else out.unionByName(block, allowMissingColumns=True)
    return out


def tag_periods(df: DataFrame, date_col: str, as_of: dt.date | str | Column) -> DataFrame:
    """Each row once per usual period that it falls in, with ``period`` and ``is_current`` (false in the compared period).

    Periods overlap, so one scan feeds them all; rows outside every period are dropped.
    """
    end = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    day = F.to_date(F.col(date_col))
    tags = []
    for name, (first, last, base_first, base_last) in usual_periods(end).items():
        current = day.between(first, last)
        tags.append(F.when(current | day.between(base_first, base_last), F.struct(F.lit(name).alias("period"), current.alias("is_current"))))
    return df.select("*", F.inline(F.array_compact(F.array(*tags))))


def filter_local_days(df: DataFrame, ts_col: str, tz: str, start: dt.date | str | Column, end: dt.date | str | Column) -> DataFrame:
    """Rows stamped in UTC whose local calendar day (in ``tz``) falls in [start, end].

    The bounds are converted to UTC once, so the filter stays a plain range
    on the stored column and can be pushed to the scan.
    """
    first, last = (day if isinstance(day, Column) else F.lit(str(day)).cast("date") for day in (start, end))
    lo, hi = (F.convert_timezone(F.lit(tz), F.lit("UTC"), day.cast("timestamp_ntz")) for day in (first, F.date_add(last, 1)))
    return df.filter((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def assign_business_date(df: DataFrame, ts_col: str, noon: int = 12) -> DataFrame:
    """The stock date each row belongs to: weekends move to Friday; before noon, one more weekday back.

    Saturday 10:00 gives Thursday; Saturday 13:00 gives Friday; Monday 09:00
    gives Friday.
    """
    ts = F.col(ts_col)
    day = F.to_date(ts)
    dow = F.dayofweek(day)
    friday = F.when(dow == 7, F.date_sub(day, 1)).when(dow == 1, F.date_sub(day, 2)).otherwise(day)
    back_one = F.when(F.dayofweek(friday) == 2, F.date_sub(friday, 3)).otherwise(F.date_sub(friday, 1))
    business = F.when(F.hour(ts) < noon, back_one).otherwise(friday)
    return df.withColumn("business_date", business)


def parse_business_date(text: Column) -> Column:
    """An explicit date in day-first (dd-MM-yyyy, dd/MM/yyyy) or ISO form; NULL otherwise."""
    return F.coalesce(F.try_to_date(text, "dd-MM-yyyy"), F.try_to_date(text, "dd/MM/yyyy"),
                      F.try_to_date(text, "yyyy-MM-dd"))


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Fit a batch to a target schema: extra columns dropped, missing ones NULL, bad values NULL, in order."""
    target = df.sparkSession.createDataFrame([], schema).schema
    have = set(df.columns)
    cols = [(F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields]
    return df.select(*cols)


def sanitize(df: DataFrame, schema: str, keys: list[str], widths: dict[str, int] | None = None) -> DataFrame:
    """Whitelist, trim and type a batch; blank text becomes NULL and text is cut to its width.

    Rows with a blank key or a value that does not fit its type get a
    ``reject_reason``; callers keep them aside instead of loading them.
    """
    widths = widths or {}
    target = df.sparkSession.createDataFrame([], schema).schema
    have = set(df.columns)
    cols, problems = [], []
    for f in target.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.nullif(F.trim(F.col(f.name).cast("string")), F.lit(""))
        typed = raw.try_cast(f.dataType)
        if f.dataType.simpleString() == "string" and f.name in widths:
            typed = F.substring(typed, 1, widths[f.name])
        cols.append(typed.alias(f.name))
        problems.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f"bad {f.name}")))
    for k in keys:
        problems.insert(0, F.when(F.nullif(F.trim(F.col(k).cast("string")), F.lit("")).isNull(), F.lit(f"blank {k}")))
    return df.select(*cols, F.coalesce(*problems).alias("reject_reason"))


def label_methods(orders: DataFrame, payment_labels: dict, shipping_labels: dict) -> DataFrame:
    """Readable payment and shipping labels; unknown payment codes pass through and unknown
    shipping codes use their last underscore segment in title case."""
    pay = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in payment_labels.items()
                                                      for x in (F.lit(k), F.lit(v))]), F.col("payment_method")),
                     F.col("payment_method"))
    ship_code = F.col("shipping_method")
    ship = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in shipping_labels.items()
                                                       for x in (F.lit(k), F.lit(v))]), ship_code),
                      F.initcap(F.substring_index(ship_code, "_", -1)))
    return orders.withColumn("payment_label", pay).withColumn("shipping_label", ship)
