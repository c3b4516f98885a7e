"""Order analytics over warehouse-level order rows.

The chain current rows -> lines -> orders is the certified order grain.
``current_order_rows`` keeps the latest version of each row with a window
whose partial limit runs before the shuffle, so copies never pile up in one
task; lines and orders are then partial aggregates, each shuffling only
pre-collapsed rows.  Every downstream job works on
the (much smaller) order grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import DEFAULT_PROFIT_RATE, TAX_FACTOR, change, ratio
from vitrina.functions.periods import as_of_or_latest, month_start
from vitrina.functions.ranking import top_k
from vitrina.functions.text import clean, is_blank, map_text, strip_leading_zeros, upper_clean
from vitrina.functions.values import value_of
from vitrina.operators.quality import filter_local_days
from vitrina.operators.sites import SITE_BY_STORE_ID

ROW_KEY = ["id", "sku", "source_id"]
# Versions of a row tied on updated and _ingested_at are ordered by these columns in turn, greatest
# first with NULL last, so the kept version never depends on how the rows were split into tasks.
ROW_TIE_BREAK = ["order_id", "customer_id", "store_id", "cuotas", "pago_confirmado", "created", "invoice_date",
                 "purchaseorigin_created_at", "qty_ordered", "qty_confirmed", "original_price", "price", "row_total",
                 "total_shipping_charges", "coupon_discount", "price_discount", "grand_total_item", "payment_value",
                 "grand_total_purchased", "order_state", "order_status", "store_name",
                 "shipping_and_handling_information", "courrier", "departamento", "provincia", "distrito", "promo_id",
                 "coupon_code", "payment_method", "saleschannel", "product_name", "utm_source", "utm_medium",
                 "utm_campaign"]

STATUS_GROUPS = {
    "canceled": "cancelled",
    "fraud": "cancelled",
    "pending": "awaiting_payment",
    "payment_review": "awaiting_payment",
    "holded": "awaiting_payment",
    "closed": "returned",
    "complete": "delivered",
    "pedido_entregado": "delivered",
    "package_delivered": "delivered",
    "delivered": "delivered",
}
CANCELLED_STATUSES = ("canceled", "fraud")
PENDING_STATUSES = ("pending", "payment_review", "holded")


def current_order_rows(rows: DataFrame) -> DataFrame:
    """Current state of each (id, sku, source_id): greatest updated, then _ingested_at, then ``ROW_TIE_BREAK``.

    The first-row-per-key window is planned with a partial limit before its
    shuffle, so each map task keeps only its best version of a key: a row sent
    many times costs no more shuffle than one copy, and no task gathers a
    hot key's copies.
    """
    ties = [F.col(c).desc_nulls_last() for c in ROW_TIE_BREAK if c in rows.columns]
    w = Window.partitionBy(*ROW_KEY).orderBy(F.col("updated").desc_nulls_last(),
                                             F.col("_ingested_at").desc_nulls_last(), *ties)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def order_lines(current: DataFrame) -> DataFrame:
    """One row per order and sku.

    Confirmed quantity is summed over warehouses; ordered quantity and money
    repeat on every warehouse row, so they are maxima.
    """
    return current.groupBy("id", "sku").agg(
        F.max(F.trim("store_name")).alias("site"),
        F.min("created").alias("created"),
        F.max("qty_ordered").alias("qty_ordered"),
        F.sum("qty_confirmed").cast("decimal(18,2)").alias("qty_confirmed"),
        F.size(F.collect_set("source_id")).cast("long").alias("n_sources"),
        F.max("row_total").alias("row_total"),
        F.max("coupon_discount").alias("coupon_discount"),
        F.max("price_discount").alias("price_discount"),
        F.max("grand_total_item").alias("grand_total_item"),
        F.coalesce(F.max("pago_confirmado"), F.lit(False)).alias("paid"),
    )


def order_totals(current: DataFrame) -> DataFrame:
    """One row per order: item sales, coupon, units, shipping, status and descriptive fields.

    Lines are collapsed first (money as line maxima), then summed per order.
    Besides the certified columns, the order carries the fields that order
    reports group on: store id, shipping method, district, region, coupon code
    and the number of distinct shipping warehouses.
    """
    coupon = upper_clean("coupon_code")
    lines = current.groupBy("id", "sku").agg(
        F.max("row_total").alias("row_total"),
        F.max("coupon_discount").alias("coupon_discount"),
        F.max("qty_ordered").alias("qty_ordered"),
        F.collect_set("source_id").alias("_sources"),
        F.collect_set(strip_leading_zeros("source_id")).alias("_warehouses"),
        F.max("total_shipping_charges").alias("_shipping"),
        F.max("grand_total_purchased").alias("_gtp"),
        F.max("order_status").alias("_status"),
        F.max(F.trim("store_name")).alias("_site"),
        F.max("customer_id").alias("_customer"),
        F.max("payment_method").alias("_method"),
        F.min("created").alias("_created"),
        F.max("pago_confirmado").alias("_paid"),
        F.max("store_id").alias("_store_id"),
        F.max(F.trim("shipping_and_handling_information")).alias("_ship_method"),
        F.max(upper_clean("distrito")).alias("_district"),
        F.max(upper_clean("departamento")).alias("_region"),
        F.max(coupon).alias("_coupon_code"),
        F.max("cuotas").alias("_cuotas"),
    )
    return lines.groupBy("id").agg(
        F.max("_site").alias("site"),
        F.min("_created").alias("created"),
        F.max("_customer").alias("customer_id"),
        F.max("_status").alias("order_status"),
        F.max("_method").alias("payment_method"),
        F.coalesce(F.max("_paid"), F.lit(False)).alias("paid"),
        F.count(F.lit(1)).alias("n_lines"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_sources")))).cast("long").alias("n_sources"),
        F.sum("qty_ordered").cast("decimal(18,2)").alias("units"),
        F.sum("row_total").cast("decimal(18,2)").alias("item_sales"),
        F.sum("coupon_discount").cast("decimal(18,2)").alias("coupon"),
        F.max("_shipping").alias("shipping"),
        F.max("_gtp").alias("grand_total_purchased"),
        F.max("_store_id").alias("store_id"),
        F.max("_ship_method").alias("shipping_method"),
        F.max("_district").alias("district"),
        F.max("_region").alias("region"),
        F.max("_coupon_code").alias("coupon_code"),
        F.max("_cuotas").alias("cuotas"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_warehouses")))).cast("long")
        .alias("n_warehouses"),
    )


ORDER_TOTALS_COLUMNS = ["id", "site", "created", "customer_id", "order_status", "payment_method",
                        "paid", "n_lines", "n_sources", "units", "item_sales", "coupon", "shipping",
                        "grand_total_purchased"]


def orders_from_rows(rows: DataFrame) -> DataFrame:
    return order_totals(current_order_rows(rows))


def _status() -> Column:
    return F.lower(F.trim("order_status"))


def classify_orders(current: DataFrame, site_map: dict | None = None) -> DataFrame:
    """Site from the store id (else ``store_<id>``) and a status group per order."""
    orders = current.groupBy("id").agg(
        F.max("store_id").alias("store_id"),
        F.max(F.lower(F.trim("order_status"))).alias("order_status"))
    site = map_text("store_id", site_map or SITE_BY_STORE_ID,
                    F.concat(F.lit("store_"), F.col("store_id").cast("string")))
    group = map_text("order_status", STATUS_GROUPS, F.lit("in_progress"))
    return orders.select("id", site.alias("site"), "order_status", group.alias("status_group"))


def order_day_summary(orders: DataFrame) -> DataFrame:
    """Per site and created date: paid, cancelled and pending orders and their sales."""
    status = _status()
    paid = F.col("paid")
    cancelled = status.isin(*CANCELLED_STATUSES)
    return orders.groupBy("site", F.to_date("created").alias("date")).agg(
        F.count(F.when(paid, 1)).alias("paid_orders"),
        F.sum(F.when(paid, F.col("item_sales")).otherwise(0)).alias("paid_sales"),
        F.count(F.when(cancelled, 1)).alias("cancelled_orders"),
        F.sum(F.when(cancelled, F.col("item_sales")).otherwise(0)).alias("cancelled_sales"),
        F.count(F.when(status.isin(*PENDING_STATUSES) & ~paid, 1)).alias("pending_orders"),
    )


def site_kpis(orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Month to date against the same days of last month, paid orders, per site and in total.

    The previous period ends on the same day number, clamped to the end of
    that month (31 March compares with 1-28 February).
    """
    day = F.to_date("created")
    end = as_of_or_latest(orders, day, as_of)
    start = F.trunc(end, "month")
    prev_end = F.add_months(end, -1)
    prev_start = F.add_months(start, -1)
    cur = day.between(start, end)
    prev = day.between(prev_start, prev_end)
    paid = orders.filter(F.col("paid") & (cur | prev)).select(
        "site", "units", "item_sales", cur.alias("_cur"), prev.alias("_prev"))
    agg = paid.rollup("site").agg(
        F.grouping("site").alias("_g"),
        F.count(F.when(F.col("_cur"), 1)).alias("orders"),
        F.sum(F.when(F.col("_cur"), F.col("units")).otherwise(0)).alias("units"),
        F.sum(F.when(F.col("_cur"), F.col("item_sales")).otherwise(0)).alias("sales"),
        F.count(F.when(F.col("_prev"), 1)).alias("prev_orders"),
        F.sum(F.when(F.col("_prev"), F.col("item_sales")).otherwise(0)).alias("prev_sales"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("site")).alias("site"),
        "orders", "units", "sales",
        ratio("sales", "orders").alias("ticket"),
        "prev_orders", "prev_sales",
        F.round(change("orders", "prev_orders") * 100, 1).alias("orders_change"),
        F.round(change("sales", "prev_sales") * 100, 1).alias("sales_change"),
    )


def shipping_mix(orders: DataFrame, profit_rate: float = DEFAULT_PROFIT_RATE) -> DataFrame:
    """Paid orders, share, units, net and estimated profit per shipping method, plus a total."""
    paid = orders.filter("paid").select(F.col("shipping_method").alias("method"), "units", "item_sales")
    agg = paid.rollup("method").agg(
        F.grouping("method").alias("_g"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        (F.sum("item_sales").cast("double") / TAX_FACTOR).alias("_net"))
    total = F.max(F.when(F.col("_g") == 1, F.col("orders"))).over(Window.partitionBy())
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("method")).alias("method"),
        "orders", ratio(F.col("orders"), total, 4).alias("share"), "units",
        F.round("_net", 2).alias("net"), F.round(F.col("_net") * profit_rate, 2).alias("profit"))


def payment_mix(orders: DataFrame, profit_rate: float = DEFAULT_PROFIT_RATE) -> DataFrame:
    """Per payment method: orders started and paid, conversion, share, net, ticket and UPT."""
    method = clean("payment_method")
    paid = F.col("paid")
    agg = (orders.filter(method.isNotNull())
           .groupBy(method.alias("method")).agg(
               F.count(F.lit(1)).alias("started"),
               F.count(F.when(paid, 1)).alias("paid"),
               (F.sum(F.when(paid, F.col("item_sales"))).cast("double") / TAX_FACTOR).alias("_net"),
               F.sum(F.when(paid, F.col("units"))).alias("_units")))
    all_paid = F.sum("paid").over(Window.partitionBy())
    return agg.select(
        "method", "started", "paid",
        ratio("paid", "started", 4).alias("conversion"),
        ratio(F.col("paid"), all_paid, 4).alias("paid_share"),
        F.round(F.coalesce(F.col("_net"), F.lit(0.0)), 2).alias("net"),
        ratio("_net", "paid", 4).alias("ticket"),
        ratio("_units", "paid", 4).alias("upt"),
        F.round(F.coalesce(F.col("_net"), F.lit(0.0)) * profit_rate, 2).alias("profit"))


def coupon_impact(orders: DataFrame) -> DataFrame:
    """Per site: paid orders with and without a coupon, both tickets and the uplift."""
    has = F.col("coupon_code").isNotNull()
    agg = orders.filter("paid").groupBy("site").agg(
        F.count(F.when(has, 1)).alias("with_coupon"),
        F.count(F.when(~has, 1)).alias("without_coupon"),
        F.sum(F.when(has, F.col("item_sales"))).alias("_sales_with"),
        F.sum(F.when(~has, F.col("item_sales"))).alias("_sales_without"))
    ticket_with = ratio("_sales_with", "with_coupon")
    ticket_without = ratio("_sales_without", "without_coupon")
    return agg.select(
        "site", "with_coupon", "without_coupon",
        ratio(F.col("with_coupon"), F.col("with_coupon") + F.col("without_coupon"), 4)
        .alias("coupon_share"),
        F.round(ticket_with, 4).alias("ticket_with"),
        F.round(ticket_without, 4).alias("ticket_without"),
        F.round(change(ticket_with, ticket_without), 4).alias("uplift"))


def split_shipments(orders: DataFrame) -> DataFrame:
    """Paid orders, average shipping and sales by number of shipping warehouses (1, 2, 3, 4+)."""
    n = F.col("n_warehouses")
    bucket = F.when(n >= 4, "4+").when(n >= 1, n.cast("string"))
    return (orders.filter(F.col("paid") & (n > 0))
            .groupBy(bucket.alias("bucket")).agg(
                F.count(F.lit(1)).alias("orders"),
                F.round(F.avg(F.col("shipping").cast("double")), 2).alias("avg_shipping"),
                F.sum("item_sales").alias("sales")))


def repeat_purchases(orders: DataFrame) -> DataFrame:
    """Per site and month: paid orders, orders from returning known customers and unique customers.

    A known customer's first paid order per site (by date, then id, over all
    history) is not a repeat; every later one is.  Counting first orders per
    month with an aggregate avoids a window over each customer, so a customer
    with a huge history never lands in one task.
    """
    paid = orders.filter("paid").select(
        "site", "id", "customer_id", F.to_date("created").alias("day"))
    month = F.trunc("day", "month")
    firsts = (paid.filter(F.col("customer_id").isNotNull())
              .groupBy("site", "customer_id")
              .agg(F.min(F.struct("day", "id")).alias("_first"))
              .groupBy("site", F.trunc("_first.day", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("_first_orders")))
    known = F.col("customer_id").isNotNull()
    per_month = paid.groupBy("site", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(known, 1)).alias("known_orders"),
        F.countDistinct("customer_id").alias("unique_customers"))
    joined = per_month.join(firsts, ["site", "month"], "left")
    repeat = F.col("known_orders") - F.coalesce(F.col("_first_orders"), F.lit(0))
    return joined.select(
        "site", "month", "orders", "known_orders", repeat.alias("repeat_orders"),
        ratio(repeat, F.col("known_orders"), 4).alias("repeat_share"), "unique_customers")


def _window_days(orders: DataFrame, as_of, days: int) -> Column:
    day = F.to_date("created")
    end = as_of_or_latest(orders, day, as_of)
    return (day > F.date_sub(end, days)) & (day <= end)


def payment_recovery(orders: DataFrame, as_of: dt.date | str | None = None,
                     days: int = 90) -> DataFrame:
    """Per method: known customers with an unpaid order in the window, and how many paid any order."""
    recent = orders.filter(_window_days(orders, as_of, days) & F.col("customer_id").isNotNull())
    method = clean("payment_method")
    failed = (recent.filter(~F.col("paid") & method.isNotNull())
              .select(method.alias("method"), "customer_id").distinct())
    payers = recent.filter("paid").select("customer_id").distinct().withColumn("_payer", F.lit(1))
    agg = failed.join(payers, "customer_id", "left").groupBy("method").agg(
        F.count(F.lit(1)).alias("failed_customers"),
        F.count("_payer").alias("recovered"))
    return agg.withColumn("recovery_rate", ratio("recovered", "failed_customers", 4))


def financing_decisions(orders: DataFrame, as_of: dt.date | str | None = None, days: int = 90,
                        keyword: str = "cuota", min_orders: int = 100,
                        max_conversion: float = 0.15, max_sales_share: float = 0.015,
                        max_paid: int = 300) -> DataFrame:
    """Keep or cut each instalment payment method over the last 90 days."""
    method = clean("payment_method")
    recent = orders.filter(_window_days(orders, as_of, days) & method.isNotNull())
    paid = F.col("paid")
    agg = recent.groupBy(method.alias("method")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(paid, 1)).alias("paid"),
        F.sum(F.when(paid, F.col("item_sales")).otherwise(0)).alias("_paid_sales"),
        F.count(F.when(~paid & F.col("customer_id").isNull(), 1)).alias("_guest_failed"),
        F.count(F.when(~paid, 1)).alias("_failed"))
    all_sales = F.sum("_paid_sales").over(Window.partitionBy())
    scored = agg.select(
        "method", "orders", "paid",
        ratio("paid", "orders", 4).alias("conversion"),
        ratio(F.col("_paid_sales"), all_sales, 4).alias("sales_share"),
        ratio("_guest_failed", "_failed", 4).alias("guest_failure_share"))
    cut = ((F.col("conversion") < max_conversion) & (F.col("sales_share") < max_sales_share)
           & (F.col("paid") < max_paid))
    return (scored.filter(F.lower("method").contains(keyword) & (F.col("orders") >= min_orders))
            .withColumn("decision", F.when(cut, "cut").otherwise("keep")))


def top_districts(orders: DataFrame, k: int = 12) -> DataFrame:
    agg = (orders.filter(F.col("paid") & F.col("district").isNotNull() & F.col("region").isNotNull())
           .groupBy("district", "region")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("item_sales").alias("sales")))
    ranked = top_k(agg, [F.desc("orders"), F.desc("sales"), F.asc("district"), F.asc("region")], k)
    return ranked.select("rank", "district", "region", "orders", "sales")


def top_coupons(orders: DataFrame, k: int = 8) -> DataFrame:
    agg = (orders.filter(F.col("paid") & F.col("coupon_code").isNotNull())
           .groupBy(F.col("coupon_code").alias("code"))
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("item_sales").alias("sales")))
    ranked = top_k(agg, [F.desc("orders"), F.desc("sales"), F.asc("code")], k)
    return ranked.select("rank", "code", "orders", "sales")


def approx_unique_customers(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per site and month.

    The sketch is merged map-side, so no task ever holds a group's ids; at
    rsd 0.01 the relative error stays far inside 5%.
    """
    return (rows.filter(F.col("pago_confirmado") & F.col("customer_id").isNotNull())
            .groupBy(F.trim("store_name").alias("site"), month_start("created").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def order_export(current: DataFrame, tz: str = "America/Lima",
                 as_of: dt.date | str | None = None, days: int = 28) -> DataFrame:
    """Current order rows with a site label and local date for the last 28 days."""
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("created")))
    rows = current.withColumn("local_date", local)
    end = as_of_or_latest(rows, F.col("local_date"), as_of)
    return (rows.filter((F.col("local_date") > F.date_sub(end, days)) & (F.col("local_date") <= end))
            .select(F.trim("store_name").alias("site"), "local_date", "id", "sku", "source_id",
                    "order_status", "qty_confirmed", "row_total"))


def recent_status_changes(rows: DataFrame, tz: str = "America/Lima", days: int = 7) -> DataFrame:
    """Each order created on the last local days: its versions, first and latest status, and the hours between them.

    Every stored version counts.  The days become a UTC range on the stored column, so the scan skips older rows.
    """
    last = value_of(rows.agg(F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.max("created")))))
    recent = filter_local_days(rows, "created", tz, F.date_sub(last, days - 1), last)
    version = F.struct("updated", "_ingested_at", "order_status")
    orders = recent.groupBy("id").agg(
        F.min("created").alias("created"), F.countDistinct(version).alias("versions"),
        F.min(version).alias("first"), F.max(version).alias("last"))
    hours = F.timestamp_diff("SECOND", F.col("first.updated"), F.col("last.updated")) / 3600
    return orders.select("id", F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), "created")).alias("local_date"), "versions",
                         F.col("first.order_status").alias("first_status"), F.col("last.order_status").alias("last_status"),
                         F.round(hours, 2).alias("hours"))


def duplicate_order_keys(rows: DataFrame) -> DataFrame:
    """Every row whose (id, sku, source_id) occurs more than once, NULL equal to NULL.

    Counted with a partial aggregate and joined back, so a hot key is split by
    the adaptive skew-join handling instead of landing in one window task.
    """
    counts = rows.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").alias("c")
    r = rows.alias("r")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ROW_KEY]
    return r.join(counts, cond, "inner").select("r.id", "r.sku", "r.source_id", "r.updated", "c.n")


def width_profile(rows: DataFrame, widths: dict[str, int] | None = None,
                  default_width: int = 50, id_col: str = "id") -> DataFrame:
    """Longest value per text column, in characters and UTF-16 units, against a limit.

    One global aggregate computes every column's measures (partial per task),
    then the single result row is unpivoted; rows are never exploded.
    """
    widths = widths or {}
    text_cols = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in text_cols:
        length = F.length(c)
        limit = widths.get(c, default_width)
        aggs += [
            F.coalesce(F.max(length), F.lit(0)).alias(f"{c}__chars"),
            F.coalesce(F.max((F.octet_length(F.encode(F.col(c), "UTF-16BE")) / 2).cast("int")),
                       F.lit(0)).alias(f"{c}__utf16"),
            F.min_by(F.col(id_col), F.when(length.isNotNull(), F.struct(-length, F.col(id_col))))
            .alias(f"{c}__example"),
            F.count(F.when(length > limit, 1)).alias(f"{c}__over"),
        ]
    one = rows.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__chars").cast("int").alias("max_chars"),
                        F.col(f"{c}__utf16").cast("int").alias("max_utf16"),
                        F.col(f"{c}__example").alias("example_id"),
                        F.col(f"{c}__over").alias("over_limit")) for c in text_cols]
    return one.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def scope_orders(orders: DataFrame, since: dt.date | str | None = None, sites: list[str] | None = None,
                 exclude: list[str] | None = None, paid_only: bool = False, days: int | None = None,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Orders a report may trust: created on or after ``since`` (the trust cut-off), on the listed
    sites and not on excluded ones (compared case-insensitively as substrings, e.g. a country
    name), paid only if asked, and within the trailing ``days`` up to ``as_of`` (default: the
    latest order date)."""
    cond = F.lit(True)
    day = F.to_date("created")
    if since is not None:
        cond = cond & (day >= F.lit(since).cast("date"))
    site = F.lower(F.col("site"))
    if sites:
        cond = cond & site.isin(*[s.lower() for s in sites])
    for word in exclude or []:
        cond = cond & ~F.coalesce(site.contains(word.lower()), F.lit(False))
    if paid_only:
        cond = cond & F.col("paid")
    scoped = orders.filter(cond)
    if days is not None:
        scoped = scoped.filter(_window_days(scoped, as_of, days))
    return scoped
