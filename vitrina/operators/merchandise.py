"""Item funnels and merchandising: products side by side across sales, stock and views.

Item traffic comes in overlapping rolling windows that must never be
summed; every job reads each property's latest window only.  Sales lines are
aggregated to the model grain before they meet stock or traffic, so the
hottest model never skews a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import change, ratio
from vitrina.functions.periods import as_of_or_latest, month_start, on_days, with_year_before
from vitrina.functions.ranking import first_distinct, keep_latest, top_k, top_k_per
from vitrina.functions.text import clean, is_blank, model_of, upper_clean
from vitrina.functions.values import value_of
from vitrina.operators import sales as S
from vitrina.operators import stock as ST
from vitrina.operators.orders import order_lines
from vitrina.operators.sites import ECOMMERCE_LOCAL, MARKETPLACE_LOCALS

NOT_SET_ITEM = "(NOT SET)"


def latest_item_window(items: DataFrame, latest_extraction: bool = False) -> DataFrame:
    """Per property: all rows of its latest end_date.

    Each item row carries its own extraction time, so ``latest_extraction`` keeps
    only the items of the very last extraction.  Adds ``site`` (property_name) and ``item`` (trimmed, upper-cased item id)
    and drops unset items.
    """
    latest = keep_latest(items, ["property_id"], ["end_date", "extracted_at"] if latest_extraction else "end_date")
    return (latest.withColumn("site", F.col("property_name"))
            .withColumn("item", F.upper(F.trim("item_id")))
            .filter(F.col("item") != NOT_SET_ITEM))


def item_funnel(items: DataFrame, min_views: float = 50.0) -> DataFrame:
    """Cart rate per site and item in the latest window against the site's interpolated median."""
    window = latest_item_window(items, latest_extraction=True)
    per = window.groupBy("site", F.col("item").alias("item_id")).agg(
        F.sum("items_viewed").alias("views"), F.sum("items_added_to_cart").alias("carts"),
        F.sum("items_purchased").alias("purchases"),
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    kept = per.filter(F.col("views") >= min_views).withColumn("_rate", F.col("carts") / F.col("views"))
    medians = kept.groupBy("site").agg(F.percentile("_rate", 0.5).alias("_median"))
    joined = kept.join(medians, "site")
    return joined.select(
        "site", "item_id", "views", "carts", "purchases",
        F.round("_rate", 4).alias("cart_rate"), F.round("_median", 4).alias("site_median"),
        F.round(F.col("_rate") - F.col("_median"), 4).alias("gap"), "start_date", "end_date")


def traffic_without_sales(items: DataFrame, pos: DataFrame, min_views: float = 200.0,
                          max_gap: float = -0.02, k: int = 12) -> DataFrame:
    """Most viewed items whose cart rate lags the site median, with till units over the window."""
    funnel = item_funnel(items).filter((F.col("views") >= min_views) & (F.col("gap") <= max_gap))
    ranked = top_k(funnel, [F.desc("views"), F.asc("site"), F.asc("item_id")], k)
    daily = (pos.groupBy(F.trim("codcolor").alias("item_id"), F.to_date("sale_time").alias("day"))
             .agg(F.sum("cantidad").alias("u")))
    cand = ranked.alias("c")
    units = (cand.join(daily.alias("d"), (F.col("c.item_id") == F.col("d.item_id"))
                       & F.col("d.day").between(F.col("c.start_date"), F.col("c.end_date")), "left")
             .groupBy("c.rank", "c.site", "c.item_id", "c.views", "c.gap")
             .agg(F.coalesce(F.sum("d.u"), F.lit(0)).cast("long").alias("units")))
    return units.select("rank", "site", "item_id", "views", "gap", "units")


def conversion_shifts(items: DataFrame, drop: float = -0.15, rise: float = 0.15) -> DataFrame:
    """Cart rate of each site's two latest months (latest window of each month) compared."""
    tagged = items.withColumn("month", month_start("end_date"))
    latest = keep_latest(tagged, ["property_id", "month"], "end_date")
    rates = latest.groupBy("property_id", "month").agg(
        F.max("property_name").alias("site"),
        ratio(F.sum("items_added_to_cart"), F.sum("items_viewed")).alias("rate"))
    ordered = rates.withColumn("_n", F.row_number().over(
        Window.partitionBy("property_id").orderBy(F.desc("month"))))
    cur = ordered.filter("_n = 1").select("property_id", "site", "month", F.col("rate").alias("current_rate"))
    prev = ordered.filter("_n = 2").select("property_id", F.col("rate").alias("previous_rate"))
    both = cur.join(prev, "property_id").filter((F.col("current_rate") != 0) & (F.col("previous_rate") != 0))
    chg = F.col("current_rate") / F.col("previous_rate") - 1
    sev = F.when(chg <= drop, "high").when(chg >= rise, "info")
    return (both.select("site", "month", "previous_rate", "current_rate", chg.alias("change"),
                        sev.alias("severity")).filter(F.col("severity").isNotNull()))


def item_views(items: DataFrame) -> DataFrame:
    """Views, carts and purchases per item in the latest windows, all sites summed."""
    return latest_item_window(items).groupBy(F.col("item").alias("model")).agg(
        F.sum("items_viewed").alias("views"), F.sum("items_added_to_cart").alias("carts"),
        F.sum("items_purchased").alias("purchases"))


def catalog_by_model(products: DataFrame) -> DataFrame:
    """One name and image per model: maximum name and maximum non-blank image."""
    return products.groupBy(F.trim("mc").alias("model")).agg(
        F.max("name_web").alias("name"),
        F.max(F.when(~is_blank("base_image"), F.col("base_image"))).alias("image"))


def best_sellers(current_rows: DataFrame, items: DataFrame, products: DataFrame, k: int = 12) -> DataFrame:
    """Top models by paid units with orders, sales, funnel rates and catalogue data."""
    lines = order_lines(current_rows).filter("paid")
    per = lines.groupBy(model_of("sku").alias("model")).agg(
        F.sum("qty_ordered").alias("units"), F.countDistinct("id").alias("orders"),
        F.sum("row_total").alias("sales"))
    ranked = top_k(per, [F.desc("units"), F.desc("sales"), F.asc("model")], k)
    views = item_views(items)
    joined = ranked.join(views, "model", "left").join(catalog_by_model(products), "model", "left")
    return joined.select("rank", "model", "units", "orders", "sales",
                         ratio("carts", "views").alias("cart_rate"),
                         ratio("purchases", "views").alias("buy_rate"), "name", "image")


def online_model_sales(pos: DataFrame) -> DataFrame:
    lines = S.online(pos)
    return lines.groupBy(F.trim("codcolor").alias("model")).agg(
        F.sum("cantidad").alias("units"), F.sum("total_neto").alias("net"),
        F.max(upper_clean("marca")).alias("_brand"), F.max(upper_clean("descripcion")).alias("_desc"))


def product_performance(pos: DataFrame, parsed_stock: DataFrame, items: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Per model: online sales, web stock at the latest snapshot, views and an image."""
    sales = online_model_sales(pos)
    stock = ST.web_units_latest(parsed_stock).select(
        "model", F.col("web_units").alias("web_stock"), F.col("brand").alias("_sbrand"),
        F.col("description").alias("_sdesc"))
    both = sales.join(stock, "model", "full")
    views = latest_item_window(items).groupBy(F.col("item").alias("model")).agg(
        F.sum("items_viewed").alias("views"))
    joined = both.join(views, "model", "left").join(catalog_by_model(products).select("model", "image"),
                                                    "model", "left")
    return joined.select(
        "model", F.coalesce("_brand", "_sbrand").alias("brand"),
        F.coalesce("_desc", "_sdesc").alias("description"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.col("net"), F.lit(0)).cast("decimal(28,2)").alias("net"),
        F.coalesce(F.col("web_stock"), F.lit(0.0)).alias("web_stock"),
        F.coalesce(F.col("views"), F.lit(0.0)).alias("views"), "image")


def top_products(performance: DataFrame, k: int = 15) -> DataFrame:
    """The k models with most online units, their shares of all selling models and web stock."""
    selling = performance.filter(F.col("units") > 0)
    totals = value_of(selling.agg(F.struct(F.sum("units").alias("u"), F.sum("net").alias("n"))))
    ranked = top_k(selling, [F.desc("units"), F.desc("net"), F.asc("model")], k)
    return ranked.select(
        "rank", "model", "units", "net",
        ratio(F.col("units"), totals["u"], 4).alias("unit_share"),
        ratio(F.col("net"), totals["n"], 4).alias("net_share"),
        F.sum("web_stock").over(Window.partitionBy()).alias("total_web_stock"))


def promotion_candidates(parsed_stock: DataFrame, pos: DataFrame, items: DataFrame,
                         min_web: float = 30.0, max_views: float = 200.0, k: int = 3) -> DataFrame:
    """Models with web stock and sales but few views on some site, top k by units.

    A model with no traffic row on a site has 0 views there, so a model's
    smallest view count is 0 unless every site has a row for it.  Counting
    sites per model replaces a sites-by-models grid.
    """
    window = latest_item_window(items)
    n_sites = value_of(window.agg(F.countDistinct("site")))
    views = window.groupBy(F.col("item").alias("model"), "site").agg(F.sum("items_viewed").alias("v")) \
        .groupBy("model").agg(F.count(F.lit(1)).alias("_sites"), F.min("v").alias("_min"))
    min_views = F.when(F.coalesce(F.col("_sites"), F.lit(0)) < n_sites, F.lit(0.0)).otherwise(F.col("_min"))
    web = ST.web_units_latest(parsed_stock).select("model", "web_units")
    sales = online_model_sales(pos).select("model", "units")
    cand = (web.join(sales, "model").join(views, "model", "left")
            .withColumn("min_views", min_views)
            .filter((F.col("web_units") >= min_web) & (F.col("units") > 0) & (F.col("min_views") < max_views)))
    ranked = top_k(cand, [F.desc("units"), F.asc("model")], k)
    return ranked.select("rank", "model", F.col("units").cast("long").alias("units"), "web_units", "min_views")


def stock_without_traffic(parsed_stock: DataFrame, items: DataFrame, min_units: float = 30.0,
                          max_views: float = 200.0, k: int = 12) -> DataFrame:
    """Models with the most e-commerce stock that get little traffic."""
    snap = ST.latest_snapshot(parsed_stock).filter(F.upper(F.trim("tipo")) == "ECOMMERCE")
    stock = snap.groupBy("model").agg(F.sum("stock").alias("ecom_units"))
    views = latest_item_window(items).groupBy(F.col("item").alias("model")).agg(
        F.sum("items_viewed").alias("views"))
    joined = stock.join(views, "model", "left").withColumn("views", F.coalesce("views", F.lit(0.0)))
    kept = joined.filter((F.col("ecom_units") >= min_units) & (F.col("views") < max_views))
    ranked = top_k(kept, [F.desc("ecom_units"), F.asc("model")], k)
    return ranked.select("rank", "model", "ecom_units", "views")


def clearance_candidates(parsed_stock: DataFrame, pos: DataFrame, min_web: float = 50.0,
                         pool: int = 15, k: int = 3) -> DataFrame:
    """Models with web stock and no net units sold anywhere in the latest sales month."""
    web = ST.web_units_latest(parsed_stock).filter(F.col("web_units") >= min_web)
    last_month = value_of(pos.agg(F.trunc(F.max("sale_time"), "month")))
    sold = (pos.filter(on_days("sale_time", last_month, F.last_day(last_month)))
            .groupBy(F.trim("codcolor").alias("model")).agg(F.sum("cantidad").alias("u"))
            .filter(F.col("u") != 0).select("model"))
    cand = web.join(sold, "model", "left_anti")
    ranked = first_distinct(cand, [F.desc("web_units"), F.asc("model")], "description", k, pool=pool)
    return ranked.select("rank", "model", "description", F.col("web_units"))


def gender_mix(pos: DataFrame, parsed_stock: DataFrame, unknown: str = "SIN GENERO") -> DataFrame:
    """Sales by product gender, the gender being each model's maximum over all stock history."""
    genders = parsed_stock.groupBy("model").agg(F.max(upper_clean("genero")).alias("gender"))
    per_cat = (S.branded(pos).groupBy(F.trim("codcolor").alias("model"), upper_clean("categoria").alias("cat"))
               .agg(F.sum("total_neto").alias("net"), F.sum("cantidad").alias("units")))
    tagged = per_cat.join(genders, "model", "left").withColumn("gender", F.coalesce("gender", F.lit(unknown)))
    by_cat = tagged.groupBy("gender", "cat").agg(F.sum("net").alias("net"), F.sum("units").alias("units"))
    by_gender = by_cat.groupBy("gender").agg(
        F.sum("net").alias("net"), F.sum("units").alias("units"),
        F.slice(F.sort_array(F.collect_list(F.struct(-F.col("net"), F.col("cat")))), 1, 3).alias("_top"))
    total = F.sum("net").over(Window.partitionBy())
    return by_gender.select("gender", "net", "units", ratio(F.col("net"), total, 4).alias("share"),
                            F.transform("_top", lambda s: s["cat"]).alias("top_categories"))


def recent_best_sellers(pos: DataFrame, parsed_stock: DataFrame, as_of: dt.date | str | None = None,
                        days: int = 28, k: int = 10) -> DataFrame:
    """Top models by units over the last four weeks per brand, with margin and web stock."""
    day = F.to_date("sale_time")
    end = as_of_or_latest(pos, day, as_of)
    lines = S.branded(S.online(pos)).filter(on_days("sale_time", F.date_sub(end, days - 1), end))
    per = lines.groupBy("brand", F.trim("codcolor").alias("model")).agg(
        F.sum("cantidad").alias("units"), F.sum("total_neto").alias("net"),
        F.sum(F.coalesce(F.col("contribucion"), F.lit(0))).alias("_c"))
    ranked = top_k_per(per, ["brand"], [F.desc("units"), F.desc("net"), F.asc("model")], k)
    snap = ST.latest_snapshot(parsed_stock, end).filter("web_enabled")
    web = snap.groupBy("model").agg(F.sum("stock").alias("web_stock"))
    joined = ranked.join(web, "model", "left")
    return joined.select("brand", F.col("rank").cast("int").alias("rank"), "model", "units", "net",
                         ratio("_c", "net", 4).alias("margin"),
                         F.coalesce(F.col("web_stock"), F.lit(0.0)).alias("web_stock"))


def leak_causes(items: DataFrame, parsed_stock: DataFrame, min_views: float = 200.0,
                max_gap: float = -0.02, k: int = 6, min_sizes: int = 3) -> DataFrame:
    """The most viewed funnel leaks explained by stock and size-curve state, one row per item.

    Each item keeps its most viewed site before the top ``k`` are taken, so an
    item leaking on several sites never crowds the others out.

    No stock record: medium.  No e-commerce stock or a broken size curve:
    high.  Otherwise the product page itself is suspected: medium.
    """
    funnel = item_funnel(items).filter((F.col("views") >= min_views) & (F.col("gap") <= max_gap))
    latest = ST.latest_snapshot(parsed_stock)
    curves = ST.model_stock(latest, min_sizes).select(F.upper("model").alias("item_id"), "ecom_units",
                                                      "total_units", "curve")
    joined = funnel.join(curves, "item_id", "left")
    cause = (F.when(F.col("curve").isNull(), "no_stock_record")
             .when(F.col("ecom_units") <= 0, "no_ecommerce_stock")
             .when(F.col("curve") != "complete", "broken_size_curve")
             .otherwise("product_page"))
    severity = F.when(cause.isin("no_ecommerce_stock", "broken_size_curve"), "high").otherwise("medium")
    tagged = joined.select("site", "item_id", "views", "gap", "ecom_units", "curve",
                           cause.alias("cause"), severity.alias("severity"))
    return first_distinct(tagged, [F.desc("views"), F.asc("site"), F.asc("item_id")], "item_id", k)


# Fashion e-commerce benchmarks, as a share of item views: add to cart and purchase.
CART_BENCHMARK = 0.10
PURCHASE_BENCHMARK = 0.025


def monthly_item_windows(items: DataFrame, min_days: int = 28) -> DataFrame:
    """Per property and month: the rows of the latest window of at least ``min_days`` ending in it.

    Overlapping windows are never summed.
    """
    long = items.filter(F.datediff("end_date", "start_date") + 1 >= min_days) \
        .withColumn("month", month_start("end_date"))
    return keep_latest(long, ["property_id", "month"], "end_date")


def product_funnel(items: DataFrame, current_traffic: DataFrame) -> DataFrame:
    """Item funnel per site and month against the same month a year before.

    Measures: items viewed, added to cart and purchased, cart rate and
    purchase rate (of views), and session conversion from traffic; each with
    last year's value and the relative change.  The cart and purchase stages
    are compared with the fashion benchmarks (gap = rate - benchmark).
    """
    windows = monthly_item_windows(items)
    funnel = windows.groupBy(F.col("property_name").alias("site"), "month").agg(
        F.sum("items_viewed").alias("items_viewed"), F.sum("items_added_to_cart").alias("items_added_to_cart"),
        F.sum("items_purchased").alias("items_purchased"))
    funnel = funnel.select("*", ratio("items_added_to_cart", "items_viewed").alias("cart_rate"),
                           ratio("items_purchased", "items_viewed").alias("purchase_rate"))
    sessions = current_traffic.groupBy(F.col("property_name").alias("site"), month_start("date").alias("month")) \
        .agg(ratio(F.sum("ecommerce_purchases"), F.sum("sessions")).alias("session_cr"))
    cur = funnel.join(sessions, ["site", "month"], "full")
    measures = ["items_viewed", "items_added_to_cart", "items_purchased", "cart_rate", "purchase_rate",
                "session_cr"]
    joined = with_year_before(cur, ["site"], "month", {m: f"{m}_ly" for m in measures})
    return joined.select(
        "site", "month", *measures, *[f"{m}_ly" for m in measures],
        *[change(m, f"{m}_ly", 4).alias(f"{m}_change") for m in measures],
        (F.col("cart_rate") - CART_BENCHMARK).alias("cart_gap"),
        (F.col("purchase_rate") - PURCHASE_BENCHMARK).alias("purchase_gap"))


def stock_cover(stock: DataFrame, pos: DataFrame, month: dt.date | str | None = None, overstock: float = 4, running_out: float = 1) -> DataFrame:
    """How many months each model's web stock lasts at the month's online sales.

    ``stock`` holds parsed snapshots; the latest one up to the month's end counts.
    Both sides are reduced to models before they meet.
    """
    start = F.trunc(as_of_or_latest(pos, F.to_date("sale_time"), month), "month")
    local = F.upper(F.trim("local"))
    sold = pos.filter(on_days("sale_time", start, F.last_day(start)) & local.isin(ECOMMERCE_LOCAL, *MARKETPLACE_LOCALS)).groupBy(
        upper_clean("codcolor").alias("model")).agg(F.sum("cantidad").alias("units"))
    held = ST.latest_snapshot(stock, F.last_day(start)).filter(F.upper(F.trim("integrada")) == "SI").groupBy(
        upper_clean("codcolor").alias("model")).agg(F.sum("stock").alias("web_stock"))
    both = held.join(sold, "model", "full").select(
        "model", F.coalesce("web_stock", F.lit(0.0)).alias("web_stock"), F.coalesce("units", F.lit(0)).cast("long").alias("units"))
    months = F.when(F.col("units") > 0, F.col("web_stock") / F.col("units"))
    return both.filter("units > 0 OR web_stock > 0").select("*", months.alias("months")).withColumn(
        "state", F.when(F.col("months").isNull(), "no_sales").when(F.col("months") >= overstock, "overstock")
        .when(F.col("months") < running_out, "running_out").otherwise("normal"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of models that share paid orders, with how much more often than by chance they do.

    An order's models are one sorted set, and its pairs come from that set, so no join
    multiplies orders; the number of pairs is bound by the models of one order.
    """
    model = clean(model_of(F.upper(F.trim("sku"))))
    orders = lines.filter("paid").groupBy("id").agg(F.array_sort(F.collect_set(model)).alias("models"))
    total = value_of(orders.agg(F.count("*")))
    single = orders.select(F.explode("models").alias("model")).groupBy("model").agg(F.count("*").alias("n"))
    pairs = orders.filter(F.size("models") > 1).select(F.explode(F.flatten(F.transform("models", lambda a, i: F.transform(
        F.slice("models", i + 2, F.size("models")), lambda b: F.struct(a.alias("model_a"), b.alias("model_b")))))).alias("p")).groupBy(
        "p.model_a", "p.model_b").agg(F.count("*").alias("orders"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("model").alias(f"model_{side}"), F.col("n").alias(f"orders_{side}")), f"model_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("model_a", "model_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
