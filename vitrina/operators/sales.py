"""Till sales (POS lines): daily channel totals, discount bands, brand KPIs and matrices.

The till is the only source with real cost, so margin comes from here.  Every
job aggregates before it joins: the hottest model holds a large share of
lines, so lines are reduced to (model, ...) or (brand, month) grains with
partial aggregation before any join to stock or traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import change, ratio
from vitrina.functions.periods import as_of_or_latest, month_start, on_days, with_year_before
from vitrina.functions.text import clean, fold_key, map_text, upper_clean
from vitrina.functions.values import value_of
from vitrina.operators.sites import (ECOMMERCE_LOCAL, MARKETPLACE_LOCALS, MARKETPLACE_SITE,
                                     ONLINE_LOCALS, SITE_BY_RECEIPT_PREFIX)

PLACEHOLDER_BRAND = "UNICO"


def location() -> Column:
    return F.upper(F.trim("local"))


def branded(pos: DataFrame) -> DataFrame:
    """Lines with a real brand: ``brand`` = trimmed upper-cased marca, blanks and UNICO dropped."""
    brand = upper_clean("marca")
    return (pos.withColumn("brand", brand)
            .filter(F.col("brand").isNotNull() & (F.col("brand") != PLACEHOLDER_BRAND)))


def online(pos: DataFrame, locals_: tuple = ONLINE_LOCALS) -> DataFrame:
    return pos.filter(location().isin(*locals_))


def receipts() -> Column:
    return F.countDistinct(clean("documento"))


def pos_site(prefixes: dict | None = None) -> Column:
    """Site of an online till line: receipt prefix for e-commerce, one site for marketplaces."""
    loc = location()
    return (F.when(loc == ECOMMERCE_LOCAL,
                   map_text(F.substring("documento", 1, 2), prefixes or SITE_BY_RECEIPT_PREFIX))
            .when(loc.isin(*MARKETPLACE_LOCALS), F.lit(MARKETPLACE_SITE)))


def pos_site_day(pos: DataFrame, prefixes: dict | None = None, marketplaces: bool = True) -> DataFrame:
    """Net till sales per web site and day."""
    site = pos_site(prefixes)
    if not marketplaces:
        site = F.when(location() == ECOMMERCE_LOCAL, site)
    return (pos.select(site.alias("site"), F.to_date("sale_time").alias("date"), "total_neto")
            .filter(F.col("site").isNotNull())
            .groupBy("site", "date").agg(F.sum("total_neto").alias("pos_net")))


def pos_daily(pos: DataFrame) -> DataFrame:
    """Per online channel and day: receipts, units, net and contribution."""
    return (branded(online(pos))
            .groupBy(location().alias("channel"), F.to_date("sale_time").alias("sale_date"))
            .agg(receipts().alias("receipts"),
                 F.sum("cantidad").alias("units"),
                 F.sum("total_neto").alias("net"),
                 F.sum(F.coalesce(F.col("contribucion"), F.lit(0))).alias("contribution")))


def sales_daily(pos: DataFrame) -> DataFrame:
    """Net, units, contribution, margin and receipts by day, location and brand."""
    agg = (branded(pos)
           .groupBy(F.to_date("sale_time").alias("sale_date"), location().alias("location"), "brand")
           .agg(F.sum("total_neto").alias("net"),
                F.sum("cantidad").alias("units"),
                F.sum(F.coalesce(F.col("contribucion"), F.lit(0))).alias("contribution"),
                receipts().alias("receipts")))
    return agg.select("sale_date", "location", "brand", "net", "units", "contribution",
                      ratio("contribution", "net", 4).alias("margin"), "receipts")


def _band(step_per_unit: int) -> Column:
    """round((1 - price / list) * step_per_unit), half away from zero, in exact decimals."""
    diff = (F.col("full_precio") - F.col("precio")) * step_per_unit
    return F.round(diff / F.col("full_precio"), 0).cast("int")


def discount_bands(pos: DataFrame, top_brands: int = 8, full_price_max: int = 20) -> DataFrame:
    """Units, share, net and margin by 10% discount band: overall and for the top brands by net."""
    lines = branded(pos).filter(F.col("full_precio") > 0).withColumn(
        "band", F.least(F.greatest(_band(10), F.lit(0)), F.lit(6)) * 10)
    per = lines.groupBy("brand", "band").agg(
        F.sum("cantidad").alias("units"), F.sum("total_neto").alias("net"),
        F.sum(F.coalesce(F.col("contribucion"), F.lit(0))).alias("contribution"))
    brand_net = per.groupBy("brand").agg(F.sum("net").alias("_bn"))
    top = (brand_net.orderBy(F.desc("_bn"), F.asc("brand")).limit(top_brands).select("brand"))
    overall = per.groupBy("band").agg(F.sum("units").alias("units"), F.sum("net").alias("net"),
                                      F.sum("contribution").alias("contribution")) \
        .withColumn("scope", F.lit("ALL"))
    brands = per.join(top, "brand", "left_semi").withColumnRenamed("brand", "scope")
    both = overall.unionByName(brands.select("scope", "band", "units", "net", "contribution"))
    scope_units = F.sum("units").over(Window.partitionBy("scope"))
    return both.select(
        "scope", "band", (F.col("band") <= full_price_max).alias("full_price"), "units",
        ratio(F.col("units"), scope_units, 4).alias("share"), "net",
        ratio("contribution", "net", 4).alias("margin"))


def full_price_split(pos: DataFrame) -> DataFrame:
    """Unit shares by unclamped 5% band per brand, with at-list and under-20% shares."""
    lines = branded(pos).filter(F.col("full_precio") > 0).withColumn("band5", _band(20) * 5)
    per = lines.groupBy("brand", "band5").agg(F.sum("cantidad").alias("units"))
    w = Window.partitionBy("brand")
    brand_units = F.sum("units").over(w)
    at_list = F.sum(F.when(F.col("band5") <= 0, F.col("units")).otherwise(0)).over(w)
    under20 = F.sum(F.when(F.col("band5") <= 20, F.col("units")).otherwise(0)).over(w)
    return per.select("brand", "band5", "units",
                      ratio(F.col("units"), brand_units, 4).alias("unit_share"),
                      ratio(at_list, brand_units, 4).alias("at_list_share"),
                      ratio(under20, brand_units, 4).alias("under20_share"))


def sales_performance(pos: DataFrame) -> DataFrame:
    """Monthly brand KPIs with the same month a year before."""
    monthly = branded(pos).groupBy("brand", month_start("sale_time").alias("month")).agg(
        F.sum("total_neto").alias("net"),
        F.sum(F.coalesce(F.col("contribucion"), F.lit(0))).alias("contribution"),
        F.sum("cantidad").alias("units"),
        receipts().alias("receipts"))
    joined = with_year_before(monthly, ["brand"], "month", {"net": "net_ly", "units": "units_ly"})
    return joined.select(
        "brand", "month", "net", "contribution", "units", "receipts",
        ratio("contribution", "net", 4).alias("margin"),
        ratio("net", "receipts", 4).alias("ticket"),
        ratio("units", "receipts", 4).alias("upt"),
        "net_ly", "units_ly", change("net", "net_ly", 4).alias("net_change"))


def sales_matrix(pos: DataFrame) -> DataFrame:
    """Net, margin and units per location and brand for every day of the latest month, plus a total.

    Each location-brand pair that sold in the month gets one row per day up
    to the latest sale date (a bounded calendar of at most 31 days), zero
    where nothing sold.  NULL brands are kept.
    """
    lines = pos.select(location().alias("location"), upper_clean("marca").alias("brand"), "sale_time",
                       F.to_date("sale_time").alias("day"), "total_neto", "cantidad", "contribucion")
    last_day = value_of(pos.agg(F.max(F.to_date("sale_time"))))
    first_day = F.trunc(last_day, "month")
    month = lines.filter(on_days("sale_time", first_day, last_day))
    daily = month.groupBy("location", "brand", "day").agg(
        F.sum("total_neto").alias("net"), F.sum("cantidad").alias("units"),
        F.sum(F.coalesce(F.col("contribucion"), F.lit(0))).alias("contribution"))
    pairs = daily.select("location", "brand").distinct()
    grid = pairs.withColumn("day", F.explode(F.sequence(first_day, last_day))).alias("g")
    d = daily.alias("d")
    cond = ((F.col("g.location") == F.col("d.location")) & F.col("g.brand").eqNullSafe(F.col("d.brand"))
            & (F.col("g.day") == F.col("d.day")))
    cells = grid.join(d, cond, "left").select(
        F.col("g.location").alias("location"), F.col("g.brand").alias("brand"),
        F.date_format(F.col("g.day"), "yyyy-MM-dd").alias("column"),
        F.coalesce(F.col("d.net"), F.lit(0)).cast("decimal(28,2)").alias("net"),
        F.coalesce(F.col("d.units"), F.lit(0)).cast("long").alias("units"),
        F.col("d.contribution").alias("contribution"))
    totals = daily.groupBy("location", "brand").agg(
        F.sum("net").cast("decimal(28,2)").alias("net"), F.sum("units").cast("long").alias("units"),
        F.sum("contribution").alias("contribution")).withColumn("column", F.lit("TOTAL"))
    both = cells.unionByName(totals)
    return both.select("location", "brand", "column", "net", "units",
                       ratio("contribution", "net").alias("margin"))


def brand_review(pos: DataFrame, month: dt.date | str | None = None) -> DataFrame:
    """A brand's month against the month before and a year before."""
    lines = branded(pos).withColumn("month", month_start("sale_time"))
    cur = F.lit(month).cast("date") if month else value_of(lines.agg(F.max("month")))
    periods = F.array(
        F.struct(F.lit("current").alias("period"), cur.alias("month")),
        F.struct(F.lit("previous").alias("period"), F.add_months(cur, -1).alias("month")),
        F.struct(F.lit("last_year").alias("period"), F.add_months(cur, -12).alias("month")))
    wanted = lines.filter(F.col("month").isin(cur, F.add_months(cur, -1), F.add_months(cur, -12)))
    per = wanted.groupBy("brand", "month").agg(
        F.sum("total_neto").alias("revenue"), F.sum("cantidad").alias("units"),
        F.sum(F.coalesce(F.col("total_costo"), F.lit(0))).alias("cost"))
    grid = per.select("brand").distinct().select("brand", F.explode(periods).alias("p")) \
        .select("brand", "p.period", "p.month")
    joined = grid.join(per, ["brand", "month"], "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "brand", "period", "month", revenue.alias("revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        ratio("revenue", "units", 4).alias("revenue_per_unit"),
        F.round(1 - ratio("cost", "revenue"), 4).alias("margin"))


def weekly_sales_alerts(pos: DataFrame, as_of: dt.date | str | None = None,
                        own_min_base: float = 3000.0, own_drop: float = -0.20,
                        marketplace_drop: float = -0.10) -> DataFrame:
    """Last 8 dates (including as-of) against the 7 before, per online channel.

    Marketplaces always get a row, also without any sales in both periods.
    """
    day = F.to_date("sale_time")
    end = as_of_or_latest(pos, day, as_of)
    lines = online(pos).filter(on_days("sale_time", F.date_sub(end, 14), end)) \
        .select(location().alias("channel"), day.alias("day"), "total_neto")
    cur = (F.col("day") >= F.date_sub(end, 7)) & (F.col("day") <= end)
    prev = (F.col("day") >= F.date_sub(end, 14)) & (F.col("day") <= F.date_sub(end, 8))
    sums = lines.filter(cur | prev).groupBy("channel").agg(
        F.sum(F.when(cur, F.col("total_neto")).otherwise(0)).alias("current"),
        F.sum(F.when(prev, F.col("total_neto")).otherwise(0)).alias("previous"))
    channels = pos.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ONLINE_LOCALS))).alias("channel"))
    agg = channels.join(sums, "channel", "left").select("channel", *[
        F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(f"{c}_net") for c in ("current", "previous")])
    chg = change("current_net", "previous_net")
    own = F.col("channel") == ECOMMERCE_LOCAL
    severity = (F.when(own, F.when((F.col("previous_net") >= own_min_base) & (chg <= own_drop), "high"))
                .otherwise(F.when(chg <= marketplace_drop, "medium").otherwise("info")))
    return (agg.select("channel", "current_net", "previous_net", chg.alias("change"),
                       severity.alias("severity"))
            .filter(F.col("severity").isNotNull()))


def date_coverage(pos: DataFrame) -> DataFrame:
    """Rows per sale date, and whether that month has rows on its last calendar day."""
    per_day = pos.groupBy(F.to_date("sale_time").alias("sale_date")).agg(F.count(F.lit(1)).alias("rows"))
    month_last = F.max("sale_date").over(Window.partitionBy(F.trunc("sale_date", "month")))
    return per_day.filter(F.col("sale_date").isNotNull()).select(
        "sale_date", "rows", (month_last == F.last_day("sale_date")).alias("month_complete"))


#: Seller codes of the web shops and of the marketplaces.
WEB_SELLERS = ("WEB01", "WEB02")
MARKETPLACE_SELLERS = ("MKA", "MKB")


def resolve_site(pos: DataFrame, prefixes: dict | None = None,
                 brand_sites: dict | None = None) -> DataFrame:
    """Web site of each till line: receipt prefix first, else brand and seller, else the online store's brand.

    A web seller means the brand's own site, a marketplace seller the marketplace
    site, wherever the line was booked.
    ``rule`` records which test resolved the site; ``final_store`` is the site,
    else the physical store.
    """
    by_prefix = map_text(F.substring(F.trim("documento"), 1, 2), prefixes or SITE_BY_RECEIPT_PREFIX)
    brand_sites = brand_sites or {"KESTREL": "kestrel_pe", "MORROW": "morrow_pe", "TANDEM": "tandem_pe",
                                  "ORLA": "orla_pe", "VELO NORTE": "velonorte_pe"}
    loc = location()
    by_brand = F.when(loc == ECOMMERCE_LOCAL, map_text(upper_clean("marca"), brand_sites))
    seller = upper_clean("vendedor")
    by_seller = (F.when(seller.isin(*WEB_SELLERS), map_text(upper_clean("marca"), brand_sites))
                 .when(seller.isin(*MARKETPLACE_SELLERS), F.lit(MARKETPLACE_SITE)))
    site = F.coalesce(by_prefix, by_seller, by_brand, F.when(loc.isin(*MARKETPLACE_LOCALS), F.lit(MARKETPLACE_SITE)))
    rule = (F.when(by_prefix.isNotNull(), "receipt_prefix").when(by_seller.isNotNull(), "seller").when(by_brand.isNotNull(), "brand")
            .when(loc.isin(*MARKETPLACE_LOCALS), "marketplace"))
    return pos.select("*", site.alias("site"), rule.alias("rule"),
                      site.isNotNull().alias("is_ecommerce"),
                      F.coalesce(site, loc).alias("final_store"))


ONLINE_LOCATION_TYPES = ("ECOMMERCE", "MARKETPLACE")


def sales_base(pos: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Every till line with its store and catalogue data: the table that sales reports build on.

    Both lookups are reduced to one row per key before the join, so no line is
    multiplied; lines without a match keep NULLs.
    """
    def known(column: str) -> Column:
        return F.max(F.nullif(upper_clean(column), F.lit("-")))

    stores = locations.groupBy(fold_key("local").alias("_store_key")).agg(
        known("tienda").alias("store"), known("tipo").alias("location_type"))
    latest = F.max_by(F.struct("linea", "genero"), F.struct("updated_at", "id"))
    catalogue = products.groupBy(F.upper(F.trim("codigo_gp")).alias("_sku_key")).agg(latest.alias("_product"), F.lit(True).alias("in_catalogue"))
    joined = (pos.withColumn("_store_key", fold_key("local")).withColumn("_sku_key", F.upper(F.trim("codigo_gp")))
              .join(stores, "_store_key", "left").join(catalogue, "_sku_key", "left"))
    return joined.select(
        F.to_date("sale_time").alias("sale_date"), month_start("sale_time").alias("month"), clean("documento").alias("receipt"),
        upper_clean("local").alias("location"), "store", "location_type",
        F.coalesce(F.col("location_type").isin(*ONLINE_LOCATION_TYPES), F.lit(False)).alias("is_online"),
        F.nullif(upper_clean("marca"), F.lit("UNICO")).alias("brand"), upper_clean("codcolor").alias("model"),
        upper_clean("codigo_gp").alias("sku"), F.col("_product.linea").alias("line"), F.col("_product.genero").alias("gender"),
        F.col("cantidad").alias("units"), F.col("total_neto").alias("net"), F.col("total_costo").alias("cost"),
        F.col("contribucion").alias("contribution"), F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"))


# Product segments: name -> (till column, keywords searched in its trimmed upper-cased text).
# A line can fall in several segments.
DEFAULT_SALES_SEGMENTS = {
    "core": ("coleccion", ["CORE"]),
    "platform": ("descripcion", ["PLAT"]),
}


def segment_share(pos: DataFrame, segments: dict | None = None) -> DataFrame:
    """Online net, units, share of the site-month's net and margin of each keyword segment.

    One aggregation per site and month carries a conditional sum per segment,
    so overlapping segments each see all their lines; the result is then
    unpivoted to one row per site, month and segment.  Margin is contribution
    over net.
    """
    segments = segments or DEFAULT_SALES_SEGMENTS
    lines = online(pos).withColumn("site", pos_site()).filter(F.col("site").isNotNull())

    def hit(column: str, words: list[str]) -> Column:
        text = upper_clean(column)
        return F.coalesce(F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.instr(text, w) > 0),
                          F.lit(False))

    sums = []
    for i, (name, (column, words)) in enumerate(segments.items()):
        match = hit(column, words)
        sums += [F.sum(F.when(match, F.col("total_neto")).otherwise(0)).alias(f"_n{i}"),
                 F.sum(F.when(match, F.col("cantidad")).otherwise(0)).alias(f"_u{i}"),
                 F.sum(F.when(match, F.coalesce(F.col("contribucion"), F.lit(0))).otherwise(0)).alias(f"_c{i}")]
    agg = lines.groupBy("site", month_start("sale_time").alias("month")).agg(
        F.sum("total_neto").alias("site_net"), *sums)
    rows = F.array(*[F.struct(F.lit(name).alias("segment"), F.col(f"_n{i}").alias("net"),
                              F.col(f"_u{i}").alias("units"), F.col(f"_c{i}").alias("contribution"))
                     for i, name in enumerate(segments)])
    long = agg.select("site", "month", "site_net", F.explode(rows).alias("s")).select(
        "site", "month", "s.segment", "s.net", "s.units", "site_net", "s.contribution")
    return long.select("site", "month", "segment", "net", "units",
                       ratio("net", "site_net", 4).alias("share"),
                       ratio("contribution", "net", 4).alias("margin"))
