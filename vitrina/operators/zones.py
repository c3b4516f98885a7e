"""Delivery zones of orders, learned from delivery records, and sales per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import DEFAULT_PROFIT_RATE, TAX_FACTOR, ratio
from vitrina.functions.text import fold_key, map_text, upper_clean
from vitrina.operators import sales as S
from vitrina.operators.delivery import dedupe_lead_times

NO_DATA = "SIN DATO"
OTHER = "OTROS"
# Spellings of a region that mean the same department (after folding case and accents).
REGION_ALIASES = {
    "LIMA METROPOLITANA": "LIMA",
    "PROV. CONST. DEL CALLAO": "CALLAO",
    "PROVINCIA CONSTITUCIONAL DEL CALLAO": "CALLAO",
}


def assign_zones(orders: DataFrame, lead_times: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Adds ``region_key`` (folded, alias-resolved) and the delivery ``zone``.

    The zone is the one on the order's own delivery record.  An order without one gets the
    zone to which most orders of its region went (ties by name), so no table of regions
    has to be kept; without a region it is no data, in a region never delivered to, other.
    """
    folded = fold_key("region")
    key = F.when(folded != "", map_text(folded, aliases or REGION_ALIASES, folded))
    zone = F.nullif(upper_clean("logistics_zone"), F.lit(NO_DATA))
    delivered = dedupe_lead_times(lead_times).select(F.col("order_id").alias("id"), zone.alias("_own"))
    orders = orders.withColumn("region_key", key).join(delivered, "id", "left")
    usual = orders.filter("region_key IS NOT NULL AND _own IS NOT NULL").groupBy("region_key", "_own").agg(F.count("*").alias("_n")) \
        .groupBy("region_key").agg(F.min_by("_own", F.struct(-F.col("_n"), "_own")).alias("_usual"))
    return orders.join(usual, "region_key", "left").withColumn("zone", F.coalesce(
        "_own", "_usual", F.when(F.col("region_key").isNull(), NO_DATA).otherwise(OTHER))).drop("_own", "_usual")


def pos_month_margin(pos: DataFrame) -> DataFrame:
    """E-commerce till margin (contribution / net) per month."""
    lines = S.online(pos)
    return lines.groupBy(F.trunc(F.to_date("sale_time"), "month").alias("month")).agg(
        ratio(F.sum(F.coalesce("contribucion", F.lit(0))), F.sum("total_neto")).alias("margin"))


def zone_sales(orders: DataFrame, lead_times: DataFrame, pos: DataFrame, profit_rate: float = DEFAULT_PROFIT_RATE,
               top_regions: int = 3) -> DataFrame:
    """Paid orders, units, UPT, net, shipping, share, top regions and estimated profit per zone.

    Profit uses the month's e-commerce till margin, else the default rate.
    """
    paid = assign_zones(orders, lead_times).filter("paid").withColumn("month", F.trunc(F.to_date("created"), "month"))
    margins = pos_month_margin(pos)
    net = F.col("item_sales").cast("double") / TAX_FACTOR
    rows = paid.join(margins, "month", "left").select(
        "zone", "region_key", "units", "shipping", net.alias("net"),
        (net * F.coalesce(F.col("margin"), F.lit(profit_rate))).alias("profit"))
    per_region = rows.groupBy("zone", "region_key").agg(F.count(F.lit(1)).alias("n"))
    tops = per_region.filter(F.col("region_key").isNotNull()).groupBy("zone").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), F.col("region_key")))), 1, top_regions)
        .alias("_top"))
    agg = rows.rollup("zone").agg(
        F.grouping("zone").alias("_g"), F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
        F.sum("net").alias("net"), F.avg(F.col("shipping").cast("double")).alias("avg_shipping"),
        F.sum("profit").alias("profit"))
    total = F.max(F.when(F.col("_g") == 1, F.col("orders"))).over(Window.partitionBy())
    out = agg.join(tops, "zone", "left")
    return out.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("zone")).alias("zone"),
        "orders", "units", ratio("units", "orders", 4).alias("upt"), F.round("net", 2).alias("net"),
        F.round("avg_shipping", 2).alias("avg_shipping"), ratio(F.col("orders"), total, 4).alias("order_share"),
        F.transform(F.coalesce("_top", F.array()), lambda s: s["region_key"]).alias("top_regions"),
        F.round("profit", 2).alias("profit"))
