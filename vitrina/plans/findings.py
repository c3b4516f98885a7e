"""Diagnosis: site-month metrics, rule-based findings, scorecards per audience and the daily digest.

Every site and month is handled in one pass: the metrics of each source are
aggregated to the (site, month) grain, joined, and the rules are column
expressions over that one wide row.  Rules emit findings as an array of
structs that is exploded; a site-month where nothing fired gets one
all-clear row, so an empty result never passes for a clean bill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import TAX_FACTOR, change, ratio
from vitrina.functions.periods import as_of_or_latest, month_start, on_days, with_year_before
from vitrina.functions.ranking import keep_latest
from vitrina.functions.text import clean, upper_clean
from vitrina.functions.values import value_of
from vitrina.operators import delivery as D
from vitrina.operators import devices as DV
from vitrina.operators import merchandise as M
from vitrina.operators import orders as O
from vitrina.operators import sales as S
from vitrina.operators import stock as ST
from vitrina.operators import traffic as T
from vitrina.operators import ux as UX
from vitrina.operators import zones as Z
from vitrina.operators.sites import MARKETPLACE_SITE
from vitrina.session import shared_root, work_path

SEVERITY_RANK = {"high": 1, "medium": 2, "info": 3}
CAPITAL_ZONE = "LIMA METROPOLITANA"
# Brands each web site sells; a site missing here sells every brand.
SITE_BRANDS = {
    "kestrel_pe": ["KESTREL"],
    "morrow_pe": ["MORROW"],
    "tandem_pe": ["TANDEM"],
    "orla_pe": ["ORLA"],
    "velonorte_pe": ["VELO NORTE"],
}
FINDING_SCHEMA = "struct<area:string, rule_id:string, subject:string, severity:string, value:double, baseline:double>"

# Sections and the profiles that see them.
PROFILES = {
    "full": ["sales", "orders", "traffic", "campaigns", "products", "stock", "findings"],
    "commercial": ["sales", "orders", "products", "stock", "findings"],
    "executive": ["sales", "findings"],
    "marketing": ["traffic", "campaigns", "findings"],
}
SECTION_METRICS = {
    "sales": ["net", "contribution", "units", "margin", "net_ly", "net_change", "margin_ly", "promo_share"],
    "orders": ["paid_orders", "weak_methods", "repeat_share", "known_orders", "capital_share"],
    "traffic": ["sessions", "bounce", "bounce_ly", "social_sessions", "social_cr", "search_cr"],
    "campaigns": ["named_share", "top_campaign_sessions", "top_campaign_cr"],
    "products": ["top3_share", "top_views", "view_rate", "view_rate_ly"],
    "stock": ["web_stock", "stock_cover"],
}


def _site_of_pos() -> Column:
    return S.pos_site()


def sales_metrics(pos: DataFrame) -> DataFrame:
    """Online till sales per site and month with last year's values and the promotional unit share."""
    lines = S.online(pos).withColumn("site", _site_of_pos()).filter(F.col("site").isNotNull())
    band = F.round((F.col("full_precio") - F.col("precio")) * 10 / F.col("full_precio"), 0) * 10
    monthly = lines.groupBy("site", month_start("sale_time").alias("month")).agg(
        F.sum("total_neto").cast("double").alias("net"),
        F.sum(F.coalesce("contribucion", F.lit(0))).cast("double").alias("contribution"),
        F.sum("cantidad").alias("units"),
        F.sum(F.when((F.col("full_precio") > 0) & (band > 20), F.col("cantidad")).otherwise(0)).alias("_promo"),
        F.sum(F.when(F.col("full_precio") > 0, F.col("cantidad")).otherwise(0)).alias("_priced"))
    monthly = monthly.withColumn("margin", ratio("contribution", "net")) \
        .withColumn("promo_share", ratio("_promo", "_priced")).drop("_promo", "_priced")
    monthly = with_year_before(monthly, ["site"], "month", {"net": "net_ly", "margin": "margin_ly"})
    return monthly.withColumn("net_change", change("net", "net_ly"))


def product_metrics(pos: DataFrame, items: DataFrame) -> DataFrame:
    """Top-3 share of the top-15 models' units, the views of those models, and the view-to-purchase rate against last year."""
    lines = S.online(pos).withColumn("site", _site_of_pos()).filter(F.col("site").isNotNull())
    per_model = lines.groupBy("site", month_start("sale_time").alias("month"), F.trim("codcolor").alias("m")) \
        .agg(F.sum("cantidad").alias("u")).filter(F.col("u") > 0)
    ranked = per_model.withColumn("_r", F.row_number().over(
        Window.partitionBy("site", "month").orderBy(F.desc("u"), F.asc("m")))).filter("_r <= 15")
    tagged = items.withColumn("month", month_start("end_date"))
    latest = keep_latest(tagged, ["property_id", "month"], "end_date")
    views = latest.groupBy(F.col("property_name").alias("site"), "month", F.upper(F.trim("item_id")).alias("m")).agg(
        F.sum("items_viewed").alias("v"))
    conc = ranked.withColumn("m", F.upper("m")).join(views, ["site", "month", "m"], "left").groupBy("site", "month").agg(
        ratio(F.sum(F.when(F.col("_r") <= 3, F.col("u")).otherwise(0)), F.sum("u")).alias("top3_share"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("top_views"))
    rates = latest.groupBy(F.col("property_name").alias("site"), "month").agg(
        ratio(F.sum("items_purchased"), F.sum("items_viewed")).alias("view_rate"))
    rates = with_year_before(rates, ["site"], "month", {"view_rate": "view_rate_ly"})
    return conc.join(rates, ["site", "month"], "full")


def order_metrics(orders: DataFrame, lead_times: DataFrame, min_method_orders: int = 30, min_conversion: float = 0.60) -> DataFrame:
    """Paid orders, weak payment methods, repeat share and capital-zone share per site and month."""
    o = Z.assign_zones(orders, lead_times).withColumn("month", F.trunc(F.to_date("created"), "month"))
    base = o.groupBy("site", "month").agg(
        F.count(F.when(F.col("paid"), 1)).alias("paid_orders"),
        ratio(F.count(F.when(F.col("paid") & (F.col("zone") == CAPITAL_ZONE), 1)),
              F.count(F.when(F.col("paid"), 1))).alias("capital_share"))
    methods = (o.filter(clean("payment_method").isNotNull())
               .groupBy("site", "month", clean("payment_method").alias("method"))
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("paid"), 1)).alias("p")))
    weak = (methods.filter((F.col("n") >= min_method_orders) & (F.col("p") / F.col("n") < min_conversion))
            .groupBy("site", "month").agg(F.count(F.lit(1)).alias("weak_methods")))
    repeat = O.repeat_purchases(orders).select("site", "month", "repeat_share", "known_orders")
    return base.join(weak, ["site", "month"], "left").join(repeat, ["site", "month"], "left") \
        .withColumn("weak_methods", F.coalesce("weak_methods", F.lit(0)))


def traffic_metrics(current: DataFrame, placeholders: tuple = T.CAMPAIGN_PLACEHOLDERS) -> DataFrame:
    """Sessions, bounce against last year, paid social against paid search, and campaign health."""
    t = current.withColumn("month", month_start("date")).withColumn("site", F.col("property_name"))
    group = F.lower(F.col("channel_group"))

    def cr_of(g: str) -> Column:
        return ratio(F.sum(F.when(group == g, F.col("ecommerce_purchases")).otherwise(0.0)),
                     F.sum(F.when(group == g, F.col("sessions")).otherwise(0.0)))

    base = t.groupBy("site", "month").agg(
        F.sum("sessions").alias("sessions"),
        (1 - ratio(F.sum("engaged_sessions"), F.sum("sessions"))).alias("bounce"),
        F.sum(F.when(group == "paid social", F.col("sessions")).otherwise(0.0)).alias("social_sessions"),
        cr_of("paid social").alias("social_cr"), cr_of("paid search").alias("search_cr"),
        ratio(F.sum(F.when(~F.lower(F.trim("campaign")).isin(*placeholders), F.col("sessions")).otherwise(0.0)),
              F.sum("sessions")).alias("named_share"))
    named = t.filter(~F.lower(F.trim("campaign")).isin(*placeholders)).groupBy("site", "month", "campaign").agg(
        F.sum("sessions").alias("s"), F.sum("ecommerce_purchases").alias("p"))
    top = named.withColumn("_r", F.row_number().over(
        Window.partitionBy("site", "month").orderBy(F.desc("s"), F.asc("campaign")))).filter("_r = 1") \
        .select("site", "month", F.col("s").alias("top_campaign_sessions"),
                ratio("p", "s").alias("top_campaign_cr"))
    base = with_year_before(base, ["site"], "month", {"bounce": "bounce_ly"})
    return base.join(top, ["site", "month"], "left")


def stock_metrics(parsed_stock: DataFrame, sales: DataFrame, site_brands: dict | None = None) -> DataFrame:
    """Web stock of the site's brands at each month end, and months of cover at that month's sales."""
    site_brands = site_brands or SITE_BRANDS
    months = sales.select("site", "month", "units").filter(F.col("site") != "marketplace")
    cutoffs = months.select(F.last_day("month").alias("cutoff")).distinct()
    snap = ST.as_of_snapshot(parsed_stock.filter("web_enabled"), cutoffs)
    per_brand = snap.groupBy("cutoff", upper_clean("marca").alias("brand")).agg(F.sum("stock").alias("stock"))
    pairs = []
    for site, brands in site_brands.items():
        for b in brands:
            pairs.append(F.struct(F.lit(site).alias("site"), F.lit(b).alias("brand")))
    brand_of = months.select("site").distinct().withColumn(
        "_pairs", F.filter(F.array(*pairs), lambda p: p["site"] == F.col("site")))
    own = brand_of.select("site", F.explode_outer("_pairs").alias("p")).select("site", F.col("p.brand").alias("brand"))
    site_stock = months.withColumn("cutoff", F.last_day("month")).join(own, "site", "left")
    joined = site_stock.join(per_brand, ["cutoff", "brand"], "left") \
        .withColumn("stock", F.when(F.col("brand").isNull(), F.lit(None)).otherwise(F.col("stock")))
    multi = per_brand.groupBy("cutoff").agg(F.sum("stock").alias("_all"))
    agg = joined.join(multi, "cutoff", "left").groupBy("site", "month").agg(
        F.coalesce(F.sum("stock"), F.max("_all")).alias("web_stock"), F.max("units").alias("units"))
    return agg.select("site", "month", "web_stock", ratio("web_stock", "units").alias("stock_cover"))


def sales_trend(pos: DataFrame, current_traffic: DataFrame, months: int = 3,
                as_of: dt.date | str | None = None) -> DataFrame:
    """Online net, margin and session conversion per site over the last ``months`` months.

    The months end at the month of ``as_of`` (default: the latest sale).  Every
    site with sales or traffic gets every month: a month without sales has
    net 0 and no margin, one without traffic no conversion.  The calendar is
    generated per site with ``sequence``, not by joining.
    """
    lines = S.online(pos).withColumn("site", _site_of_pos()).filter(F.col("site").isNotNull())
    end = F.trunc(as_of_or_latest(pos, F.to_date("sale_time"), as_of), "month")
    start = F.add_months(end, -(months - 1))
    sales = lines.filter(on_days("sale_time", start, F.last_day(end))).groupBy("site", month_start("sale_time").alias("month")) \
        .agg(F.sum("total_neto").cast("double").alias("net"),
             F.sum(F.coalesce("contribucion", F.lit(0))).cast("double").alias("_c"))
    traffic = current_traffic.filter(month_start("date").between(start, end)).groupBy(
        F.col("property_name").alias("site"), month_start("date").alias("month")).agg(
        ratio(F.sum("ecommerce_purchases"), F.sum("sessions")).alias("conversion"))
    sites = sales.select("site").union(traffic.select("site")).filter(F.col("site").isNotNull()).distinct()
    calendar = sites.select("site", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    joined = calendar.join(sales, ["site", "month"], "left").join(traffic, ["site", "month"], "left")
    return joined.select("site", "month", F.coalesce("net", F.lit(0.0)).alias("net"),
                         ratio("_c", "net").alias("margin"), "conversion")


def site_month_metrics(pos: DataFrame, orders: DataFrame, current_traffic: DataFrame, items: DataFrame,
                       parsed_stock: DataFrame, lead_times: DataFrame) -> DataFrame:
    """One wide row of metrics per site and month, from every source that has the site-month.

    The order table (one row per order, built by a full shuffle of the order
    rows) feeds three order sections, so it is materialised once in the shared
    folder instead of being rebuilt by each; the site-month sales table feeds
    the sales and stock sections and is written once too, so the till lines
    are not re-scanned for the stock section's months and sites.
    """
    sales = materialize(sales_metrics(pos), "scorecard_sales")
    parts = [sales, order_metrics(materialize(orders, "scorecard_orders"), lead_times), traffic_metrics(current_traffic), product_metrics(pos, items),
             stock_metrics(parsed_stock, sales)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, ["site", "month"], "full")
    return out


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a small table that several sections read, once, in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a large intermediate that several sections read as Parquet under the shared folder and
    read it back, so the readers share one computation and a lost executor only costs a re-read."""
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _finding(area: str, rule: str, subject: Column | str, severity: Column | str,
             value: Column, baseline: Column | None = None) -> Column:
    subj = F.lit(subject) if isinstance(subject, str) else subject
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.struct(F.lit(area).alias("area"), F.lit(rule).alias("rule_id"), subj.cast("string").alias("subject"),
                    sev.alias("severity"), value.cast("double").alias("value"),
                    (baseline if baseline is not None else F.lit(None)).cast("double").alias("baseline"))


RULES_IN_ORDER = ["net_sales_yoy", "margin", "promo_units", "top3_concentration", "payment_conversion",
                  "repeat_share", "capital_zone", "bounce_yoy", "paid_social", "view_rate_yoy",
                  "named_campaigns", "weak_campaign", "product_views", "stock_cover", "all_clear"]


def scorecard_findings(metrics: DataFrame) -> DataFrame:
    """Apply the diagnostic rules to every site-month; returns one row per finding."""
    c = F.col
    rules = [
        F.when(c("net_change") <= -0.10, _finding("sales", "net_sales_yoy", "net sales", "high", c("net_change"), c("net_ly")))
        .when(c("net_change") >= 0.10, _finding("sales", "net_sales_yoy", "net sales", "info", c("net_change"), c("net_ly"))),
        F.when((c("margin") != 0) & (c("margin") < 0.30), _finding("sales", "margin", "margin", "high", c("margin"), F.lit(0.30)))
        .when(change("margin", "margin_ly") <= -0.08, _finding("sales", "margin", "margin", "medium", c("margin"), c("margin_ly"))),
        F.when(c("promo_share") >= 0.50, _finding("sales", "promo_units", "promotional units", "medium", c("promo_share"), F.lit(0.5))),
        F.when(c("top3_share") >= 0.40, _finding("products", "top3_concentration", "top 3 models", "info", c("top3_share"), F.lit(0.4))),
        F.when(c("weak_methods") > 0, _finding("payments", "payment_conversion", "payment methods", "medium", c("weak_methods"), F.lit(0.6))),
        F.when((c("known_orders") >= 30) & (c("repeat_share") < 0.20),
               _finding("customers", "repeat_share", "repeat customers", "medium", c("repeat_share"), F.lit(0.2))),
        F.when(c("capital_share") >= 0.65, _finding("delivery", "capital_zone", CAPITAL_ZONE, "info", c("capital_share"), F.lit(0.65))),
        F.when(change("bounce", "bounce_ly") >= 0.08, _finding("traffic", "bounce_yoy", "bounce", "medium", c("bounce"), c("bounce_ly"))),
        F.when((c("social_sessions") > 1000) & (c("social_cr") > 0) & (c("search_cr") > 0)
               & (c("social_cr") < 0.6 * c("search_cr")),
               _finding("traffic", "paid_social", "paid social", "medium", c("social_cr"), c("search_cr"))),
        F.when((c("view_rate") != 0) & (change("view_rate", "view_rate_ly") <= -0.15),
               _finding("products", "view_rate_yoy", "view to purchase", "medium", c("view_rate"), c("view_rate_ly"))),
        F.when((c("sessions") > 500) & (c("named_share") > 0) & (c("named_share") < 0.10),
               _finding("campaigns", "named_campaigns", "named campaigns", "medium", c("named_share"), F.lit(0.1))),
        F.when((c("sessions") > 500) & (c("named_share") > 0) & (c("top_campaign_sessions") >= 300)
               & (c("top_campaign_cr") < 0.005),
               _finding("campaigns", "weak_campaign", "largest campaign", "medium", c("top_campaign_cr"), F.lit(0.005))),
        F.when((c("top_views") == 0) & (c("site") != MARKETPLACE_SITE),
               _finding("products", "product_views", "views of the top models", "info", c("top_views"))),
        F.when(c("stock_cover") >= 4, _finding("stock", "stock_cover", "web stock", "medium", c("stock_cover"), F.lit(4.0)))
        .when((c("stock_cover") > 0) & (c("stock_cover") < 1),
              _finding("stock", "stock_cover", "web stock", "high", c("stock_cover"), F.lit(1.0))),
    ]
    fired = F.filter(F.array(*[r.cast(FINDING_SCHEMA) for r in rules]), lambda f: f.isNotNull())
    clear = F.array(_finding("overall", "all_clear", "no findings", "info", F.lit(None)).cast(FINDING_SCHEMA))
    found = F.when(F.size(fired) > 0, fired).otherwise(clear)
    return metrics.select("site", F.col("month").alias("period"), F.explode(found).alias("f")).select(
        "site", "period", "f.*")


def rank_findings(findings: DataFrame, executive: int = 3) -> DataFrame:
    """Order findings per site and period by severity, then rule order; the first few go to executives."""
    sev = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in SEVERITY_RANK.items()
                                                     for x in (F.lit(k), F.lit(v))]), F.col("severity")), F.lit(9))
    order = F.array_position(F.array(*[F.lit(r) for r in RULES_IN_ORDER]), F.col("rule_id"))
    w = Window.partitionBy("site", "period").orderBy(sev, order, F.asc("subject"))
    ranked = findings.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("executive", F.col("rank") <= executive)


def monthly_scorecard(metrics: DataFrame, profiles: dict | None = None) -> DataFrame:
    """Every section of every site-month scorecard, in long form, for each audience profile.

    Rows: profile, section, site, month, item, value, detail.  Metric sections
    carry one row per metric; the findings section carries one row per
    finding (executives get the first three).
    """
    profiles = profiles or PROFILES
    metrics = reuse(metrics)
    numeric = [F.struct(F.lit(section).alias("section"), F.lit(m).alias("item"),
                        F.col(m).cast("double").alias("value"))
               for section, cols in SECTION_METRICS.items() for m in cols]
    long = metrics.select("site", "month", F.explode(F.array(*numeric)).alias("x")).select(
        "site", "month", "x.section", "x.item", "x.value", F.lit(None).cast("string").alias("detail"),
        F.lit(None).cast("int").alias("_rank")).filter(F.col("value").isNotNull())
    ranked = rank_findings(scorecard_findings(metrics))
    finds = ranked.select("site", F.col("period").alias("month"), F.lit("findings").alias("section"),
                          F.col("rule_id").alias("item"), "value",
                          F.concat_ws(" | ", "severity", "area", "subject").alias("detail"),
                          F.col("rank").alias("_rank"))
    both = long.unionByName(finds)
    pairs = [F.struct(F.lit(p).alias("profile"), F.lit(s).alias("section"))
             for p, sections in profiles.items() for s in sections]
    per_profile = both.withColumn("_p", F.filter(F.array(*pairs), lambda x: x["section"] == F.col("section")))
    out = per_profile.select("*", F.explode("_p").alias("pp")).select(
        F.col("pp.profile").alias("profile"), "section", "site", "month", "item", "value", "detail", "_rank")
    out = out.filter(~((F.col("profile") == "executive") & (F.col("section") == "findings") & (F.col("_rank") > 3)))
    return out.drop("_rank")


def publish_sections(scorecard: DataFrame, path: str) -> DataFrame:
    """Write each profile's non-empty sections, partitioned by profile and section.

    Only sections with rows produce partitions, so empty sections are never
    published.  Returns the manifest of what was written.
    """
    scorecard.write.mode("overwrite").partitionBy("profile", "section").parquet(path)
    written = scorecard.sparkSession.read.parquet(path)
    return written.groupBy("profile", "section").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("site", "month").alias("site_months")) \
        .withColumn("path", F.concat(F.lit(path + "/profile="), F.col("profile"), F.lit("/section="),
                                     F.col("section")))


DIGEST_SCHEMA = "area string, rule_id string, site string, subject string, severity string, value double, detail string"


def daily_digest(pos: DataFrame, orders: DataFrame, current_traffic: DataFrame, items: DataFrame,
                 ux_measures: DataFrame, lead_times: DataFrame, parsed_stock: DataFrame,
                 device_traffic: DataFrame) -> DataFrame:
    """One table of the day's alerts across sales, conversion, UX, tracking, payments, delivery and stock."""
    def shape(df: DataFrame, area: str, rule: str, site: Column, subject: Column, severity: Column,
              value: Column, detail: Column) -> DataFrame:
        return df.select(F.lit(area).alias("area"), F.lit(rule).alias("rule_id"), site.cast("string").alias("site"),
                         subject.cast("string").alias("subject"), severity.alias("severity"),
                         value.cast("double").alias("value"), detail.cast("string").alias("detail"))

    c = F.col
    parts = [
        shape(S.weekly_sales_alerts(pos), "sales", "weekly_sales", c("channel"), c("channel"), c("severity"),
              c("change"), F.concat_ws(" vs ", c("current_net").cast("string"), c("previous_net").cast("string"))),
        shape(M.conversion_shifts(items), "conversion", "cart_rate_shift", c("site"), F.lit("cart rate"),
              c("severity"), c("change"), c("month").cast("string")),
        shape(M.leak_causes(items, parsed_stock), "conversion", "funnel_leak", c("site"), c("item_id"),
              c("severity"), c("gap"), c("cause")),
        shape(UX.ux_hotspots(ux_measures), "ux", "ux_hotspot", c("site"), c("page"), c("severity"), c("risk"),
              F.coalesce(c("driver"), F.lit(""))),
        shape(T.channel_quality(current_traffic).filter(c("flag").isNotNull()).filter(
            c("month") == value_of(current_traffic.agg(F.trunc(F.max("date"), "month")))),
            "tracking", "channel_mix", c("site"), c("flag"), F.lit("medium"), c("direct_session_share"),
            c("month").cast("string")),
        shape(DV.trust_alerts(device_traffic, current_traffic), "tracking", "untrusted_traffic", c("site"), c("alert"), c("severity"),
              c("share"), F.lit(None)),
        shape(O.financing_decisions(orders).filter(c("decision") == "cut"), "payments", "cut_instalments",
              F.lit(None), c("method"), F.lit("medium"), c("conversion"), c("decision")),
        shape(D.courier_gaps(lead_times).filter("flagged"), "delivery", "slow_courier", F.lit(None), c("zone"),
              F.lit("medium"), c("gap_days"), F.concat_ws(" vs ", c("slowest"), c("fastest"))),
        shape(M.clearance_candidates(parsed_stock, pos), "stock", "clearance", F.lit(None), c("model"),
              F.lit("info"), c("web_units"), c("description")),
        shape(M.promotion_candidates(parsed_stock, pos, items), "stock", "promote", F.lit(None), c("model"),
              F.lit("info"), c("units"), c("min_views").cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_windows(current_traffic: DataFrame, as_of: dt.date | str | Column | None = None,
                    ranges: tuple = (365, 62), first_days: int = 7) -> DataFrame:
    """Traffic totals that are safe to refresh on ``as_of``.

    A month is recomputed only when complete, and only during the first
    ``first_days`` days of the next month, so a partial month never replaces
    a full one.  Range snapshots slide: each covers the ``n`` days before as_of.
    """
    end = (F.lit(as_of).cast("date") if as_of is not None
           else F.date_add(value_of(current_traffic.agg(F.max("date"))), 1))
    t = current_traffic.withColumn("site", F.col("property_name"))
    prev_start = F.add_months(F.trunc(end, "month"), -1)
    prev_end = F.date_sub(F.trunc(end, "month"), 1)
    month = (t.filter((F.dayofmonth(end) <= first_days) & F.col("date").between(prev_start, prev_end))
             .groupBy("site").agg(F.sum("sessions").alias("sessions"), F.sum("ecommerce_purchases").alias("purchases"),
                                  F.sum("purchase_revenue").alias("revenue"))
             .select(F.lit("month").alias("kind"), "site", prev_start.alias("period_start"),
                     prev_end.alias("period_end"), "sessions", "purchases", "revenue"))
    out = month
    for n in ranges:
        lo = F.date_sub(end, n)
        hi = F.date_sub(end, 1)
        part = (t.filter(F.col("date").between(lo, hi)).groupBy("site")
                .agg(F.sum("sessions").alias("sessions"), F.sum("ecommerce_purchases").alias("purchases"),
                     F.sum("purchase_revenue").alias("revenue"))
                .select(F.lit(f"range_{n}").alias("kind"), "site", lo.alias("period_start"), hi.alias("period_end"),
                        "sessions", "purchases", "revenue"))
        out = out.unionByName(part)
    return out
