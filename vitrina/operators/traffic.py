"""Web-analytics traffic: load rule, site-month summaries, channels, campaigns and attribution.

Traffic arrives pre-aggregated per site, day, channel group, source, medium and
campaign, and the same window is re-extracted by later runs with drifted
measures.  ``current_traffic`` keeps only the latest extraction per key; every
other job starts from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import ratio
from vitrina.functions.periods import month_start, traffic_light
from vitrina.functions.ranking import top_k
from vitrina.functions.text import clean, map_text
from vitrina.functions.values import value_of
from vitrina.sinks.tables import materialize

NOT_SET = "(not set)"
DIMENSIONS = {
    "channel_group": "session_default_channel_group",
    "source": "session_source",
    "medium": "session_medium",
    "campaign": "session_campaign_name",
}
TRAFFIC_KEY = ["property_id", "date", "channel_group", "source", "medium", "campaign"]
MEASURES = ["sessions", "engaged_sessions", "total_users", "ecommerce_purchases", "purchase_revenue"]

# Trimmed, lower-cased channel group -> owning team.
CHANNEL_OWNERS = {
    "paid search": "media",
    "paid social": "media",
    "paid shopping": "media",
    "cross-network": "media",
    "display": "media",
    "organic search": "seo",
    "email": "crm",
    "organic social": "social",
}
UNMAPPED = "unmapped"

# Campaign names that mean "no campaign" (compared lower-cased).
CAMPAIGN_PLACEHOLDERS = ("(direct)", "(organic)", "(not set)", "(referral)", "(cross-network)",
                         "(none)", "")


def current_traffic(traffic: DataFrame) -> DataFrame:
    """One row per key from the latest extraction (greatest extracted_at, then run_id).

    Rows of that extraction are summed with NULL as 0; property_name is the
    latest non-blank value seen for the key.  The window and the aggregate
    share one hash partitioning on the key.  A key's rows come only from the
    runs that extracted its day (a few rows each), so a window partition stays
    small however large the table grows.
    """
    dims = [F.coalesce(clean(src), F.lit(NOT_SET)).alias(name) for name, src in DIMENSIONS.items()]
    t = traffic.select("property_id", "date", *dims, clean("property_name").alias("_name"),
                       *MEASURES, "run_id", "extracted_at")
    w = Window.partitionBy(*TRAFFIC_KEY)
    run = F.struct("extracted_at", "run_id")
    t = (t.withColumn("_latest", F.max(run).over(w))
         .withColumn("_pname", F.max_by("_name", F.when(F.col("_name").isNotNull(), run)).over(w))
         .filter(run == F.col("_latest")))
    return t.groupBy(*TRAFFIC_KEY).agg(
        F.max("_pname").alias("property_name"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES])


def traffic_by_site_day(current: DataFrame) -> DataFrame:
    return current.groupBy(F.col("property_name").alias("site"), "date").agg(
        F.sum("sessions").alias("sessions"), F.sum("ecommerce_purchases").alias("purchases"))


def _zero_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    return ratio(num, den, digits, zero=0.0)


def site_month_summary(current: DataFrame) -> DataFrame:
    """Per site and month, plus a TOTAL site per month; zero denominators give 0."""
    agg = current.rollup(month_start("date").alias("month"), F.col("property_name").alias("site")).agg(
        F.grouping_id().alias("_g"),
        F.sum("sessions").alias("sessions"),
        F.sum("ecommerce_purchases").alias("orders"),
        F.sum("purchase_revenue").alias("revenue")).filter("_g < 3")
    month_total = F.max(F.when(F.col("_g") == 1, F.col("revenue"))).over(Window.partitionBy("month"))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("site")).alias("site"),
        "month", "sessions", "orders", "revenue",
        _zero_ratio("orders", "sessions", 6).alias("cr"),
        _zero_ratio("revenue", "sessions", 6).alias("rps"),
        _zero_ratio("revenue", "orders", 6).alias("ticket"),
        _zero_ratio(F.col("revenue"), month_total, 6).alias("share"))


def channel_summary(current: DataFrame, month: Column | None = None) -> DataFrame:
    """One month (default: the latest) by site and channel group, with rates and shares of the site's month."""
    latest = month if month is not None else value_of(current.agg(F.trunc(F.max("date"), "month")))
    agg = (current.filter(month_start("date") == latest)
           .groupBy(F.col("property_name").alias("site"), "channel_group").agg(
               F.sum("sessions").alias("sessions"),
               F.sum("ecommerce_purchases").alias("orders"),
               F.sum("purchase_revenue").alias("revenue")))
    site = Window.partitionBy("site")
    return agg.select(
        "site", "channel_group", "sessions", "orders", "revenue",
        _zero_ratio("orders", "sessions", 6).alias("cr"),
        _zero_ratio("revenue", "orders", 6).alias("ticket"),
        _zero_ratio(F.col("revenue"), F.sum("revenue").over(site), 6).alias("revenue_share"),
        _zero_ratio(F.col("sessions"), F.sum("sessions").over(site), 6).alias("session_share"))


def channel_quality(current: DataFrame, direct_sessions: float = 0.35, direct_revenue: float = 0.40,
                    unassigned_sessions: float = 0.05) -> DataFrame:
    """Per site and month: Direct and Unassigned shares, and the first mis-tracking flag that holds."""
    group = F.lower(F.col("channel_group"))
    direct = group == "direct"
    unassigned = group.isin("unassigned", NOT_SET)
    agg = current.groupBy(F.col("property_name").alias("site"), month_start("date").alias("month")).agg(
        F.sum("sessions").alias("_s"), F.sum("purchase_revenue").alias("_r"),
        F.sum(F.when(direct, F.col("sessions")).otherwise(0.0)).alias("_ds"),
        F.sum(F.when(direct, F.col("purchase_revenue")).otherwise(0.0)).alias("_dr"),
        F.sum(F.when(unassigned, F.col("sessions")).otherwise(0.0)).alias("_us"))
    out = agg.select(
        "site", "month",
        _zero_ratio("_ds", "_s", 4).alias("direct_session_share"),
        _zero_ratio("_dr", "_r", 4).alias("direct_revenue_share"),
        _zero_ratio("_us", "_s", 4).alias("unassigned_session_share"),
        _zero_ratio("_r", "_s", 4).alias("rps"))
    flag = (F.when(F.col("direct_session_share") > direct_sessions, "direct_sessions")
            .when(F.col("direct_revenue_share") > direct_revenue, "direct_revenue")
            .when(F.col("unassigned_session_share") > unassigned_sessions, "unassigned"))
    return out.withColumn("flag", flag)


def campaign_daily(current: DataFrame, owners: dict | None = None,
                   unmapped: str = UNMAPPED) -> DataFrame:
    """Each kept traffic row with date parts, engagement and the channel's owner."""
    group = F.lower(F.trim("channel_group"))
    return current.select(
        F.col("property_name").alias("site"), "date", "campaign",
        F.trim("channel_group").alias("channel"),
        map_text(group, owners or CHANNEL_OWNERS, F.lit(unmapped)).alias("owner"),
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.weekofyear("date").alias("iso_week"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday"),
        "sessions",
        F.round(ratio(F.col("engaged_sessions") * 100, "sessions", zero=0.0), 2).alias("engagement"))


def map_channels(current: DataFrame, owners: dict | None = None, unmapped: str = UNMAPPED) -> DataFrame:
    """Map channel groups to channel and owner, then re-sum traffic per site, day, channel and owner."""
    group = F.lower(F.trim("channel_group"))
    mapped = current.select(
        F.col("property_name").alias("site"), "date",
        F.trim("channel_group").alias("channel"),
        map_text(group, owners or CHANNEL_OWNERS, F.lit(unmapped)).alias("owner"),
        "sessions", "engaged_sessions", "ecommerce_purchases", "purchase_revenue")
    return mapped.groupBy("site", "date", "owner", "channel").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("engaged_sessions").alias("engaged_sessions"),
        F.sum("ecommerce_purchases").alias("purchases"),
        F.sum("purchase_revenue").alias("revenue"))


def compare_periods(current: DataFrame) -> DataFrame:
    """Traffic light per site, month and metric against the month before."""
    monthly = current.groupBy(F.col("property_name").alias("site"), month_start("date").alias("month")).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("ecommerce_purchases").alias("orders"),
        F.sum("purchase_revenue").alias("revenue"))
    long = monthly.unpivot(["site", "month"], ["sessions", "orders", "revenue"], "metric", "current")
    prev = long.select("site", F.add_months("month", 1).alias("month"), "metric",
                       F.col("current").alias("previous"))
    joined = long.join(prev, ["site", "month", "metric"], "left")
    cur = F.coalesce(F.col("current"), F.lit(0.0))
    chg = F.when(F.col("previous") != 0, cur / F.col("previous") - 1)
    return joined.select("site", "month", "metric", cur.alias("current"), "previous",
                         chg.alias("change"), traffic_light(chg, F.col("previous")).alias("colour"))


def top_campaigns(current: DataFrame, k: int = 15,
                  placeholders: tuple = CAMPAIGN_PLACEHOLDERS) -> DataFrame:
    """Top named campaigns by sessions with conversion and share of all traffic, plus named totals.

    The ranking, the totals and the shares all read one stored row per campaign.
    """
    name = F.col("campaign")
    named = ~F.lower(F.trim(name)).isin(*placeholders)
    per = materialize(current.groupBy("campaign").agg(
        F.sum("sessions").alias("sessions"), F.sum("ecommerce_purchases").alias("purchases"),
        F.sum("purchase_revenue").alias("revenue")))
    all_sessions = value_of(per.agg(F.sum("sessions")))
    named_rows = per.filter(named)
    ranked = top_k(named_rows, [F.desc("sessions"), F.asc("campaign")], k)
    total = named_rows.agg(F.lit(0).alias("rank"), F.lit("NAMED_TOTAL").alias("campaign"),
                           F.coalesce(F.sum("sessions"), F.lit(0.0)).alias("sessions"),
                           F.coalesce(F.sum("purchases"), F.lit(0.0)).alias("purchases"),
                           F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    both = ranked.select("rank", "campaign", "sessions", "purchases", "revenue").unionByName(total)
    return both.select("rank", "campaign", "sessions", "purchases", "revenue",
                       ratio("purchases", "sessions").alias("cr"),
                       ratio(F.col("sessions"), all_sessions).alias("share"))


def channel_revenue(current: DataFrame, period: Column) -> DataFrame:
    """Revenue and sessions per site, period and channel group, with shares of the site-period."""
    agg = current.groupBy(F.col("property_name").alias("site"), period.alias("period"),
                          "channel_group").agg(
        F.sum("purchase_revenue").alias("revenue"), F.sum("sessions").alias("sessions"))
    w = Window.partitionBy("site", "period")
    return agg.select(
        "site", "period", "channel_group",
        _zero_ratio(F.col("revenue"), F.sum("revenue").over(w), 8).alias("revenue_share"),
        _zero_ratio(F.col("sessions"), F.sum("sessions").over(w), 8).alias("session_share"))


def attribute(shares: DataFrame, pos: DataFrame, unattributed: str = "unattributed") -> DataFrame:
    """Spread POS net per site-period over channel groups by revenue share.

    Site-periods with POS sales but no traffic keep their sales on one
    ``unattributed`` row with share 1.  One full join on the site-period does
    both: every share row meets its period's sales, and sales without shares
    come through alone (channel groups are never NULL on the share side).
    """
    joined = shares.join(pos, ["site", "period"], "full")
    orphan = F.col("channel_group").isNull()
    share = F.when(orphan, F.lit(1.0)).otherwise(F.col("revenue_share"))
    return joined.select(
        "site", "period", F.coalesce(F.col("channel_group"), F.lit(unattributed)).alias("channel_group"),
        share.alias("revenue_share"),
        F.when(orphan, F.lit(None).cast("double")).otherwise(F.col("session_share")).alias("session_share"),
        "pos_net", F.round(F.col("pos_net").cast("double") * share, 4).alias("attributed_net"))


def attribute_sales(current: DataFrame, pos_site_day: DataFrame) -> DataFrame:
    """Each site-day's e-commerce till net spread over channel groups by share of tracked revenue."""
    shares = channel_revenue(current, F.col("date"))
    pos = pos_site_day.select("site", F.col("date").alias("period"), "pos_net")
    out = attribute(shares, pos)
    return out.select("site", F.col("period").alias("date"), "channel_group", "revenue_share",
                      "session_share", "pos_net", "attributed_net")


def monthly_attribution(current: DataFrame, pos_site_day: DataFrame) -> DataFrame:
    """Monthly till net per site spread over channel groups by share of the month's tracked revenue."""
    shares = channel_revenue(current, month_start("date"))
    pos = (pos_site_day.groupBy("site", F.trunc("date", "month").alias("period"))
           .agg(F.sum("pos_net").alias("pos_net")))
    out = attribute(shares, pos)
    return out.select("site", F.col("period").alias("month"), "channel_group", "revenue_share", "pos_net",
                      "attributed_net")


def read_traffic_responses(responses: DataFrame, dimensions: list[str], metrics: list[str]) -> DataFrame:
    """Name the positional values of saved analytics responses from a report spec.

    Each response row holds ``rows``: a list of (dimensionValues, metricValues)
    with the values in the order the report asked for them.
    """
    r = responses.select("*", F.explode_outer("rows").alias("_row")).drop("rows")
    named = [F.get(F.col("_row.dimensionValues"), i)["value"].alias(d) for i, d in enumerate(dimensions)]
    values = [F.get(F.col("_row.metricValues"), i)["value"].try_cast("double").alias(m)
              for i, m in enumerate(metrics)]
    keep = [c for c in responses.columns if c != "rows"]
    return r.select(*keep, *named, *values)


def hashed_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds a SHA-256 key for long text keys (page paths, search terms) as ``<col>_hash``."""
    for c in cols:
        df = df.withColumn(f"{c}_hash", F.sha2(F.coalesce(F.col(c), F.lit("")), 256))
    return df


# Paid channel groups (trimmed, lower-cased) folded into three reporting buckets.
PAID_BUCKETS = {
    "paid social": "paid social",
    "paid search": "paid search and cross-network",
    "cross-network": "paid search and cross-network",
    "display": "other paid",
    "paid shopping": "other paid",
    "paid video": "other paid",
    "paid other": "other paid",
}


def channel_mix(current: DataFrame, owners: dict | None = None, paid: dict | None = None,
                unmapped: str = UNMAPPED) -> DataFrame:
    """Traffic mix per site and month, seen by owner, by channel group and by paid bucket.

    Each traffic row is tagged once per view (its owner, its channel group,
    and its paid bucket when it has one) and all views are summed in a single
    aggregation.  Shares are of all the site-month's traffic, so the paid
    buckets show what part of the whole they carry; conversion is purchases
    over sessions.
    """
    group = F.lower(F.trim("channel_group"))
    paid_bucket = map_text(group, paid or PAID_BUCKETS)
    views = F.array_compact(F.array(
        F.struct(F.lit("owner").alias("view"),
                 map_text(group, owners or CHANNEL_OWNERS, F.lit(unmapped)).alias("label")),
        F.struct(F.lit("channel").alias("view"), F.trim("channel_group").alias("label")),
        F.when(paid_bucket.isNotNull(), F.struct(F.lit("paid").alias("view"), paid_bucket.alias("label")))))
    tagged = current.select(F.col("property_name").alias("site"), month_start("date").alias("month"),
                            "sessions", "ecommerce_purchases", "purchase_revenue",
                            F.explode(views).alias("v"))
    agg = tagged.groupBy("site", "month", "v.view", "v.label").agg(
        F.sum("sessions").alias("sessions"), F.sum("purchase_revenue").alias("revenue"),
        F.sum("ecommerce_purchases").alias("purchases"))
    whole = Window.partitionBy("site", "month")
    all_sessions = F.sum(F.when(F.col("view") == "owner", F.col("sessions"))).over(whole)
    all_revenue = F.sum(F.when(F.col("view") == "owner", F.col("revenue"))).over(whole)
    return agg.select("site", "month", "view", "label", "sessions", "revenue", "purchases",
                      ratio(F.col("sessions"), all_sessions, 6).alias("session_share"),
                      ratio(F.col("revenue"), all_revenue, 6).alias("revenue_share"),
                      ratio("purchases", "sessions", 6).alias("conversion"))
