"""Traffic certification: how far the web-analytics numbers can be trusted, per site.

Two sources are read side by side and never mixed: page telemetry (sessions
per URL) gives the share of sessions spent on utility and size-chart pages,
and channel traffic gives the share of sessions and revenue credited to
Direct, both over the trailing months of each source.  Each share uses
its own source's total, because the two reports do not reconcile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.numbers import ratio
from vitrina.functions.values import value_of
from vitrina.operators import ux as UX

DIRECT = "direct"


def certify_traffic(ux_measures: DataFrame, current_traffic: DataFrame, months: int = 12,
                    last: Column | None = None) -> DataFrame:
    """Per site: page sessions with utility and size-chart shares, and Direct's session and revenue shares.

    Page sessions are the Traffic rows of the URL-by-device report (each
    telemetry row once, by its hash) extracted in the ``months`` months up to
    the latest extraction; channel shares cover the ``months`` months up to
    ``last``, by default the latest traffic date.  Shares are rounded to 3 decimals.
    """
    rows = ux_measures.filter((F.col("report_name") == "url_device") & (F.col("metric_name") == "Traffic"))
    newest = value_of(rows.agg(F.max("extraction_date_utc")))
    pages = rows.filter(F.col("extraction_date_utc") > F.add_months(newest, -months)).dropDuplicates(["row_hash"])
    kind = UX.page_type(F.col("url"))
    page_side = pages.groupBy(F.col("project_name").alias("site")).agg(
        F.sum("sessions").alias("page_sessions"),
        F.sum(F.when(kind.isin(*UX.UTILITY_PAGE_TYPES), F.col("sessions")).otherwise(0.0)).alias("_util"),
        F.sum(F.when(kind == "size_chart", F.col("sessions")).otherwise(0.0)).alias("size_chart_sessions"))
    last = value_of(current_traffic.agg(F.max("date"))) if last is None else last
    recent = current_traffic.filter(F.col("date") > F.add_months(last, -months))
    direct = F.lower(F.trim("channel_group")) == DIRECT
    channel_side = recent.groupBy(F.col("property_name").alias("site")).agg(
        F.sum("sessions").alias("channel_sessions"), F.sum("purchase_revenue").alias("_rev"),
        F.sum(F.when(direct, F.col("sessions")).otherwise(0.0)).alias("_ds"),
        F.sum(F.when(direct, F.col("purchase_revenue")).otherwise(0.0)).alias("_dr"))
    joined = page_side.join(channel_side, "site", "full")
    return joined.select(
        "site", "page_sessions", ratio("_util", "page_sessions", 3).alias("utility_share"),
        "size_chart_sessions", ratio("size_chart_sessions", "page_sessions", 3).alias("size_chart_share"),
        "channel_sessions", ratio("_ds", "channel_sessions", 3).alias("direct_session_share"),
        ratio("_dr", "_rev", 3).alias("direct_revenue_share"))


def tracking_defects(certification: DataFrame, min_size_chart_sessions: float = 100_000.0,
                     min_page_sessions: float = 50_000.0, direct_sessions: float = 0.40,
                     direct_revenue: float = 0.35) -> DataFrame:
    """High-severity tracking defects: size-chart pages drawing too many sessions, or an anomalous Direct share.

    The Direct check only applies to sites with enough page sessions for the shares to mean something.
    One row per site and defect.
    """
    c = F.col
    size_chart = certification.filter(c("size_chart_sessions") >= min_size_chart_sessions).select(
        "site", F.lit("size_chart_sessions").alias("defect"), c("size_chart_sessions").alias("value"),
        F.lit(min_size_chart_sessions).alias("limit"))
    anomalous = (c("page_sessions") >= min_page_sessions) & (
        (c("direct_session_share") >= direct_sessions) | (c("direct_revenue_share") >= direct_revenue))
    direct = certification.filter(anomalous).select(
        "site", F.lit("direct_attribution").alias("defect"), c("direct_revenue_share").alias("value"),
        F.lit(direct_revenue).alias("limit"))
    return size_chart.unionByName(direct).withColumn("severity", F.lit("high"))
