"""Scorecard rules, delivery zones and refresh windows on small rows made up here."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vitrina.operators import traffic, zones
from vitrina.plans import findings, jobs
from vitrina.sources.tables import Tables

MONTH = dt.date(2025, 5, 1)
# One site-month in which no rule fires.
QUIET = {"net": 100.0, "net_ly": 100.0, "net_change": 0.0, "margin": 0.4, "margin_ly": 0.4, "promo_share": 0.2, "top3_share": 0.2, "top_views": 9.0,
         "weak_methods": 0.0, "known_orders": 50.0, "repeat_share": 0.3, "capital_share": 0.5, "bounce": 0.4, "bounce_ly": 0.4,
         "social_sessions": 2000.0, "social_cr": 0.02, "search_cr": 0.02, "view_rate": 0.1, "view_rate_ly": 0.1, "sessions": 5000.0,
         "named_share": 0.5, "top_campaign_sessions": 400.0, "top_campaign_cr": 0.01, "stock_cover": 2.0}
# What makes each rule fire at its limit, the severity, and a value just short of it.
RULES = [
    ("net_sales_yoy", {"net_change": -0.10}, "high", {"net_change": -0.09}), ("net_sales_yoy", {"net_change": 0.10}, "info", {"net_change": 0.09}),
    ("margin", {"margin": 0.29, "margin_ly": 0.29}, "high", {"margin": 0.30, "margin_ly": 0.30}),
    ("margin", {"margin": 0.36}, "medium", {"margin": 0.37}), ("promo_units", {"promo_share": 0.50}, "medium", {"promo_share": 0.49}),
    ("top3_concentration", {"top3_share": 0.40}, "info", {"top3_share": 0.39}), ("payment_conversion", {"weak_methods": 1.0}, "medium", {}),
    ("repeat_share", {"repeat_share": 0.19}, "medium", {"repeat_share": 0.19, "known_orders": 29.0}),
    ("capital_zone", {"capital_share": 0.65}, "info", {"capital_share": 0.64}), ("bounce_yoy", {"bounce": 0.44}, "medium", {"bounce": 0.43}),
    ("paid_social", {"social_cr": 0.011}, "medium", {"social_cr": 0.011, "social_sessions": 1000.0}),
    ("view_rate_yoy", {"view_rate": 0.08}, "medium", {"view_rate": 0.09}), ("named_campaigns", {"named_share": 0.09}, "medium", {"named_share": 0.10}),
    ("weak_campaign", {"top_campaign_cr": 0.004}, "medium", {"top_campaign_cr": 0.004, "top_campaign_sessions": 299.0}),
    ("product_views", {"top_views": 0.0}, "info", {"top_views": 1.0}), ("stock_cover", {"stock_cover": 4.0}, "medium", {"stock_cover": 3.9}),
    ("stock_cover", {"stock_cover": 0.9}, "high", {"stock_cover": 1.0}),
]


def test_each_rule_fires_at_its_limit_and_not_before(spark):
    rows = []
    for i, (_, loud, _, quiet) in enumerate(RULES):
        rows += [(f"loud {i}", MONTH, *{**QUIET, **loud}.values()), (f"quiet {i}", MONTH, *{**QUIET, **quiet}.values())]
    metrics = spark.createDataFrame(rows, "site string, month date, " + ", ".join(f"{name} double" for name in QUIET))
    found = {r.site: [(f.rule_id, f.severity) for f in r.f] for r in findings.scorecard_findings(metrics).groupBy("site").agg(
        F.collect_list(F.struct("rule_id", "severity")).alias("f")).collect()}
    for i, (rule, _, severity, _) in enumerate(RULES):
        assert found[f"loud {i}"] == [(rule, severity)] and found[f"quiet {i}"] == [("all_clear", "info")]


def test_findings_are_ranked_by_severity_and_rule(spark):
    rows = [("a", MONTH, rule, severity, "x") for rule, severity in
            (("stock_cover", "medium"), ("margin", "high"), ("capital_zone", "info"), ("promo_units", "medium"), ("net_sales_yoy", "high"))]
    ranked = findings.rank_findings(spark.createDataFrame(rows, "site string, period date, rule_id string, severity string, subject string"))
    assert [(r.rule_id, r.executive) for r in ranked.orderBy("rank").collect()] == [
        ("net_sales_yoy", True), ("margin", True), ("promo_units", True), ("stock_cover", False), ("capital_zone", False)]


def test_zones_come_from_delivery_records(spark):
    orders = spark.createDataFrame([("1", "Áncash "), ("2", "ANCASH"), ("3", "ancash"), ("4", "ancash"), ("5", "Lima Metropolitana"), ("6", "lima"),
                                    ("7", " "), ("8", None), ("9", "Puno")], "id string, region string")
    records = [("1", "norte"), (" 2", "NORTE "), ("3", "SUR"), ("5", "Centro"), ("8", "SIN DATO")]
    lead_times = spark.createDataFrame([(i, z, None, None) for i, z in records], "order_id string, logistics_zone string, delivery_at timestamp_ntz, dias_lead int")
    found = {r.id: r.zone for r in zones.assign_zones(orders, lead_times).collect()}
    assert found == {"1": "NORTE", "2": "NORTE", "3": "SUR", "4": "NORTE", "5": "CENTRO", "6": "CENTRO", "7": "SIN DATO", "8": "SIN DATO", "9": "OTROS"}


def test_zone_sales_add_up(spark):
    rows = {r.zone: r for r in jobs.zone_sales(spark, data_dir()).collect()}
    total = rows.pop("TOTAL")
    assert len(rows) > 3 and sum(r.orders for r in rows.values()) == total.orders
    assert sum(r.net for r in rows.values()) == pytest.approx(total.net, abs=0.1)
    assert sum(r.order_share for r in rows.values()) == pytest.approx(1, abs=0.001)


@pytest.mark.parametrize("as_of", ["2025-06-05", "2025-06-20"])
def test_refresh_windows_equal_plain_sums(spark, as_of):
    current = traffic.current_traffic(Tables(spark, data_dir("sf0.001")).traffic_daily).cache()
    end, want = dt.date.fromisoformat(as_of), defaultdict(Counter)
    for r in current.collect():
        for days in (365, 62):
            if end - dt.timedelta(days) <= r.date < end:
                want[f"range_{days}", r.property_name]["sessions"] += r.sessions
        if end.day <= 7 and (r.date.year, r.date.month) == (2025, 5):
            want["month", r.property_name]["sessions"] += r.sessions
    found = {(r.kind, r.site): r.sessions for r in findings.refresh_windows(current, as_of).collect()}
    assert found.keys() == want.keys()
    assert all(found[key] == pytest.approx(own["sessions"]) for key, own in want.items())


def test_digest_names_untrusted_traffic(spark, monkeypatch):
    monkeypatch.setattr(findings.DV, "trust_alerts", lambda *tables: spark.createDataFrame(
        [("shop", "direct_sessions", "high", 0.5)], "site string, alert string, severity string, share double"))
    rows = jobs.daily_digest(spark, data_dir("sf0.001")).filter("rule_id = 'untrusted_traffic'").collect()
    assert [(r.area, r.site, r.subject, r.severity, r.value) for r in rows] == [("tracking", "shop", "direct_sessions", "high", 0.5)]
