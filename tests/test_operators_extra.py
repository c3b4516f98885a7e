"""Operators whose inputs the shared tables do not carry, tested on rows made up for each test, and table readers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vitrina.operators import audits as A
from vitrina.operators import quality as Q

AUDIT_DDL = ("run_id int, property_name string, device string, reached_checkout boolean, guest_checkout boolean, "
             "form_fields int, autocomplete_pct double, shipping_cost_shown boolean, shipping_date_shown boolean, "
             "free_shipping_notice boolean, console_errors int, login_wall boolean, cost_after_address boolean")


def test_checkout_score_examples(spark):
    # Made-up audit captures.
    rows = [(1, "shop", "mobile", True, True, 12, 0.0, True, True, False, 3, True, True),
            (1, "shop", "desktop", None, None, None, None, None, None, None, None, None, None)]
    scored = A.score_checkouts(spark.createDataFrame(rows, AUDIT_DDL)).orderBy("device").collect()
    assert [r.rubric_score for r in scored] == [18, 63]
    assert scored[1].flags == ["login_wall", "little_autocomplete", "cost_after_address", "console_errors"]


def test_best_audit_prefers_reached_checkout(spark):
    rows = [(1, "shop", "mobile", False, True, 5, 80.0, True, True, True, 0, None, None),
            (2, "shop", "mobile", True, False, 20, 0.0, False, False, False, 4, None, None),
            (3, "other", "desktop", True, True, 5, 80.0, True, True, True, 0, None, None)]
    best = A.best_audit(A.score_checkouts(spark.createDataFrame(rows, AUDIT_DDL))).collect()
    got = {r.property_name: r.run_id for r in best}
    assert got == {"shop": 2, "other": 3}


def test_error_categories(spark):
    # Made-up console messages.
    texts = ["Refused to apply style from x.css", "Uncaught TypeError", "GET /api 500", "status 429",
             "GET /x 404", "Failed to fetch", "Loading the image a.png", "loading the stylesheet b", "something"]
    df = spark.createDataFrame([(t,) for t in texts], "err_text string")
    got = [r.category for r in A.classify_errors(df).collect()]
    assert got == ["style_refused", "script", "http_500", "http_429", "http_404", "fetch", "image",
                   "stylesheet", "other"]


def test_page_speed_parsing(spark):
    report = {"lighthouseResult": {"audits": {"largest-contentful-paint": {"displayValue": "1,230 ms",
                                                                          "numericValue": 1230.0}},
                                   "categories": {"performance": {"score": 0.87}}},
              "loadingExperience": {"overall_category": None, "metrics": {}},
              "originLoadingExperience": {"overall_category": "AVERAGE",
                                          "metrics": {"CUMULATIVE_LAYOUT_SHIFT_SCORE": {"percentile": 12}}}}
    df = spark.createDataFrame([("shop", "/", "mobile", json.dumps(report)), ("shop", "/x", "mobile", "{broken")],
                               "site string, url string, device string, report string")
    rows = {r.url: r for r in A.page_speed_metrics(df).collect()}
    assert rows["/"].largest_contentful_paint == 1230.0
    assert rows["/"].score_performance == 87.0
    assert rows["/"].field_cumulative_layout_shift_score == 0.12
    assert rows["/"].field_category == "AVERAGE"
    assert rows["/x"].largest_contentful_paint is None


def test_business_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 4, 10),), (dt.datetime(2025, 1, 4, 13),),
                                (dt.datetime(2025, 1, 6, 9),)], "ts timestamp_ntz")
    got = [r.business_date for r in Q.assign_business_date(df, "ts").collect()]
    assert got == [dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 3)]
    parsed = df.select(Q.parse_business_date(F.lit("07-01-2025")).alias("d")).first().d
    assert parsed == dt.date(2025, 1, 7)


def test_month_to_date_clamps_to_shorter_month(spark):
    days = [dt.date(2026, 2, d) for d in (1, 28)] + [dt.date(2026, 3, 1), dt.date(2026, 3, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {(r.d, r.is_current) for r in Q.tag_periods(df, "d", "2026-03-31").filter("period = 'month_to_date'").collect()}
    assert got == {(dt.date(2026, 2, 1), False), (dt.date(2026, 2, 28), False), (dt.date(2026, 3, 1), True), (dt.date(2026, 3, 31), True)}


def test_local_day_filter(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 4, 59),), (dt.datetime(2025, 1, 2, 5, 0),)],
                               "ts timestamp_ntz")
    kept = Q.filter_local_days(df, "ts", "America/Lima", "2025-01-02", "2025-01-02").collect()
    assert [r.ts for r in kept] == [dt.datetime(2025, 1, 2, 5, 0)]


def test_guarded_lookup_join(spark):
    fact = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    dim = spark.createDataFrame([("a", "A"), (None, "blank")], "k string, name string")
    joined = {r.v: r.name for r in Q.enrich(fact, dim, ["k"], null_safe=True).collect()}
    assert joined == {1: "A", 2: "blank"}
    with pytest.raises(ValueError):
        Q.enrich(fact, dim.unionByName(dim), ["k"])


def test_duplicate_keys_null_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k1 string, k2 string")
    got = Q.duplicate_keys(df, ["k1", "k2"]).collect()
    assert len(got) == 2 and all(r.n == 2 for r in got)


def test_traffic_responses_named_by_position(spark):
    from vitrina.operators import traffic as T
    rows = [("shop", [{"dimensionValues": [{"value": "20250101"}, {"value": "Direct"}],
                       "metricValues": [{"value": "10"}, {"value": "oops"}]}])]
    df = spark.createDataFrame(rows, "site string, rows array<struct<dimensionValues:array<struct<value:string>>,"
                                     "metricValues:array<struct<value:string>>>>")
    r = T.read_traffic_responses(df, ["date", "channel"], ["sessions", "revenue"]).first()
    assert (r.date, r.channel, r.sessions, r.revenue) == ("20250101", "Direct", 10.0, None)


def test_sanitize_and_conform(spark):
    df = spark.createDataFrame([(" K1 ", "12", "abcdef", "x"), ("  ", "1", "ok", "y"), ("K3", "zz", "ok", "z")],
                               "id string, qty string, name string, extra string")
    out = {r.id: r for r in Q.sanitize(df, "id string, qty int, name string, missing string", ["id"],
                                        {"name": 3}).collect()}
    assert out["K1"].qty == 12 and out["K1"].name == "abc" and out["K1"].reject_reason is None
    assert out[None].reject_reason == "blank id"
    assert out["K3"].reject_reason == "bad qty"
    conformed = Q.conform(df, "qty int, id string, nope date")
    assert conformed.columns == ["qty", "id", "nope"]


def test_method_labels(spark):
    df = spark.createDataFrame([("tarjeta_visa", "urbano_express_next_day"), ("raro", "flatrate_flatrate")],
                               "payment_method string, shipping_method string")
    out = Q.label_methods(df, {"tarjeta_visa": "Visa"}, {"flatrate_flatrate": "Flat rate"}).collect()
    assert [(r.payment_label, r.shipping_label) for r in out] == [("Visa", "Day"), ("raro", "Flat rate")]


def test_scope_orders_filters(spark):
    from vitrina.operators.orders import scope_orders
    rows = [("1", "kestrel_pe", dt.datetime(2025, 1, 10, 9), True), ("2", "kestrel_pe", dt.datetime(2025, 3, 1, 9), False),
            ("3", "kestrel_cl", dt.datetime(2025, 3, 2, 9), True), ("4", "morrow_pe", dt.datetime(2025, 3, 3, 9), True),
            ("5", None, dt.datetime(2025, 3, 3, 9), True)]
    orders = spark.createDataFrame(rows, "id string, site string, created timestamp_ntz, paid boolean")

    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(scope_orders(orders, since="2025-02-01")) == ["2", "3", "4", "5"]
    assert ids(scope_orders(orders, exclude=["_CL"], paid_only=True)) == ["1", "4", "5"]
    assert ids(scope_orders(orders, sites=["KESTREL_PE"])) == ["1", "2"]
    assert ids(scope_orders(orders, days=2)) == ["3", "4", "5"]


def test_read_table_range_pushes_day_bounds(spark):
    from vitrina.sources.tables import read_table, read_table_range
    folder = data_dir()
    got = read_table_range(spark, folder, "pos_lines", "sale_time", "2025-03-01", "2025-03-31")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sale_time" in plan
    every = read_table(spark, folder, "pos_lines")
    day = F.to_date("sale_time")
    assert got.count() == every.filter((day >= "2025-03-01") & (day <= "2025-03-31")).count()
    one = read_table_range(spark, folder, "traffic_daily", "date", "2025-03-05")
    assert one.count() == read_table(spark, folder, "traffic_daily").filter(F.col("date") == "2025-03-05").count()
