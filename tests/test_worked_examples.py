"""Small hand-built inputs with known answers, and brute-force checks of jobs that have no SQL form."""

import datetime as dt
import decimal
import json
import math

import duckdb
from pyspark.sql import functions as F

from conftest import data_dir
from vitrina import schemas
from vitrina.functions.text import model_of, size_of
from vitrina.operators.merchandise import item_funnel
from vitrina.operators import orders as O
from vitrina.operators import stock as ST
from vitrina.operators.ux_sql import UX_BY_PAGE_SQL
from vitrina.functions.periods import traffic_light
from vitrina.plans import jobs
from vitrina.sources.tables import Tables

D = decimal.Decimal


def _doc(entity, shipping, items, splits, histories=None, updated="2025-01-02 10:00:00", rules=None):
    return {"increment_id": f"X{entity}", "entity_id": entity, "store_name": "kestrel_pe",
            "created_at": "2025-01-01 10:00:00", "updated_at": updated, "state": "new", "status": "pending",
            "customer_id": None, "applied_rule_ids": rules, "coupon_code": None, "grand_total": D("0"),
            "base_shipping_amount": D(shipping), "payment": None, "status_histories": histories or [],
            "items": items,
            "extension_attributes": {"province": None, "district": None, "origin_of_sale": None,
                                     "additional_information": splits, "payment_additional_info": [],
                                     "shipping_assignments": []}}


def _item(item_id, parent, sku, ptype, price, qty, coupon="0"):
    return {"item_id": item_id, "parent_item_id": parent, "sku": sku, "name": sku, "product_type": ptype,
            "base_original_price": D(price), "base_price": D(price), "base_row_total": D(price) * D(qty),
            "base_discount_amount": D(coupon), "qty_ordered": float(qty), "qty": float(qty), "updated_at": None}


def _docs(spark, docs):
    return spark.createDataFrame(docs, " ".join(schemas.ORDER_DOCS.split()))


def test_split_skus_examples(spark):
    df = spark.createDataFrame([("AB-001-42",), ("PLAIN",)], "sku string")
    got = {r.sku: (r.m, r.s) for r in df.select("sku", model_of("sku").alias("m"), size_of("sku").alias("s")).collect()}
    assert got == {"AB-001-42": ("AB-001", "42"), "PLAIN": ("PLAIN", None)}


def test_as_of_snapshot_drops_vanished_skus(spark):
    rows = [("01-01-2025", "L", "T", "x", 1.0), ("02-01-2025", "L", "T", "x", 2.0), ("01-01-2025", "L", "T", "y", 5.0)]
    stock = spark.createDataFrame(rows, "fecha string, local string, tipo string, codigo_gp string, stock double")
    stock = stock.withColumn("codcolor", F.lit("m")).withColumn("integrada", F.lit("SI"))
    cut = spark.createDataFrame([(dt.date(2025, 1, 3),), (dt.date(2024, 12, 1),)], "cutoff date")
    out = ST.as_of_snapshot(ST.parse_stock(stock), cut).collect()
    assert [(r.codigo_gp, r.snapshot_date) for r in out] == [("x", dt.date(2025, 1, 2))]


def test_traffic_light_examples(spark):
    df = spark.createDataFrame([(100.0, 106.0), (100.0, 95.0), (100.0, 80.0), (0.0, 50.0), (100.0, 0.0)],
                               "prev double, cur double")
    col = traffic_light(F.col("cur") / F.col("prev") - 1, F.col("prev"))
    assert [r[0] for r in df.select(col).collect()] == ["green", "amber", "red", "grey", "red"]


def test_item_funnel_median_example(spark):
    rows = [("p", "site", dt.date(2025, 1, 1), dt.date(2025, 1, 7), f"i{k}", "n", float(v), float(c), 0.0, 0.0, 1,
             dt.datetime(2025, 1, 8)) for k, (v, c) in enumerate([(100, 10), (200, 4), (400, 24), (49, 40)])]
    items = spark.createDataFrame(rows, " ".join(schemas.ITEM_TRAFFIC.split()))
    got = {r.item_id: (r.site_median, r.gap) for r in item_funnel(items).collect()}
    assert set(got) == {"I0", "I1", "I2"}
    assert got["I0"] == (0.06, 0.04) and got["I1"] == (0.06, -0.04) and got["I2"] == (0.06, 0.0)


def test_width_profile_matches_brute_force(spark):
    rows = Tables(spark, data_dir()).order_rows
    got = {r.column: r for r in O.width_profile(rows).collect()}
    pdf = rows.toPandas()
    for col in ("id", "product_name", "courrier", "utm_campaign"):
        lens = pdf[col].dropna().map(len)
        assert got[col].max_chars == (int(lens.max()) if len(lens) else 0)
        assert got[col].over_limit == int((lens > 50).sum())
        if len(lens):
            best = pdf[pdf[col].notna() & (pdf[col].map(lambda v: len(v) if isinstance(v, str) else -1) == lens.max())]
            assert got[col].example_id == min(best["id"])


def test_approx_unique_customers_within_five_percent(spark):
    approx = {(r.site, r.month): r.customers for r in jobs.approx_unique_customers(spark, data_dir()).collect()}
    rows = Tables(spark, data_dir()).order_rows.filter("pago_confirmado AND customer_id IS NOT NULL")
    exact = rows.groupBy(F.trim("store_name").alias("site"), F.trunc(F.to_date("created"), "month").alias("month")) \
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.site, r.month)] - r.n) <= math.ceil(0.05 * r.n)


def test_order_totals_money_rule(spark):
    # Made-up order: one line shipped from two warehouses; money repeats on each warehouse row.
    base = dict(id="O1", sku="S-1", order_id=1, customer_id=5, store_id=1, cuotas=1, pago_confirmado=True,
                created=dt.datetime(2025, 1, 1), updated=dt.datetime(2025, 1, 2), invoice_date=None,
                _ingested_at=dt.datetime(2025, 1, 2), purchaseorigin_created_at=None, qty_ordered=D("3"),
                original_price=D("100"), price=D("100"), row_total=D("300"), total_shipping_charges=D("10.01"),
                coupon_discount=D("10"), price_discount=D("0"), grand_total_item=D("300"), payment_value=None,
                grand_total_purchased=D("350.01"), order_state="new", order_status="complete",
                store_name=" kestrel_pe ")
    r1 = dict(base, source_id="10", qty_confirmed=D("1"))
    r2 = dict(base, source_id="2", qty_confirmed=D("2"))
    r3 = dict(base, sku="B", source_id="10", qty_ordered=D("1"), qty_confirmed=D("1"), row_total=D("50"),
              coupon_discount=D("0"))
    cols = spark.createDataFrame([], " ".join(schemas.ORDER_ROWS.split())).columns
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in (r1, r2, r3, r2)],
                               " ".join(schemas.ORDER_ROWS.split()))
    row = O.orders_from_rows(df).collect()[0]
    assert (row.n_lines, row.n_sources, row.units, row.item_sales) == (2, 2, D("4.00"), D("350.00"))
    assert row.site == "kestrel_pe" and row.shipping == D("10.01")


def test_sessions_cross_bucket_edges(spark):
    from vitrina.operators.sessions import sessionize
    t = dt.datetime
    rows = [(1, t(2025, 1, 1, 0, 50), 7, "view"), (2, t(2025, 1, 1, 1, 10), 7, "view"),
            (3, t(2025, 1, 1, 1, 35), 7, "purchase"), (4, t(2025, 1, 1, 2, 5), 7, "view"),
            (5, t(2025, 1, 1, 2, 36), 7, "view"), (5, t(2025, 1, 1, 2, 36), 7, "view"),
            (6, t(2025, 1, 1, 9, 0), 7, "click"), (7, t(2025, 1, 1, 9, 0), None, "view"),
            (8, t(2025, 1, 3, 9, 0), 8, "view"), (9, t(2025, 1, 3, 11, 59), 8, "view"),
            (10, t(2025, 1, 3, 12, 29), 8, "view")]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    got = sorted((r.user_id, r.session_no, r.session_start.hour, r.session_start.minute, r.n_events,
                  r.n_purchases) for r in sessionize(df).collect())
    # 01:35 -> 02:05 is exactly the gap and stays in one session; 02:05 -> 02:36 is longer.
    assert got == [(7, 1, 0, 50, 4, 1), (7, 2, 2, 36, 1, 0), (7, 3, 9, 0, 1, 0),
                   (8, 1, 9, 0, 1, 0), (8, 2, 11, 59, 2, 0)]


def test_sessions_match_one_window_per_user(spark):
    from pyspark.sql import Window
    from vitrina.operators.sessions import clean_events, sessionize
    events = spark.read.parquet(f"{data_dir()}/events.parquet")
    w = Window.partitionBy("user_id").orderBy("ts", "event_id")
    prev = F.lag("ts").over(w)
    brute = (clean_events(events)
             .withColumn("_s", (prev.isNull() | (F.col("ts") > prev + F.expr("INTERVAL 30 MINUTES"))).cast("int"))
             .withColumn("session_no", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
             .groupBy("user_id", "session_no").agg(F.min("ts").alias("session_start"),
                                                   F.max("ts").alias("session_end"),
                                                   F.count(F.lit(1)).alias("n_events")))
    got = sessionize(events).select("user_id", "session_no", "session_start", "session_end", "n_events")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_tracking_defects_thresholds(spark):
    from vitrina.operators.certification import tracking_defects
    rows = [("a", 200000.0, 150000.0, 0.10, 0.10), ("b", 60000.0, 10.0, 0.45, 0.20),
            ("c", 40000.0, 10.0, 0.90, 0.90), ("d", 80000.0, 99999.0, 0.39, 0.34),
            ("e", None, None, 0.50, 0.50)]
    cert = spark.createDataFrame(rows, "site string, page_sessions double, size_chart_sessions double, "
                                       "direct_session_share double, direct_revenue_share double")
    got = sorted((r.site, r.defect, r.severity) for r in tracking_defects(cert).collect())
    assert got == [("a", "size_chart_sessions", "high"), ("b", "direct_attribution", "high")]


def test_year_before_skips_missing_months(spark):
    from vitrina.functions.periods import with_year_before
    d = dt.date
    rows = [("a", d(2024, 1, 1), 10.0), ("a", d(2024, 3, 1), 30.0), ("a", d(2025, 1, 1), 11.0),
            ("a", d(2025, 2, 1), 12.0), ("a", d(2025, 3, 1), 33.0), ("b", d(2024, 2, 1), 5.0),
            ("b", d(2025, 2, 1), 6.0)]
    df = spark.createDataFrame(rows, "site string, month date, net double")
    got = {(r.site, r.month): r.net_ly for r in with_year_before(df, ["site"], "month", {"net": "net_ly"}).collect()}
    assert got == {("a", d(2024, 1, 1)): None, ("a", d(2024, 3, 1)): None, ("a", d(2025, 1, 1)): 10.0,
                   ("a", d(2025, 2, 1)): None, ("a", d(2025, 3, 1)): 30.0, ("b", d(2024, 2, 1)): None,
                   ("b", d(2025, 2, 1)): 5.0}


def test_value_of_keeps_type_and_handles_empty_input(spark):
    from vitrina.functions.values import value_of
    empty = spark.createDataFrame([], "d date, n long")
    latest = value_of(empty.agg(F.max("d")))
    assert spark.range(1).select(latest.alias("v")).schema["v"].dataType.simpleString() == "date"
    assert spark.range(1).select(latest.alias("v")).first().v is None
    both = value_of(spark.createDataFrame([(dt.date(2025, 1, 2), 3)], "d date, n long")
                    .agg(F.struct(F.max("d").alias("d"), F.sum("n").alias("n"))))
    row = spark.range(1).select(both["d"].alias("d"), both["n"].alias("n")).first()
    assert (row.d, row.n) == (dt.date(2025, 1, 2), 3)
