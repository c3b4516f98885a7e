"""Stored tables keep one true content over repeated, late and emptying writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrina.operators import merchandise, sales
from vitrina.plans import loads
from vitrina.session import work_path
from vitrina.sources import Tables

from conftest import data_dir


def rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("id", "v", "day").collect()), key=str)


def frame(spark, *values):
    return spark.createDataFrame(list(values), "id int, v int, day string")


def test_order_load_resumes_and_repeats_no_reject(spark):
    feed = Tables(spark, data_dir("sf0.001")).order_rows
    last = feed.agg(F.max("updated")).first()[0]
    bad = feed.orderBy(F.desc("updated")).limit(1).withColumn("id", F.lit(None).cast("string"))
    feed = feed.unionByName(bad)
    root = work_path(spark, "orders")
    paths = [f"{root}/{name}" for name in ("rows", "runs", "rejects")]
    first = sorted(map(str, loads.load_order_rows(feed, *paths).collect()))
    assert sorted(map(str, loads.load_order_rows(feed, *paths).collect())) == first
    runs = spark.read.parquet(paths[1]).orderBy("run_id").collect()
    assert len(runs) == 2 and runs[0]["rows_upserted"] == len(first)
    assert runs[1]["rows_read"] == feed.filter(F.col("updated") >= F.lit(last - dt.timedelta(days=2))).count()
    assert spark.read.parquet(paths[2]).count() == 1


def test_item_windows_keep_every_item_of_the_latest_end_date(spark):
    at = dt.datetime(2025, 1, 31)
    made = [("1", "shop", month, end, item, views, carts, at + dt.timedelta(hours=i))
            for month, end, carts in ((1, dt.date(2025, 1, 31), 10.0), (2, dt.date(2025, 2, 28), 5.0))
            for i, (item, views) in enumerate((("A", 100.0), ("B", 50.0)))]
    items = spark.createDataFrame(made, "property_id string, property_name string, m int, end_date date, item_id string, "
                                        "items_viewed double, items_added_to_cart double, extracted_at timestamp_ntz")
    shift = merchandise.conversion_shifts(items).first()
    assert (round(shift.previous_rate, 6), round(shift.current_rate, 6), shift.severity) == (0.133333, 0.066667, "high")
    assert merchandise.latest_item_window(items).count() == 2
    assert merchandise.latest_item_window(items, latest_extraction=True).count() == 1
    assert merchandise.conversion_shifts(items.withColumn("items_viewed", F.lit(0.0))).count() == 0


def till_lines(spark, *lines):
    return spark.createDataFrame(list(lines), "sale_time timestamp_ntz, local string, documento string, marca string, "
                                              "vendedor string, total_neto decimal(18,2)")


def test_a_marketplace_without_sales_still_gets_a_row(spark):
    from decimal import Decimal
    lines = till_lines(spark, (dt.datetime(2025, 1, 20), "Marketplace A", "X1", "ORLA", None, Decimal(10)))
    found = {r.channel: (r.current_net, r.severity) for r in sales.weekly_sales_alerts(lines).collect()}
    assert found == {"MARKETPLACE A": (10, "info"), "MARKETPLACE B": (0, "info")}


def test_brand_and_seller_name_the_site_when_the_receipt_does_not(spark):
    day = dt.datetime(2025, 1, 20)
    lines = till_lines(spark, (day, "Store 1", "40-1", "orla ", "WEB01", None), (day, "Store 1", "40-2", "ORLA", "MKA", None),
                       (day, "Store 1", "40-3", "ORLA", "V07", None))
    found = {r.documento: (r.site, r.rule) for r in sales.resolve_site(lines).collect()}
    assert found["40-1"] == ("orla_pe", "seller") and found["40-2"][1] == "seller" and found["40-3"] == (None, None)
