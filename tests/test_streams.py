"""Streams leave the same table however their files arrive: in parts, late, or again from the start."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.plans import jobs as reports
from vitrina.session import work_path
from vitrina.sources import Tables
from vitrina.streaming import jobs

from conftest import data_dir


def content(spark, path, *columns):
    return sorted(map(str, spark.read.parquet(path).select(*columns).collect()))


def arrive(rows, folder, late):
    """Adds to ``folder`` a file with the rows that are, or are not, late."""
    rows.filter(late).coalesce(1).write.mode("append").parquet(folder)


def test_late_till_lines_are_added_to_their_day_and_a_restart_adds_nothing(spark):
    lines = Tables(spark, data_dir("sf0.001")).pos_lines
    feed, target, state = (work_path(spark, name) for name in ("feed", "sales", "state"))
    late = F.coalesce(F.crc32("documento") % 5 == 0, F.lit(False))

    def run(checkpoint):
        jobs.stream_daily_sales(jobs.file_stream(spark, feed, "pos_lines"), target, checkpoint)
        return content(spark, f"{target}/totals", "location", "sale_date", "rows", "units", "net")

    arrive(lines, feed, ~late)
    before = run(state)
    arrive(lines, feed, late)
    after = run(state)
    whole = lines.groupBy(F.upper(F.trim("local")).alias("location"), F.to_date("sale_time").alias("sale_date")).agg(
        F.count("*").alias("rows"), F.sum("cantidad").alias("units"), F.sum("total_neto").cast("decimal(28,2)").alias("net"))
    assert before != after == sorted(map(str, whole.collect()))
    assert run(state) == after


def test_replayed_order_rows_change_nothing(spark):
    rows = Tables(spark, data_dir("sf0.001")).order_rows
    feed, target = work_path(spark, "feed"), work_path(spark, "orders")
    even = F.crc32("id") % 2 == 0
    columns = ["id", "sku", "source_id", "order_status", "updated", "row_total"]

    def run(checkpoint):
        jobs.stream_order_upsert(jobs.file_stream(spark, feed, "order_rows", max_files=1), target, checkpoint)
        return content(spark, target, *columns)

    arrive(rows, feed, F.coalesce(even, F.lit(True)))
    arrive(rows, feed, ~even)
    first = run(work_path(spark, "state"))
    assert len(first) == rows.filter("id IS NOT NULL AND sku IS NOT NULL").select("id", "sku", "source_id").distinct().count()
    assert run(work_path(spark, "state")) == first


def test_a_complaint_that_returns_in_a_later_batch_is_kept_once(spark):
    complaints = Tables(spark, data_dir("sf0.001")).complaints
    feed, target, state = (work_path(spark, name) for name in ("feed", "complaints", "state"))
    for _ in range(2):
        arrive(complaints, feed, F.lit(True))
        jobs.stream_new_complaints(jobs.file_stream(spark, feed, "complaints"), target, state)
    assert spark.read.parquet(target).count() == complaints.select("entity_id").distinct().count()


def in_files(spark, table, rows, schema):
    """A folder whose ``table`` is a folder of files, one per row."""
    folder = work_path(spark, "tables")
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    return folder


def test_daily_sales_count_the_lines_of_every_file_of_the_table(spark):
    noon, money = dt.datetime(2025, 3, 1, 12), Decimal("10.50")
    folder = in_files(spark, "pos_lines", [(noon, " lima ", 2, money), (noon, "Lima", 1, money), (noon, "CUSCO", 1, money)],
                      "sale_time timestamp_ntz, local string, cantidad int, total_neto decimal(18,2)")
    assert sorted(map(tuple, reports.stream_daily_sales(spark, folder).collect())) == [
        ("CUSCO", noon.date(), 1, 1, money), ("LIMA", noon.date(), 2, 3, 2 * money)]


def test_complaints_of_every_file_of_the_table_are_emitted_once(spark):
    folder = in_files(spark, "complaints", [(7, "b", "2025-03-02"), (7, "a", "2025-03-01"), (8, "c", "2025-03-03"), (None, "d", "2025-03-01")],
                      "entity_id long, id_complaintsbook string, created_at string")
    assert sorted(map(tuple, reports.stream_new_complaints(spark, folder).collect())) == [
        (7, "a", "2025-03-01"), (8, "c", "2025-03-03")]


def test_current_order_rows_come_from_every_file_of_the_table(spark):
    early, late = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    folder = in_files(spark, "order_rows", [("o", "s", "01", "complete", late), ("o", "s", "1", "pending", early), ("p", "s", None, "new", early)],
                      "id string, sku string, source_id string, order_status string, updated timestamp_ntz")
    found = reports.stream_order_upsert(spark, folder).select("id", "sku", "source_id", "order_status", "updated")
    assert sorted(map(tuple, found.collect())) == [("o", "s", "1", "complete", late), ("p", "s", "0", "new", early)]
