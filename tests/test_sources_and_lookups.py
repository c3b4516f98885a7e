"""Reading by day, and reports over lookups, on small made-up rows."""

import datetime as dt
import gzip
import json

from vitrina.operators import orders, quality, stock, traffic
from vitrina.plans import loads
from vitrina.sources.files import read_order_docs


def test_files_of_other_days_are_not_opened(spark, tmp_path):
    for name, entity in (("orders_20250131_0900.json.gz", 1), ("orders_20250201_0900.json.gz", 2), ("late.json.gz", 3)):
        with gzip.open(tmp_path / name, "wt") as file:
            file.write(json.dumps({"entity_id": entity, "created_at": "2025-01-30 10:00:00"}) + "\n\n")
    (tmp_path / "orders_20250202_0900.json.gz").write_bytes(b"made up: not a gzip file, so opening it would fail")
    days = read_order_docs(spark, str(tmp_path), file_days=("2025-02-01", "2025-02-01"))
    assert {row.entity_id for row in days.collect()} == {2, 3}


def test_local_days_reach_the_scan(spark, tmp_path, capsys):
    rows = [(str(i), dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), dt.datetime(2025, 3, 1), None, "new") for i in range(480)]
    spark.createDataFrame(rows, "id string, created timestamp_ntz, updated timestamp_ntz, _ingested_at timestamp_ntz, order_status string") \
        .write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    quality.filter_local_days(stored, "created", "America/Lima", "2025-01-02", "2025-01-03").explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(created,2025-01-02T05:00)" in pushed and "LessThan(created,2025-01-04T05:00)" in pushed
    recent = {int(row.id) for row in orders.recent_status_changes(stored).collect()}
    assert recent == {i for i, row in enumerate(rows) if (row[1] - dt.timedelta(hours=5)).date() >= dt.date(2025, 1, 14)}


def test_a_load_that_misses_a_known_site_is_partial(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(1, "a", day), (1, "a", day), (2, "a", day), (2, "b", day), (3, "b", day)]
    summary = loads.load_summary(spark.createDataFrame(rows, "run_id long, property_id string, extracted_at timestamp_ntz")).collect()
    assert {(r.run_id, r.rows, r.sites_loaded, r.sites_expected, r.sites_failed, r.status) for r in summary} == {
        (1, 2, 1, 1, 0, "complete"), (2, 2, 2, 2, 0, "complete"), (3, 1, 1, 2, 1, "partial")}


def test_channels_are_summed_per_owner(spark):
    day = dt.date(2025, 1, 1)
    rows = [("shop", day, " Email ", 2.0, 1.0, 1.0, 5.0), ("shop", day, "Email", 3.0, 1.0, 0.0, 0.0), ("shop", day, "Carrier pigeon", 1.0, 0.0, 0.0, 0.0)]
    current = spark.createDataFrame(rows, "property_name string, date date, channel_group string, sessions double, "
                                          "engaged_sessions double, ecommerce_purchases double, purchase_revenue double")
    found = {(r.owner, r.channel): (r.sessions, r.revenue) for r in traffic.map_channels(current).collect()}
    assert found == {("crm", "Email"): (5.0, 5.0), (traffic.UNMAPPED, "Carrier pigeon"): (1.0, 0.0)}


def test_reasons_why_a_sku_cannot_be_listed(spark):
    rows = [("02-01-2025", "ECOMMERCE", sku, "SI", 2.0) for sku in ("A-1", "B-1", "C-1")] + [
        ("02-01-2025", "TIENDA", "D-1", "NO", 9.0), ("01-01-2025", "ECOMMERCE", "E-1", "SI", 5.0)]
    parsed = stock.parse_stock(spark.createDataFrame([(*r, r[2][0]) for r in rows],
                                                     "fecha string, tipo string, codigo_gp string, integrada string, stock double, codcolor string"))
    products = spark.createDataFrame([("A-1", True), ("A-1", False), ("B-1", False), ("D-1", True)], "codigo_gp string, producto_vigente boolean")
    found = {r.sku: (r.can_list, r.reason, r.ecom_units, r.store_units) for r in stock.sku_availability(parsed, products).collect()}
    assert found == {"A-1": (True, None, 2.0, 0.0), "B-1": (False, "not_current", 2.0, 0.0),
                     "C-1": (False, "not_in_catalog", 2.0, 0.0), "D-1": (False, "no_web_stock", 0.0, 9.0)}
