"""Named jobs: each reads the input tables of a folder and returns the job's result.

Every function takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``<name>.parquet``, runs one report with its default parameters and
returns a lazy DataFrame (jobs that maintain a table write it under the
session's shared checkpoint folder and return what they read back).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import model_of, size_of
from vitrina.functions.values import value_of
from vitrina.operators import audits as A
from vitrina.operators import certification as CE
from vitrina.operators import delivery as D
from vitrina.operators import devices as DV
from vitrina.operators import experience as EX
from vitrina.operators import merchandise as M
from vitrina.operators import order_docs as OD
from vitrina.operators import orders as O
from vitrina.operators import quality as Q
from vitrina.operators import sales as S
from vitrina.operators import search as SR
from vitrina.operators import sessions as SE
from vitrina.operators import stock as ST
from vitrina.operators import traffic as T
from vitrina.operators import ux as UX
from vitrina.operators import zones as Z
from vitrina.plans import findings as FD
from vitrina.plans import loads as L
from vitrina.plans import operations as OPS
from vitrina.session import work_path
from vitrina.sinks import tables as TB
from vitrina.sources.files import archive, read_order_docs
from vitrina.sources.tables import Tables
from vitrina.streaming import jobs as SJ

log = logging.getLogger(__name__)


def daily_operations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return OPS.daily_operations(t.traffic_daily, t.order_rows, t.pos_lines)


def operations_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    last = OPS.latest_activity_date(t.traffic_daily, t.order_rows, t.pos_lines)
    return OPS.operations_funnel(daily_operations(spark, folder), end=last)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.orders_from_rows(Tables(spark, folder).order_rows)


def _last_order_day(spark: SparkSession, folder: str) -> Column:
    """The latest day with an order, read from one column of the raw rows rather than from finished orders."""
    return value_of(Tables(spark, folder).order_rows.agg(F.max(F.to_date("created"))))


def _current_rows(spark: SparkSession, folder: str) -> DataFrame:
    return O.current_order_rows(Tables(spark, folder).order_rows)


def _traffic(spark: SparkSession, folder: str) -> DataFrame:
    return T.current_traffic(Tables(spark, folder).traffic_daily)


def _last_traffic_day(spark: SparkSession, folder: str) -> Column:
    return value_of(Tables(spark, folder).traffic_daily.agg(F.max("date")))


# Orders -------------------------------------------------------------------

def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return O.order_lines(_current_rows(spark, folder)).select(
        "id", "sku", "site", "created", "qty_ordered", "qty_confirmed", "n_sources", "row_total",
        "coupon_discount", "grand_total_item", "paid")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _orders(spark, folder).select(*O.ORDER_TOTALS_COLUMNS)


def classify_orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.classify_orders(_current_rows(spark, folder))


def site_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return O.site_kpis(_orders(spark, folder), _last_order_day(spark, folder))


def shipping_mix(spark: SparkSession, folder: str) -> DataFrame:
    return O.shipping_mix(_orders(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return O.payment_mix(_orders(spark, folder))


def coupon_impact(spark: SparkSession, folder: str) -> DataFrame:
    return O.coupon_impact(_orders(spark, folder))


def split_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return O.split_shipments(_orders(spark, folder))


def repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return O.repeat_purchases(_orders(spark, folder))


def payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return O.payment_recovery(_orders(spark, folder), _last_order_day(spark, folder))


def financing_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return O.financing_decisions(_orders(spark, folder), _last_order_day(spark, folder))


def top_districts(spark: SparkSession, folder: str) -> DataFrame:
    return O.top_districts(_orders(spark, folder))


def top_coupons(spark: SparkSession, folder: str) -> DataFrame:
    return O.top_coupons(_orders(spark, folder))


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return O.approx_unique_customers(Tables(spark, folder).order_rows)


def order_export(spark: SparkSession, folder: str) -> DataFrame:
    return O.order_export(_current_rows(spark, folder))


def duplicate_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    return O.duplicate_order_keys(Tables(spark, folder).order_rows)


def width_profile(spark: SparkSession, folder: str) -> DataFrame:
    return O.width_profile(Tables(spark, folder).order_rows)


# Till sales -----------------------------------------------------------------

def pos_daily(spark: SparkSession, folder: str) -> DataFrame:
    return S.pos_daily(Tables(spark, folder).pos_lines)


def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return S.sales_daily(Tables(spark, folder).pos_lines)


def discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    return S.discount_bands(Tables(spark, folder).pos_lines)


def full_price_split(spark: SparkSession, folder: str) -> DataFrame:
    return S.full_price_split(Tables(spark, folder).pos_lines)


def sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    return S.sales_performance(Tables(spark, folder).pos_lines)


def sales_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return S.sales_matrix(Tables(spark, folder).pos_lines)


def brand_review(spark: SparkSession, folder: str) -> DataFrame:
    return S.brand_review(Tables(spark, folder).pos_lines)


def weekly_sales_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return S.weekly_sales_alerts(Tables(spark, folder).pos_lines)


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return S.date_coverage(Tables(spark, folder).pos_lines)


def resolve_site(spark: SparkSession, folder: str) -> DataFrame:
    return S.resolve_site(Tables(spark, folder).pos_lines)


# Traffic --------------------------------------------------------------------

def traffic_daily_load_view(spark: SparkSession, folder: str) -> DataFrame:
    return _traffic(spark, folder).select(
        "property_id", "property_name", "date", "channel_group", "source", "medium", "campaign",
        "sessions", "engaged_sessions", "ecommerce_purchases", "purchase_revenue")


def site_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.site_month_summary(_traffic(spark, folder))


def channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    latest = value_of(Tables(spark, folder).traffic_daily.agg(F.trunc(F.max("date"), "month")))
    return T.channel_summary(_traffic(spark, folder), latest)


def channel_quality(spark: SparkSession, folder: str) -> DataFrame:
    return T.channel_quality(_traffic(spark, folder))


def campaign_daily(spark: SparkSession, folder: str) -> DataFrame:
    return T.campaign_daily(_traffic(spark, folder))


def map_channels(spark: SparkSession, folder: str) -> DataFrame:
    return T.map_channels(_traffic(spark, folder))


def compare_periods(spark: SparkSession, folder: str) -> DataFrame:
    return T.compare_periods(_traffic(spark, folder))


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_campaigns(_traffic(spark, folder))


# Devices, search and page behaviour -----------------------------------------

def _devices(spark: SparkSession, folder: str) -> DataFrame:
    return DV.latest_device_traffic(Tables(spark, folder).traffic_devices)


def device_mix(spark: SparkSession, folder: str) -> DataFrame:
    return DV.device_mix(_devices(spark, folder))


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return DV.checkout_funnel(_devices(spark, folder))


def top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return SR.top_search_terms(DV.searches(_devices(spark, folder)))


def trust_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return DV.trust_alerts(Tables(spark, folder).traffic_devices, _traffic(spark, folder))


def ux_page_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return DV.ux_page_traffic(_ux(spark, folder), _devices(spark, folder))


def ux_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return UX.ux_by_campaign(Tables(spark, folder).experience_reports)


def page_speed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    reports = Tables(spark, folder).experience_reports.filter("report_name = 'page_speed'")
    return A.page_speed_metrics(reports.select("report_id", "report_date", F.col("property_name").alias("site"), "url", "device",
                                               "response_json"), "response_json")


def checkout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.best_audit(A.score_checkouts(Tables(spark, folder).checkout_audits)).drop("errors")


def checkout_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_report(Tables(spark, folder).checkout_audits)


def top_organic_queries(spark: SparkSession, folder: str) -> DataFrame:
    return SR.top_organic_queries(SR.latest_search_rows(Tables(spark, folder).search_core))


def organic_search_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return SR.organic_kpis(SR.search_rollup(SR.latest_search_rows(Tables(spark, folder).search_core)))


def operations_trend(spark: SparkSession, folder: str) -> DataFrame:
    return OPS.operations_trend(_orders(spark, folder), _traffic(spark, folder), _last_order_day(spark, folder))


def shipping_allocation_check(spark: SparkSession, folder: str) -> DataFrame:
    return OD.shipping_allocation_check(Tables(spark, folder).order_docs)


def unmapped_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.unmapped_keys(t.traffic_daily, t.order_docs, t.promo_rules, t.order_rows, t.store_locations)


# Stock ----------------------------------------------------------------------

def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return ST.parse_stock(Tables(spark, folder).stock_snapshots)


def as_of_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _stock(spark, folder)
    return ST.as_of_snapshot(parsed, ST.month_end_cutoffs(parsed)).select(
        "cutoff", "snapshot_date", "local", "tipo", "codigo_gp", "stock")


def size_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ST.size_coverage(_stock(spark, folder))


def model_stock(spark: SparkSession, folder: str) -> DataFrame:
    return ST.model_stock(_stock(spark, folder))


def sku_availability(spark: SparkSession, folder: str) -> DataFrame:
    return ST.sku_availability(_stock(spark, folder), Tables(spark, folder).products)


def sellable_stock(spark: SparkSession, folder: str) -> DataFrame:
    return ST.sellable_stock(_stock(spark, folder), Tables(spark, folder).store_locations)


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ST.location_coverage(_stock(spark, folder), Tables(spark, folder).store_locations)


def prepare_locations(spark: SparkSession, folder: str) -> DataFrame:
    return ST.prepare_locations(Tables(spark, folder).store_locations)


def segment_stock(spark: SparkSession, folder: str) -> DataFrame:
    return ST.segment_stock(_stock(spark, folder))


def stock_without_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return M.stock_without_traffic(_stock(spark, folder), Tables(spark, folder).item_traffic)


def clearance_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return M.clearance_candidates(_stock(spark, folder), Tables(spark, folder).pos_lines)


def gender_mix(spark: SparkSession, folder: str) -> DataFrame:
    return M.gender_mix(Tables(spark, folder).pos_lines, _stock(spark, folder))


def recent_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return M.recent_best_sellers(Tables(spark, folder).pos_lines, _stock(spark, folder))


# Item funnel and products ---------------------------------------------------

def item_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return M.item_funnel(Tables(spark, folder).item_traffic).drop("start_date", "end_date")


def traffic_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.traffic_without_sales(t.item_traffic, t.pos_lines)


def conversion_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return M.conversion_shifts(Tables(spark, folder).item_traffic)


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.best_sellers(O.current_order_rows(t.order_rows), t.item_traffic, t.products)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.product_performance(t.pos_lines, _stock(spark, folder), t.item_traffic, t.products)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_products(TB.materialize(product_performance(spark, folder)))


def promotion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.promotion_candidates(_stock(spark, folder), t.pos_lines, t.item_traffic)


def leak_causes(spark: SparkSession, folder: str) -> DataFrame:
    return M.leak_causes(Tables(spark, folder).item_traffic, _stock(spark, folder))


# UX and pages ---------------------------------------------------------------

def _ux(spark: SparkSession, folder: str) -> DataFrame:
    return UX.ux_measures(Tables(spark, folder).ux_metrics)


def ux_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _ux(spark, folder).drop("dimension1_name", "dimension1_value")


def ux_by_page(spark: SparkSession, folder: str) -> DataFrame:
    return UX.ux_by_page(_ux(spark, folder))


def ux_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return UX.ux_by_device(_ux(spark, folder))


def ux_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return UX.ux_by_channel(_ux(spark, folder))


def ux_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return UX.ux_hotspots(_ux(spark, folder))


def certify_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return CE.certify_traffic(_ux(spark, folder), _traffic(spark, folder), last=_last_traffic_day(spark, folder))


def tracking_defects(spark: SparkSession, folder: str) -> DataFrame:
    return CE.tracking_defects(certify_traffic(spark, folder))


def normalize_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    return UX.normalize_page_urls(Tables(spark, folder).ux_metrics)


def classify_pages(spark: SparkSession, folder: str) -> DataFrame:
    return UX.classify_pages(Tables(spark, folder).pages).drop("path")


# Delivery and complaints ----------------------------------------------------

def courier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return D.courier_lead_times(Tables(spark, folder).lead_times)


def courier_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return D.courier_gaps(Tables(spark, folder).lead_times)


def clean_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return D.clean_complaints(Tables(spark, folder).complaints)


# Order documents ------------------------------------------------------------

def order_docs_latest(spark: SparkSession, folder: str) -> DataFrame:
    return OD.latest_docs(Tables(spark, folder).order_docs)


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return OD.order_headers(Tables(spark, folder).order_docs)


def payment_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return OD.payment_evidence(Tables(spark, folder).order_docs)


def attach_promotions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return OD.attach_promotions(t.order_docs, t.promo_rules)


def promo_rules_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return OD.normalize_promo_rules(Tables(spark, folder).promo_rules)


def allocate_order_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return OD.allocate_order_shipping(Tables(spark, folder).order_docs)


def warehouse_shipping_split(spark: SparkSession, folder: str) -> DataFrame:
    return OD.warehouse_shipping_split(Tables(spark, folder).order_docs).select(
        "entity_id", "item_id", "sku", "source", "qty", "shipping_share")


def explode_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return OD.explode_order_rows(Tables(spark, folder).order_docs)


def trim_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return OD.trim_status_history(Tables(spark, folder).order_docs)


def reconcile_volumes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return OD.reconcile_volumes(t.order_rows, t.order_docs)


def split_skus(spark: SparkSession, folder: str) -> DataFrame:
    skus = Tables(spark, folder).products.select(F.trim("codigo_gp").alias("sku")).distinct()
    return skus.select("sku", model_of("sku").alias("model"), size_of("sku").alias("size"))


# Loads ----------------------------------------------------------------------

def order_rows_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "order_rows_load")
    table = L.load_order_rows(Tables(spark, folder).order_rows, f"{root}/order_rows",
                              f"{root}/load_runs", f"{root}/quarantine")
    return table.select("id", "sku", "source_id", "order_id", "store_name", "order_status", "pago_confirmado",
                        "created", "updated", "qty_ordered", "qty_confirmed", "row_total",
                        "grand_total_purchased")


def pos_lines_day_load(spark: SparkSession, folder: str) -> DataFrame:
    table = L.load_pos_days(Tables(spark, folder).pos_lines, work_path(spark, "pos_lines"))
    return table.select("sale_date", "sale_time", "documento", "marca", "local", "codigo_gp", "cantidad",
                        "total_neto", "total_costo", "contribucion")


def stock_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "stock")
    table = L.load_stock_snapshots(Tables(spark, folder).stock_snapshots, f"{root}/stock",
                                   f"{root}/quarantine")
    return table.select("snapshot_date", "local", "tipo", "codigo_gp", "codcolor", "integrada", "stock",
                        "fl", "total", "price")


def products_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    table = L.refresh_products(Tables(spark, folder).products, work_path(spark, "products"))
    return table.select("id", "mc", "codigo_gp", "sku_tipo", "marca", "name_web", "price_web",
                        "special_price_web", "producto_vigente")


def lead_times_window_replace(spark: SparkSession, folder: str) -> DataFrame:
    table = L.load_lead_times(Tables(spark, folder).lead_times, work_path(spark, "lead_times"))
    return table.select("order_id", "courier", "logistics_zone", "created_at", "delivery_at", "dias_lead",
                        "dias_lead_limpio", "incluida_en_promedio")


def complaints_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    inserted = L.insert_new_complaints(Tables(spark, folder).complaints, work_path(spark, "complaints"))
    return inserted.select("entity_id", "id_complaintsbook", "order_id", "complaint_type", "product_amount",
                           "created_at")


def traffic_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    table = L.load_traffic(Tables(spark, folder).traffic_daily, work_path(spark, "traffic_daily"))
    return table.select("property_id", "property_name", "date", "channel_group", "source", "medium",
                        "campaign", "sessions", "engaged_sessions", "ecommerce_purchases", "purchase_revenue")


def order_docs_report_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.load_order_report(t.order_docs, t.products, t.store_locations, t.promo_rules,
                               work_path(spark, "order_report"))


def order_export_file(spark: SparkSession, folder: str) -> DataFrame:
    rows = TB.materialize(order_export(spark, folder))
    TB.export_table(rows, work_path(spark, "order_export"), ["site", "local_date", "id", "sku", "source_id"])
    return rows


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_summary(Tables(spark, folder).traffic_daily)


# Streams --------------------------------------------------------------------

def stream_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "stream_order_rows")
    stream = SJ.table_stream(spark, folder, "order_rows")
    SJ.stream_order_upsert(stream, f"{root}/order_rows", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/order_rows").select(
        "id", "sku", "source_id", "order_status", "pago_confirmado", "updated", "row_total")


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "stream_daily_sales")
    stream = SJ.table_stream(spark, folder, "pos_lines")
    SJ.stream_daily_sales(stream, f"{root}/sales", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/sales/totals").select("location", "sale_date", "rows", "units", "net")


def stream_new_complaints(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "stream_complaints")
    stream = SJ.table_stream(spark, folder, "complaints")
    SJ.stream_new_complaints(stream, f"{root}/complaints", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/complaints").select("entity_id", "id_complaintsbook", "created_at")


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    return SE.sessionize(Tables(spark, folder).events)


# Attribution and zones -------------------------------------------------------

def attribute_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.attribute_sales(_traffic(spark, folder), S.pos_site_day(t.pos_lines, marketplaces=False))


def monthly_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.monthly_attribution(_traffic(spark, folder), S.pos_site_day(t.pos_lines, marketplaces=False))


def assign_zones(spark: SparkSession, folder: str) -> DataFrame:
    return Z.assign_zones(_orders(spark, folder), Tables(spark, folder).lead_times).select("id", "site", "region", "region_key", "zone")


def zone_sales(spark: SparkSession, folder: str) -> DataFrame:
    return Z.zone_sales(_orders(spark, folder), Tables(spark, folder).lead_times, Tables(spark, folder).pos_lines)


# Findings, scorecards and digest --------------------------------------------

def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return FD.site_month_metrics(t.pos_lines, _orders(spark, folder), _traffic(spark, folder), t.item_traffic,
                                 _stock(spark, folder), t.lead_times)


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return FD.sales_trend(Tables(spark, folder).pos_lines, _traffic(spark, folder))


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    return S.segment_share(Tables(spark, folder).pos_lines)


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return T.channel_mix(_traffic(spark, folder))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return M.product_funnel(Tables(spark, folder).item_traffic, _traffic(spark, folder))


def scorecard_findings(spark: SparkSession, folder: str) -> DataFrame:
    return FD.scorecard_findings(_metrics(spark, folder))


def rank_findings(spark: SparkSession, folder: str) -> DataFrame:
    return FD.rank_findings(FD.scorecard_findings(_metrics(spark, folder)))


def monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return FD.monthly_scorecard(_metrics(spark, folder))


def publish_sections(spark: SparkSession, folder: str) -> DataFrame:
    return FD.publish_sections(monthly_scorecard(spark, folder), work_path(spark, "scorecards"))


def daily_digest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return FD.daily_digest(t.pos_lines, _orders(spark, folder), _traffic(spark, folder), t.item_traffic,
                           _ux(spark, folder), t.lead_times, _stock(spark, folder), t.traffic_devices)


def refresh_windows(spark: SparkSession, folder: str) -> DataFrame:
    return FD.refresh_windows(_traffic(spark, folder), F.date_add(_last_traffic_day(spark, folder), 1))


def traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    return SE.traffic_report(Tables(spark, folder).events)


def traffic_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return SE.traffic_shapes(Tables(spark, folder).events)


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    return SE.active_users(Tables(spark, folder).events)


def experience_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of the stored answers; unreadable answers are set aside in a table of their own."""
    reports = Tables(spark, folder).experience_reports
    EX.unreadable_answers(reports).select("report_id", "response_json").write.parquet(work_path(spark, "unreadable_answers"))
    return EX.experience_measures(reports)


def page_speed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    reports = Tables(spark, folder).experience_reports
    for row in EX.failed_runs(reports).orderBy("run").collect():  # one row per failed run date
        log.warning("no page-speed measurement succeeded on %s", row.run)
    return EX.page_speed_gaps(reports)


def derive_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return D.derive_lead_times(Tables(spark, folder).order_docs)


def sales_base(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.load_sales_base(t.pos_lines, t.store_locations, t.products, work_path(spark, "sales_base"))


def period_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    as_of = value_of(t.order_rows.agg(F.to_date(F.max("created"))))
    return OPS.period_overview(daily_operations(spark, folder), as_of)


def checkout_error_log(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_error_log(Tables(spark, folder).checkout_audits, work_path(spark, "checkout_errors"))


def checkout_obstacles(spark: SparkSession, folder: str) -> DataFrame:
    return A.checkout_obstacles(Tables(spark, folder).checkout_audits)


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    return M.stock_cover(_stock(spark, folder), Tables(spark, folder).pos_lines)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return M.bought_together(order_lines(spark, folder))


def recent_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return O.recent_status_changes(Tables(spark, folder).order_rows)


def archived_order_days(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all order documents by month, then reports the latest two months without opening older files."""
    docs, path = Tables(spark, folder).order_docs, work_path(spark, "order_archive")
    month = F.trunc(F.try_to_date(F.substring("created_at", 1, 10), "yyyy-MM-dd"), "month")
    archive(docs.withColumn("month", month), path, by=["month"])
    latest = value_of(docs.agg(F.max(month)))
    return OD.daily_documents(read_order_docs(spark, path, file_days=(F.add_months(latest, -1), latest)))
