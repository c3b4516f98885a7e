"""Each job against its reference SQL, at sf0.01 and on the small tables with odd rows."""

import pytest

from compare import assert_same, rows_of_duck, rows_of_spark
from conftest import data_dir
from vitrina.operators import certification_sql, devices_sql, orders_sql, sales_sql, traffic_sql, ux_sql
from vitrina.plans import findings_sql, jobs, operations_sql

CASES = {
    "daily_operations": (jobs.daily_operations, operations_sql.DAILY_OPERATIONS_SQL),
    "operations_funnel": (jobs.operations_funnel, operations_sql.OPERATIONS_FUNNEL_SQL),
    "order_lines": (jobs.order_lines, orders_sql.ORDER_LINES_SQL),
    "order_totals": (jobs.order_totals, orders_sql.ORDER_TOTALS_SQL),
    "classify_orders": (jobs.classify_orders, orders_sql.CLASSIFY_ORDERS_SQL),
    "site_kpis": (jobs.site_kpis, orders_sql.SITE_KPIS_SQL),
    "shipping_mix": (jobs.shipping_mix, orders_sql.SHIPPING_MIX_SQL),
    "payment_mix": (jobs.payment_mix, orders_sql.PAYMENT_MIX_SQL),
    "coupon_impact": (jobs.coupon_impact, orders_sql.COUPON_IMPACT_SQL),
    "split_shipments": (jobs.split_shipments, orders_sql.SPLIT_SHIPMENTS_SQL),
    "repeat_purchases": (jobs.repeat_purchases, orders_sql.REPEAT_PURCHASES_SQL),
    "payment_recovery": (jobs.payment_recovery, orders_sql.PAYMENT_RECOVERY_SQL),
    "financing_decisions": (jobs.financing_decisions, orders_sql.FINANCING_DECISIONS_SQL),
    "top_districts": (jobs.top_districts, orders_sql.TOP_DISTRICTS_SQL),
    "top_coupons": (jobs.top_coupons, orders_sql.TOP_COUPONS_SQL),
    "order_export": (jobs.order_export, orders_sql.ORDER_EXPORT_SQL),
    "duplicate_order_keys": (jobs.duplicate_order_keys, orders_sql.DUPLICATE_ORDER_KEYS_SQL),
    "pos_daily": (jobs.pos_daily, sales_sql.POS_DAILY_SQL),
    "sales_daily": (jobs.sales_daily, sales_sql.SALES_DAILY_SQL),
    "discount_bands": (jobs.discount_bands, sales_sql.DISCOUNT_BANDS_SQL),
    "full_price_split": (jobs.full_price_split, sales_sql.FULL_PRICE_SPLIT_SQL),
    "sales_performance": (jobs.sales_performance, sales_sql.SALES_PERFORMANCE_SQL),
    "sales_matrix": (jobs.sales_matrix, sales_sql.SALES_MATRIX_SQL),
    "brand_review": (jobs.brand_review, sales_sql.BRAND_REVIEW_SQL),
    "weekly_sales_alerts": (jobs.weekly_sales_alerts, sales_sql.WEEKLY_SALES_ALERTS_SQL),
    "date_coverage": (jobs.date_coverage, sales_sql.DATE_COVERAGE_SQL),
    "as_of_snapshot": (jobs.as_of_snapshot, sales_sql.AS_OF_SNAPSHOT_SQL),
    "size_coverage": (jobs.size_coverage, sales_sql.SIZE_COVERAGE_SQL),
    "model_stock": (jobs.model_stock, sales_sql.MODEL_STOCK_SQL),
    "prepare_locations": (jobs.prepare_locations, sales_sql.PREPARE_LOCATIONS_SQL),
    "sellable_stock": (jobs.sellable_stock, sales_sql.SELLABLE_STOCK_SQL),
    "location_coverage": (jobs.location_coverage, sales_sql.LOCATION_COVERAGE_SQL),
    "segment_stock": (jobs.segment_stock, sales_sql.SEGMENT_STOCK_SQL),
    "stock_without_traffic": (jobs.stock_without_traffic, sales_sql.STOCK_WITHOUT_TRAFFIC_SQL),
    "clearance_candidates": (jobs.clearance_candidates, sales_sql.CLEARANCE_CANDIDATES_SQL),
    "gender_mix": (jobs.gender_mix, sales_sql.GENDER_MIX_SQL),
    "recent_best_sellers": (jobs.recent_best_sellers, sales_sql.RECENT_BEST_SELLERS_SQL),
    "traffic_daily_load": (jobs.traffic_daily_load, traffic_sql.TRAFFIC_DAILY_LOAD_SQL),
    "site_month_summary": (jobs.site_month_summary, traffic_sql.SITE_MONTH_SUMMARY_SQL),
    "channel_summary": (jobs.channel_summary, traffic_sql.CHANNEL_SUMMARY_SQL),
    "channel_quality": (jobs.channel_quality, traffic_sql.CHANNEL_QUALITY_SQL),
    "campaign_daily": (jobs.campaign_daily, traffic_sql.CAMPAIGN_DAILY_SQL),
    "compare_periods": (jobs.compare_periods, traffic_sql.COMPARE_PERIODS_SQL),
    "top_campaigns": (jobs.top_campaigns, traffic_sql.TOP_CAMPAIGNS_SQL),
    "attribute_sales": (jobs.attribute_sales, traffic_sql.ATTRIBUTE_SALES_SQL),
    "monthly_attribution": (jobs.monthly_attribution, traffic_sql.MONTHLY_ATTRIBUTION_SQL),
    "item_funnel": (jobs.item_funnel, traffic_sql.ITEM_FUNNEL_SQL),
    "traffic_without_sales": (jobs.traffic_without_sales, traffic_sql.TRAFFIC_WITHOUT_SALES_SQL),
    "conversion_shifts": (jobs.conversion_shifts, traffic_sql.CONVERSION_SHIFTS_SQL),
    "best_sellers": (jobs.best_sellers, traffic_sql.BEST_SELLERS_SQL),
    "product_performance": (jobs.product_performance, traffic_sql.PRODUCT_PERFORMANCE_SQL),
    "top_products": (jobs.top_products, traffic_sql.TOP_PRODUCTS_SQL),
    "promotion_candidates": (jobs.promotion_candidates, traffic_sql.PROMOTION_CANDIDATES_SQL),
    "ux_measures": (jobs.ux_measures, ux_sql.UX_MEASURES_SQL),
    "ux_by_page": (jobs.ux_by_page, ux_sql.UX_BY_PAGE_SQL),
    "ux_by_device": (jobs.ux_by_device, ux_sql.UX_BY_DEVICE_SQL),
    "ux_by_channel": (jobs.ux_by_channel, ux_sql.UX_BY_CHANNEL_SQL),
    "normalize_page_urls": (jobs.normalize_page_urls, ux_sql.NORMALIZE_PAGE_URLS_SQL),
    "classify_pages": (jobs.classify_pages, ux_sql.CLASSIFY_PAGES_SQL),
    "courier_lead_times": (jobs.courier_lead_times, ux_sql.COURIER_LEAD_TIMES_SQL),
    "courier_gaps": (jobs.courier_gaps, ux_sql.COURIER_GAPS_SQL),
    "lead_times_window_replace": (jobs.lead_times_window_replace, ux_sql.LEAD_TIMES_WINDOW_REPLACE_SQL),
    "clean_complaints": (jobs.clean_complaints, ux_sql.CLEAN_COMPLAINTS_SQL),
    "complaints_insert_new": (jobs.complaints_insert_new, ux_sql.COMPLAINTS_INSERT_NEW_SQL),
    "stream_new_complaints": (jobs.stream_new_complaints, ux_sql.STREAM_NEW_COMPLAINTS_SQL),
    "order_docs_latest": (jobs.order_docs_latest, ux_sql.ORDER_DOCS_LATEST_SQL),
    "payment_evidence": (jobs.payment_evidence, ux_sql.PAYMENT_EVIDENCE_SQL),
    "attach_promotions": (jobs.attach_promotions, ux_sql.ATTACH_PROMOTIONS_SQL),
    "split_skus": (jobs.split_skus, ux_sql.SPLIT_SKUS_SQL),
    "reconcile_volumes": (jobs.reconcile_volumes, ux_sql.RECONCILE_VOLUMES_SQL),
    "promo_rules_normalize": (jobs.promo_rules_normalize, ux_sql.PROMO_RULES_NORMALIZE_SQL),
    "sessionize": (jobs.sessionize, ux_sql.SESSIONIZE_SQL),
    "stock_snapshot_load": (jobs.stock_snapshot_load, ux_sql.STOCK_SNAPSHOT_LOAD_SQL),
    "products_full_refresh": (jobs.products_full_refresh, ux_sql.PRODUCTS_FULL_REFRESH_SQL),
    "pos_lines_day_load": (jobs.pos_lines_day_load, ux_sql.POS_LINES_DAY_LOAD_SQL),
    "order_rows_incremental_load": (jobs.order_rows_incremental_load, ux_sql.ORDER_ROWS_INCREMENTAL_LOAD_SQL),
    "stream_order_upsert": (jobs.stream_order_upsert, ux_sql.STREAM_ORDER_UPSERT_SQL),
    "stream_daily_sales": (jobs.stream_daily_sales, ux_sql.STREAM_DAILY_SALES_SQL),
    "channel_mix": (jobs.channel_mix, traffic_sql.CHANNEL_MIX_SQL),
    "product_funnel": (jobs.product_funnel, traffic_sql.PRODUCT_FUNNEL_SQL),
    "segment_share": (jobs.segment_share, sales_sql.SEGMENT_SHARE_SQL),
    "sales_trend": (jobs.sales_trend, findings_sql.SALES_TREND_SQL),
    "checkout_funnel": (jobs.checkout_funnel, devices_sql.CHECKOUT_FUNNEL_SQL),
    "device_mix": (jobs.device_mix, devices_sql.DEVICE_MIX_SQL),
    "top_organic_queries": (jobs.top_organic_queries, devices_sql.TOP_ORGANIC_QUERIES_SQL),
    "derive_lead_times": (jobs.derive_lead_times, ux_sql.DERIVE_LEAD_TIMES_SQL),
    "ux_by_campaign": (jobs.ux_by_campaign, ux_sql.UX_BY_CAMPAIGN_SQL),
    "page_speed_gaps": (jobs.page_speed_gaps, ux_sql.PAGE_SPEED_GAPS_SQL),
    "checkout_error_log": (jobs.checkout_error_log, ux_sql.CHECKOUT_ERROR_LOG_SQL),
    "checkout_obstacles": (jobs.checkout_obstacles, ux_sql.CHECKOUT_OBSTACLES_SQL),
    "sales_base": (jobs.sales_base, sales_sql.SALES_BASE_SQL),
    "stock_cover": (jobs.stock_cover, sales_sql.STOCK_COVER_SQL),
    "bought_together": (jobs.bought_together, orders_sql.BOUGHT_TOGETHER_SQL),
    "period_overview": (jobs.period_overview, operations_sql.PERIOD_OVERVIEW_SQL),
    "recent_status_changes": (jobs.recent_status_changes, orders_sql.RECENT_STATUS_CHANGES_SQL),
    "archived_order_days": (jobs.archived_order_days, orders_sql.ARCHIVED_ORDER_DAYS_SQL),
    "certify_traffic": (jobs.certify_traffic, certification_sql.CERTIFY_TRAFFIC_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, spark, duck):
    job, sql = CASES[name]
    df = job(spark, data_dir())
    reference = duck.sql(sql).columns
    cols = [c for c in df.columns if c in reference]
    assert_same(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols), cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(name, spark, duck_odd):
    """The same comparison on the small tables with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    df = job(spark, data_dir("odd"))
    reference = duck_odd.sql(sql).columns
    cols = [c for c in df.columns if c in reference]
    assert_same(rows_of_spark(df, cols), rows_of_duck(duck_odd, sql, cols), cols)

