"""Declared schemas of every input table, as Spark DDL.

Inputs are never inferred: a declared schema keeps the types stable across
files and lets the Parquet reader prune nested columns.
"""

ORDER_ROWS = """
id string, sku string, source_id string, order_id bigint, customer_id bigint,
store_id int, cuotas int, pago_confirmado boolean,
created timestamp_ntz, updated timestamp_ntz, invoice_date timestamp_ntz,
_ingested_at timestamp_ntz, purchaseorigin_created_at timestamp_ntz,
qty_ordered decimal(18,2), qty_confirmed decimal(18,2), original_price decimal(18,2),
price decimal(18,2), row_total decimal(18,2), total_shipping_charges decimal(18,2),
coupon_discount decimal(18,2), price_discount decimal(18,2), grand_total_item decimal(18,2),
payment_value decimal(18,2), grand_total_purchased decimal(18,2),
order_state string, order_status string, store_name string,
shipping_and_handling_information string, courrier string, departamento string,
provincia string, distrito string, promo_id string, coupon_code string,
payment_method string, saleschannel string, product_name string,
utm_source string, utm_medium string, utm_campaign string
"""

ORDER_DOCS = """
increment_id string, entity_id bigint, store_name string, created_at string,
updated_at string, state string, status string, customer_id bigint,
applied_rule_ids string, coupon_code string, grand_total decimal(18,2),
base_shipping_amount decimal(18,2),
payment struct<method:string, entity_id:bigint, cc_type:string,
               base_shipping_amount:decimal(18,2)>,
status_histories array<struct<comment:string, created_at:string>>,
items array<struct<item_id:bigint, parent_item_id:bigint, sku:string, name:string,
                   product_type:string, base_original_price:decimal(18,2),
                   base_price:decimal(18,2), base_row_total:decimal(18,2),
                   base_discount_amount:decimal(18,2), qty_ordered:double, qty:double,
                   updated_at:string>>,
extension_attributes struct<province:string, district:string, origin_of_sale:string,
    additional_information:string,
    payment_additional_info:array<struct<key:string, value:string>>,
    shipping_assignments:array<struct<shipping:struct<method:string,
        address:struct<street:array<string>, region:string, city:string, postcode:string>>>>>
"""

POS_LINES = """
sale_time timestamp_ntz, documento string, marca string, vendedor string, local string,
temporada string, familia string, codcolor string, codigo_gp string, descripcion string,
categoria string, coleccion string, cantidad int, precio decimal(18,2),
full_precio decimal(18,2), total_neto decimal(18,2), total_costo decimal(18,2),
contribucion decimal(18,2)
"""

STOCK_SNAPSHOTS = """
fecha string, local string, tipo string, codigo_gp string, storeid int, codcolor string,
marca string, linea string, descripcion string, genero string, categoria string,
temporada string, integrada string, stock double, fl double, total double,
price decimal(18,2)
"""

PRODUCTS = """
id bigint, web_product_id bigint, sku_tipo string, mc string, codigo_gp string,
marca string, linea string, genero string, familia string, descripcion string,
temporada string, name_web string, url_key string, base_image string,
price_web decimal(12,4), special_price_web decimal(12,4), producto_vigente boolean,
web_segmentado boolean, updated_at timestamp_ntz
"""

STORE_LOCATIONS = """
local string, tipo string, tienda string, integrada string, subtipo string, id_tienda string
"""

PROMO_RULES = """
rule_id int, name string, description string, website_ids array<int>,
uses_per_customer int, times_used int, from_date date, discount_amount decimal(18,2),
coupon_type string, simple_action string, is_active boolean, apply_to_shipping boolean,
use_auto_generation boolean
"""

LEAD_TIMES = """
order_id string, logistics_zone string, courier string, logistics_status string,
created_at timestamp_ntz, delivery_at timestamp_ntz, dias_lead int, dias_lead_limpio int,
incluida_en_promedio boolean
"""

COMPLAINTS = """
entity_id bigint, id_complaintsbook string, person_type string, minor_age string,
department string, province string, district string, order_id string,
product_amount string, complaint_type string, product_description string,
complaint_detail string, created_at string
"""

TRAFFIC_DAILY = """
property_id string, property_name string, date date, session_default_channel_group string,
session_source string, session_medium string, session_campaign_name string,
sessions double, engaged_sessions double, total_users double, ecommerce_purchases double,
purchase_revenue double, run_id int, extracted_at timestamp_ntz
"""

ITEM_TRAFFIC = """
property_id string, property_name string, start_date date, end_date date, item_id string,
item_name string, items_viewed double, items_added_to_cart double, items_purchased double,
item_revenue double, run_id int, extracted_at timestamp_ntz
"""

UX_METRICS = """
project_name string, report_name string, num_of_days int, metric_name string,
dimension1_name string, dimension1_value string, dimension2_name string,
dimension2_value string, dimension3_name string, dimension3_value string,
measures_json string, row_hash string, extraction_date_utc date
"""

EVENTS = """
event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
props string
"""

PAGES = "page_id bigint, url string, html string"

TRAFFIC_DEVICES = """
property_id string, property_name string, date date, device_category string, landing_page string,
sessions double, ecommerce_purchases double, purchase_revenue double, extracted_at timestamp_ntz,
events array<struct<event_name:string, event_count:double>>,
searches array<struct<search_term:string, event_count:double, sessions:double, total_users:double>>
"""

SEARCH_CORE = """
property_name string, date date, device string, page string, clicks bigint, impressions bigint,
position double, extracted_at timestamp_ntz,
queries array<struct<query:string, clicks:bigint, impressions:bigint, position:double>>
"""

EXPERIENCE_REPORTS = """
report_id bigint, report_name string, report_date date, property_name string, response_json string,
url string, device string, num_of_days int, metric_name string, source string, medium string, campaign string
"""

CHECKOUT_AUDITS = """
audit_id bigint, run_id bigint, property_name string, device string, audit_date date,
reached_product boolean, reached_cart boolean, reached_checkout boolean, guest_checkout boolean,
login_wall boolean, form_fields int, form_required int, autocomplete_pct double,
shipping_cost_shown boolean, shipping_date_shown boolean, free_shipping_notice boolean,
cost_after_address boolean, payment_methods int, console_errors int, status string,
extracted_at timestamp_ntz,
errors array<struct<err_type:string, err_text:string, err_location:string, stage:string>>
"""

TABLES = {
    "order_rows": ORDER_ROWS,
    "order_docs": ORDER_DOCS,
    "pos_lines": POS_LINES,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "products": PRODUCTS,
    "store_locations": STORE_LOCATIONS,
    "promo_rules": PROMO_RULES,
    "lead_times": LEAD_TIMES,
    "complaints": COMPLAINTS,
    "traffic_daily": TRAFFIC_DAILY,
    "item_traffic": ITEM_TRAFFIC,
    "ux_metrics": UX_METRICS,
    "events": EVENTS,
    "pages": PAGES,
    "traffic_devices": TRAFFIC_DEVICES,
    "search_core": SEARCH_CORE,
    "experience_reports": EXPERIENCE_REPORTS,
    "checkout_audits": CHECKOUT_AUDITS,
}
