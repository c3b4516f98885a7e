"""Reference SQL (DuckDB dialect) for device, search and campaign reports, used to test the Spark jobs."""

LATEST_DEVICES_CTE = """
WITH t AS (SELECT *, property_name AS site, date_trunc('month', date)::DATE AS month, lower(trim(device_category)) AS device
           FROM traffic_devices
           QUALIFY extracted_at = max(extracted_at) OVER (
               PARTITION BY property_id, date, lower(trim(device_category)), landing_page))"""

DEVICE_MIX_SQL = LATEST_DEVICES_CTE + """,
s AS (SELECT site, month, device, sum(coalesce(sessions, 0)) AS sessions, sum(coalesce(ecommerce_purchases, 0)) AS purchases,
             sum(coalesce(purchase_revenue, 0)) AS revenue FROM t GROUP BY ALL)
SELECT *, coalesce(sessions / nullif(sum(sessions) OVER w, 0), 0) AS session_share,
       coalesce(revenue / nullif(sum(revenue) OVER w, 0), 0) AS revenue_share, purchases / nullif(sessions, 0) AS conversion
FROM s WINDOW w AS (PARTITION BY site, month)"""

CHECKOUT_FUNNEL_SQL = LATEST_DEVICES_CTE + """,
u AS (SELECT site, month, device, unnest(events) AS ev FROM t),
n AS (SELECT site, month, device, ev.event_name AS name, sum(coalesce(ev.event_count, 0)) AS n FROM u GROUP BY ALL),
p AS (SELECT site, month, device, max(n) FILTER (name = 'view_item') AS view_item, max(n) FILTER (name = 'add_to_cart') AS add_to_cart,
             max(n) FILTER (name = 'begin_checkout') AS begin_checkout, max(n) FILTER (name = 'add_shipping_info') AS add_shipping_info,
             max(n) FILTER (name = 'add_payment_info') AS add_payment_info, max(n) FILTER (name = 'purchase') AS purchase
      FROM n WHERE name IN ('view_item', 'add_to_cart', 'begin_checkout', 'add_shipping_info', 'add_payment_info', 'purchase')
      GROUP BY ALL)
SELECT * FROM p"""

TOP_ORGANIC_QUERIES_SQL = """
WITH t AS (SELECT *, property_name AS site, date_trunc('month', date)::DATE AS month FROM search_core
           QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY property_name, date, device, page)),
u AS (SELECT site, month, unnest(queries) AS q FROM t),
s AS (SELECT site, month, trim(strip_accents(lower(q.query))) AS query, sum(coalesce(q.clicks, 0))::BIGINT AS clicks,
             sum(coalesce(q.impressions, 0))::BIGINT AS impressions,
             sum(q.position * q.impressions) / nullif(sum(q.impressions) FILTER (q.position IS NOT NULL), 0) AS position
      FROM u WHERE q.query IS NOT NULL GROUP BY ALL),
a AS (SELECT site, month, sum(clicks) AS total FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY site, month ORDER BY clicks DESC, query)::INT AS rank FROM s)
SELECT site, month, rank, query, clicks, impressions, clicks / nullif(impressions, 0) AS click_rate, position,
       clicks / CASE WHEN total > 0 THEN total ELSE 1 END AS share
FROM r JOIN a USING (site, month) WHERE rank <= 12"""
