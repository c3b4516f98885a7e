"""Reference SQL (DuckDB dialect) for the order reports, used to test the Spark jobs.

Each constant states, over the raw input tables registered as views under
their own names, what one job returns.  The formulation is deliberately
different from the Spark one (order headers come straight from the current
rows instead of from the line grain), so agreement is a real check.
"""

from vitrina.operators.orders import ROW_TIE_BREAK

# Latest version of an order row first; ties broken by every other column, greatest first, NULL last.
ROW_VERSION_ORDER = ", ".join(["updated DESC NULLS LAST", "_ingested_at DESC NULLS LAST"]
                              + [f"{c} DESC NULLS LAST" for c in ROW_TIE_BREAK])

CURRENT_ORDERS_CTE = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, sku, source_id
                                     ORDER BY """ + ROW_VERSION_ORDER + """) AS rn
        FROM order_rows) WHERE rn = 1
),
lines AS (
    SELECT id, sku, max(row_total) AS row_total, max(coupon_discount) AS coupon_discount,
           max(qty_ordered) AS qty_ordered
    FROM cur GROUP BY id, sku
),
line_sums AS (
    SELECT id, count(*) AS n_lines, CAST(sum(qty_ordered) AS DECIMAL(18,2)) AS units,
           CAST(sum(row_total) AS DECIMAL(18,2)) AS item_sales,
           CAST(sum(coupon_discount) AS DECIMAL(18,2)) AS coupon
    FROM lines GROUP BY id
),
hdr AS (
    SELECT id, max(trim(store_name)) AS site, min(created) AS created, max(customer_id) AS customer_id,
           max(order_status) AS order_status, max(payment_method) AS payment_method,
           coalesce(bool_or(pago_confirmado), false) AS paid,
           count(DISTINCT source_id) AS n_sources,
           count(DISTINCT regexp_replace(trim(source_id), '^0+(.)', '\\1')) AS n_warehouses,
           max(total_shipping_charges) AS shipping, max(grand_total_purchased) AS grand_total_purchased,
           max(trim(shipping_and_handling_information)) AS shipping_method,
           max(upper(nullif(trim(distrito), ''))) AS district,
           max(upper(nullif(trim(departamento), ''))) AS region,
           max(upper(nullif(trim(coupon_code), ''))) AS coupon_code
    FROM cur GROUP BY id
),
orders AS (SELECT * FROM hdr JOIN line_sums USING (id))
"""

ORDER_LINES_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, sku, source_id
                                     ORDER BY """ + ROW_VERSION_ORDER + """) AS rn
        FROM order_rows) WHERE rn = 1
)
SELECT id, sku, max(trim(store_name)) AS site, min(created) AS created, max(qty_ordered) AS qty_ordered,
       CAST(sum(qty_confirmed) AS DECIMAL(18,2)) AS qty_confirmed, count(DISTINCT source_id) AS n_sources,
       max(row_total) AS row_total, max(coupon_discount) AS coupon_discount,
       max(grand_total_item) AS grand_total_item, coalesce(bool_or(pago_confirmado), false) AS paid
FROM cur GROUP BY id, sku
"""

ORDER_TOTALS_SQL = CURRENT_ORDERS_CTE + """
SELECT id, site, created, customer_id, order_status, payment_method, paid, n_lines, n_sources, units,
       item_sales, coupon, shipping, grand_total_purchased
FROM orders
"""

CLASSIFY_ORDERS_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, sku, source_id
                                     ORDER BY """ + ROW_VERSION_ORDER + """) AS rn
        FROM order_rows) WHERE rn = 1
),
o AS (SELECT id, max(store_id) AS store_id, max(lower(trim(order_status))) AS order_status
      FROM cur GROUP BY id)
SELECT id,
       CASE store_id WHEN 1 THEN 'kestrel_pe' WHEN 2 THEN 'morrow_pe' WHEN 3 THEN 'tandem_pe'
                     WHEN 4 THEN 'orla_pe' WHEN 5 THEN 'velonorte_pe' WHEN 6 THEN 'multitienda_pe'
                     ELSE 'store_' || CAST(store_id AS VARCHAR) END AS site,
       order_status,
       CASE WHEN order_status IN ('canceled', 'fraud') THEN 'cancelled'
            WHEN order_status IN ('pending', 'payment_review', 'holded') THEN 'awaiting_payment'
            WHEN order_status = 'closed' THEN 'returned'
            WHEN order_status IN ('complete', 'pedido_entregado', 'package_delivered', 'delivered')
                 THEN 'delivered'
            ELSE 'in_progress' END AS status_group
FROM o
"""

SITE_KPIS_SQL = CURRENT_ORDERS_CTE + """,
b AS (SELECT max(CAST(created AS DATE)) AS as_of FROM orders),
p AS (
    SELECT o.*, CAST(o.created AS DATE) AS d,
           CAST(o.created AS DATE) BETWEEN date_trunc('month', b.as_of) AND b.as_of AS cur,
           CAST(o.created AS DATE) BETWEEN date_trunc('month', b.as_of) - INTERVAL 1 MONTH
                                       AND b.as_of - INTERVAL 1 MONTH AS prev
    FROM orders o, b WHERE o.paid
),
g AS (
    SELECT coalesce(site, 'TOTAL') AS site,
           count(*) FILTER (WHERE cur) AS orders,
           coalesce(sum(units) FILTER (WHERE cur), 0) AS units,
           coalesce(sum(item_sales) FILTER (WHERE cur), 0) AS sales,
           count(*) FILTER (WHERE prev) AS prev_orders,
           coalesce(sum(item_sales) FILTER (WHERE prev), 0) AS prev_sales
    FROM p WHERE cur OR prev GROUP BY ROLLUP (site)
)
SELECT site, orders, units, sales,
       CASE WHEN orders <> 0 THEN CAST(sales AS DOUBLE) / orders END AS ticket,
       prev_orders, prev_sales,
       round(CASE WHEN prev_orders <> 0 THEN (orders * 1.0 / prev_orders - 1) * 100 END, 1) AS orders_change,
       round(CASE WHEN prev_sales <> 0 THEN (CAST(sales AS DOUBLE) / CAST(prev_sales AS DOUBLE) - 1) * 100 END, 1)
           AS sales_change
FROM g
"""

SHIPPING_MIX_SQL = CURRENT_ORDERS_CTE + """,
g AS (
    SELECT coalesce(shipping_method, 'TOTAL') AS method, count(*) AS orders, sum(units) AS units,
           CAST(sum(item_sales) AS DOUBLE) / 1.18 AS net
    FROM orders WHERE paid GROUP BY ROLLUP (shipping_method)
)
SELECT method, orders, round(orders * 1.0 / (SELECT count(*) FROM orders WHERE paid), 4) AS share,
       units, round(net, 2) AS net, round(net * 0.3215, 2) AS profit
FROM g
"""

PAYMENT_MIX_SQL = CURRENT_ORDERS_CTE + """,
g AS (
    SELECT trim(payment_method) AS method, count(*) AS started, count(*) FILTER (WHERE paid) AS paid,
           CAST(sum(item_sales) FILTER (WHERE paid) AS DOUBLE) / 1.18 AS net,
           sum(units) FILTER (WHERE paid) AS units
    FROM orders WHERE nullif(trim(payment_method), '') IS NOT NULL GROUP BY 1
)
SELECT method, started, paid,
       round(CASE WHEN started <> 0 THEN paid * 1.0 / started END, 4) AS conversion,
       round(paid * 1.0 / nullif(sum(paid) OVER (), 0), 4) AS paid_share,
       round(coalesce(net, 0), 2) AS net,
       round(CASE WHEN paid <> 0 THEN net / paid END, 4) AS ticket,
       round(CASE WHEN paid <> 0 THEN CAST(units AS DOUBLE) / paid END, 4) AS upt,
       round(coalesce(net, 0) * 0.3215, 2) AS profit
FROM g
"""

COUPON_IMPACT_SQL = CURRENT_ORDERS_CTE + """,
g AS (
    SELECT site, count(*) FILTER (WHERE coupon_code IS NOT NULL) AS with_coupon,
           count(*) FILTER (WHERE coupon_code IS NULL) AS without_coupon,
           CAST(sum(item_sales) FILTER (WHERE coupon_code IS NOT NULL) AS DOUBLE) AS sw,
           CAST(sum(item_sales) FILTER (WHERE coupon_code IS NULL) AS DOUBLE) AS swo
    FROM orders WHERE paid GROUP BY site
)
SELECT site, with_coupon, without_coupon,
       round(with_coupon * 1.0 / nullif(with_coupon + without_coupon, 0), 4) AS coupon_share,
       round(sw / nullif(with_coupon, 0), 4) AS ticket_with,
       round(swo / nullif(without_coupon, 0), 4) AS ticket_without,
       round((sw / nullif(with_coupon, 0)) / nullif(swo / nullif(without_coupon, 0), 0) - 1, 4) AS uplift
FROM g
"""

SPLIT_SHIPMENTS_SQL = CURRENT_ORDERS_CTE + """
SELECT CASE WHEN n_warehouses >= 4 THEN '4+' ELSE CAST(n_warehouses AS VARCHAR) END AS bucket,
       count(*) AS orders, round(avg(CAST(shipping AS DOUBLE)), 2) AS avg_shipping,
       sum(item_sales) AS sales
FROM orders WHERE paid AND n_warehouses > 0 GROUP BY 1
"""

REPEAT_PURCHASES_SQL = CURRENT_ORDERS_CTE + """,
p AS (
    SELECT site, id, customer_id, CAST(created AS DATE) AS d,
           CASE WHEN customer_id IS NOT NULL THEN
               row_number() OVER (PARTITION BY site, customer_id ORDER BY CAST(created AS DATE), id) END AS n
    FROM orders WHERE paid
)
SELECT site, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS orders,
       count(customer_id) AS known_orders, count(*) FILTER (WHERE n > 1) AS repeat_orders,
       round(count(*) FILTER (WHERE n > 1) * 1.0 / nullif(count(customer_id), 0), 4) AS repeat_share,
       count(DISTINCT customer_id) AS unique_customers
FROM p GROUP BY 1, 2
"""

PAYMENT_RECOVERY_SQL = CURRENT_ORDERS_CTE + """,
b AS (SELECT max(CAST(created AS DATE)) AS as_of FROM orders),
w AS (SELECT o.* FROM orders o, b
      WHERE CAST(o.created AS DATE) > b.as_of - 90 AND CAST(o.created AS DATE) <= b.as_of
        AND o.customer_id IS NOT NULL),
f AS (SELECT DISTINCT trim(payment_method) AS method, customer_id FROM w
      WHERE NOT paid AND nullif(trim(payment_method), '') IS NOT NULL)
SELECT method, count(*) AS failed_customers,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM w WHERE paid)) AS recovered,
       round(count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM w WHERE paid)) * 1.0 / count(*), 4)
           AS recovery_rate
FROM f GROUP BY method
"""

FINANCING_DECISIONS_SQL = CURRENT_ORDERS_CTE + """,
b AS (SELECT max(CAST(created AS DATE)) AS as_of FROM orders),
w AS (SELECT o.*, trim(o.payment_method) AS method FROM orders o, b
      WHERE CAST(o.created AS DATE) > b.as_of - 90 AND CAST(o.created AS DATE) <= b.as_of
        AND nullif(trim(o.payment_method), '') IS NOT NULL),
g AS (SELECT method, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid,
             coalesce(sum(item_sales) FILTER (WHERE paid), 0) AS ps,
             count(*) FILTER (WHERE NOT paid AND customer_id IS NULL) AS gf,
             count(*) FILTER (WHERE NOT paid) AS f
      FROM w GROUP BY method),
s AS (SELECT method, orders, paid, round(paid * 1.0 / orders, 4) AS conversion,
             round(CAST(ps AS DOUBLE) / nullif(CAST(sum(ps) OVER () AS DOUBLE), 0), 4) AS sales_share,
             round(gf * 1.0 / nullif(f, 0), 4) AS guest_failure_share
      FROM g)
SELECT *, CASE WHEN conversion < 0.15 AND sales_share < 0.015 AND paid < 300 THEN 'cut' ELSE 'keep' END
           AS decision
FROM s WHERE lower(method) LIKE '%cuota%' AND orders >= 100
"""

TOP_DISTRICTS_SQL = CURRENT_ORDERS_CTE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, sum(item_sales) DESC, district, region) AS rank,
       district, region, count(*) AS orders, sum(item_sales) AS sales
FROM orders WHERE paid AND district IS NOT NULL AND region IS NOT NULL
GROUP BY district, region
ORDER BY rank LIMIT 12
"""

TOP_COUPONS_SQL = CURRENT_ORDERS_CTE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, sum(item_sales) DESC, coupon_code) AS rank,
       coupon_code AS code, count(*) AS orders, sum(item_sales) AS sales
FROM orders WHERE paid AND coupon_code IS NOT NULL
GROUP BY coupon_code
ORDER BY rank LIMIT 8
"""

ORDER_EXPORT_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, sku, source_id
                                     ORDER BY """ + ROW_VERSION_ORDER + """) AS rn
        FROM order_rows) WHERE rn = 1
),
l AS (SELECT *, CAST(timezone('America/Lima', timezone('UTC', created)) AS DATE) AS local_date FROM cur)
SELECT trim(store_name) AS site, local_date, id, sku, source_id, order_status, qty_confirmed, row_total
FROM l WHERE local_date > (SELECT max(local_date) FROM l) - 28 AND local_date <= (SELECT max(local_date) FROM l)
"""

DUPLICATE_ORDER_KEYS_SQL = """
SELECT id, sku, source_id, updated, n FROM (
    SELECT id, sku, source_id, updated,
           count(*) OVER (PARTITION BY id, sku, source_id) AS n
    FROM order_rows) WHERE n > 1
"""

BOUGHT_TOGETHER_SQL = "WITH lines AS (" + ORDER_LINES_SQL + """),
m AS (SELECT DISTINCT id, nullif(trim(regexp_replace(upper(trim(sku)), '-[^-]*$', '')), '') AS model FROM lines WHERE paid),
n AS (SELECT model, count(*) AS n FROM m GROUP BY 1),
p AS (SELECT a.model AS model_a, b.model AS model_b, count(*) AS orders FROM m a JOIN m b ON a.id = b.id AND a.model < b.model GROUP BY ALL)
SELECT model_a, model_b, orders, a.n AS orders_a, b.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT id) FROM m) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.model = model_a JOIN n b ON b.model = model_b
"""

RECENT_STATUS_CHANGES_SQL = """
WITH r AS (SELECT *, CAST(timezone('America/Lima', timezone('UTC', created)) AS DATE) AS local_date FROM order_rows),
v AS (
    SELECT DISTINCT id, updated, _ingested_at, order_status FROM r WHERE local_date > (SELECT max(local_date) FROM r) - 7
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated NULLS FIRST, _ingested_at, order_status) AS place,
           count(*) OVER (PARTITION BY id) AS versions FROM v
)
SELECT a.id, (SELECT min(local_date) FROM r WHERE r.id = a.id AND r.local_date > (SELECT max(local_date) FROM r) - 7) AS local_date,
       a.versions, a.order_status AS first_status, b.order_status AS last_status,
       round(date_diff('microsecond', a.updated, b.updated) // 1000000 / 3600, 2) AS hours
FROM n a JOIN n b ON a.id = b.id AND a.place = 1 AND b.place = b.versions
"""

ARCHIVED_ORDER_DAYS_SQL = """
WITH d AS (SELECT *, TRY_CAST(substr(created_at, 1, 10) AS DATE) AS day FROM order_docs)
SELECT day, count(*) AS documents, count(DISTINCT entity_id) AS orders, sum(grand_total) AS value
FROM d WHERE day >= date_trunc('month', (SELECT max(day) FROM d)) - INTERVAL 1 MONTH GROUP BY day
"""
