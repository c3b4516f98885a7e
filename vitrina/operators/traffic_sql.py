"""Reference SQL (DuckDB dialect) for the traffic and item-funnel reports, used to test the Spark jobs."""

from vitrina.operators.orders_sql import ROW_VERSION_ORDER
from vitrina.plans.operations_sql import CURRENT_TRAFFIC_CTES, POS_SITE_EXPR

TRAFFIC = "WITH " + CURRENT_TRAFFIC_CTES

TRAFFIC_DAILY_LOAD_SQL = TRAFFIC + """
SELECT property_id, property_name, date, channel_group, source, medium, campaign, sessions, engaged_sessions,
       ecommerce_purchases, purchase_revenue FROM traffic
"""

SITE_MONTH_SUMMARY_SQL = TRAFFIC + """,
m AS (SELECT property_name AS site, CAST(date_trunc('month', date) AS DATE) AS month, sum(sessions) AS sessions,
             sum(ecommerce_purchases) AS orders, sum(purchase_revenue) AS revenue FROM traffic GROUP BY 1, 2),
t AS (SELECT 'TOTAL' AS site, month, sum(sessions) AS sessions, sum(orders) AS orders, sum(revenue) AS revenue
      FROM m GROUP BY month),
a AS (SELECT * FROM m UNION ALL SELECT * FROM t)
SELECT a.site, a.month, a.sessions, a.orders, a.revenue,
       coalesce(round(a.orders / nullif(a.sessions, 0), 6), 0) AS cr,
       coalesce(round(a.revenue / nullif(a.sessions, 0), 6), 0) AS rps,
       coalesce(round(a.revenue / nullif(a.orders, 0), 6), 0) AS ticket,
       coalesce(round(a.revenue / nullif(t.revenue, 0), 6), 0) AS share
FROM a JOIN t ON t.month = a.month
"""

CHANNEL_SUMMARY_SQL = TRAFFIC + """,
c AS (SELECT property_name AS site, channel_group, sum(sessions) AS sessions, sum(ecommerce_purchases) AS orders,
             sum(purchase_revenue) AS revenue FROM traffic
      WHERE date_trunc('month', date) = (SELECT date_trunc('month', max(date)) FROM traffic) GROUP BY 1, 2)
SELECT site, channel_group, sessions, orders, revenue,
       coalesce(round(orders / nullif(sessions, 0), 6), 0) AS cr,
       coalesce(round(revenue / nullif(orders, 0), 6), 0) AS ticket,
       coalesce(round(revenue / nullif(sum(revenue) OVER (PARTITION BY site), 0), 6), 0) AS revenue_share,
       coalesce(round(sessions / nullif(sum(sessions) OVER (PARTITION BY site), 0), 6), 0) AS session_share
FROM c
"""

CHANNEL_QUALITY_SQL = TRAFFIC + """,
g AS (SELECT property_name AS site, CAST(date_trunc('month', date) AS DATE) AS month,
             sum(sessions) AS s, sum(purchase_revenue) AS r,
             sum(sessions) FILTER (WHERE lower(channel_group) = 'direct') AS ds,
             sum(purchase_revenue) FILTER (WHERE lower(channel_group) = 'direct') AS dr,
             sum(sessions) FILTER (WHERE lower(channel_group) IN ('unassigned', '(not set)')) AS us
      FROM traffic GROUP BY 1, 2),
v AS (SELECT site, month,
             coalesce(round(coalesce(ds, 0) / nullif(s, 0), 4), 0) AS direct_session_share,
             coalesce(round(coalesce(dr, 0) / nullif(r, 0), 4), 0) AS direct_revenue_share,
             coalesce(round(coalesce(us, 0) / nullif(s, 0), 4), 0) AS unassigned_session_share,
             coalesce(round(r / nullif(s, 0), 4), 0) AS rps FROM g)
SELECT *, CASE WHEN direct_session_share > 0.35 THEN 'direct_sessions'
               WHEN direct_revenue_share > 0.40 THEN 'direct_revenue'
               WHEN unassigned_session_share > 0.05 THEN 'unassigned' END AS flag
FROM v
"""

CAMPAIGN_DAILY_SQL = TRAFFIC + """
SELECT property_name AS site, date, campaign, trim(channel_group) AS channel,
       CASE WHEN lower(trim(channel_group)) IN ('paid search', 'paid social', 'paid shopping', 'cross-network',
                                                 'display') THEN 'media'
            WHEN lower(trim(channel_group)) = 'organic search' THEN 'seo'
            WHEN lower(trim(channel_group)) = 'email' THEN 'crm'
            WHEN lower(trim(channel_group)) = 'organic social' THEN 'social'
            ELSE 'unmapped' END AS owner,
       year(date) AS year, month(date) AS month, weekofyear(date) AS iso_week, isodow(date) AS weekday,
       sessions, coalesce(round(100 * engaged_sessions / nullif(sessions, 0), 2), 0) AS engagement
FROM traffic
"""

COMPARE_PERIODS_SQL = TRAFFIC + """,
m AS (SELECT property_name AS site, CAST(date_trunc('month', date) AS DATE) AS month, sum(sessions) AS sessions,
             sum(ecommerce_purchases) AS orders, sum(purchase_revenue) AS revenue FROM traffic GROUP BY 1, 2),
l AS (UNPIVOT m ON sessions, orders, revenue INTO NAME metric VALUE current)
SELECT a.site, a.month, a.metric, coalesce(a.current, 0) AS current, p.current AS previous,
       coalesce(a.current, 0) / nullif(p.current, 0) - 1 AS change,
       CASE WHEN coalesce(p.current, 0) = 0 THEN 'grey'
            WHEN coalesce(a.current, 0) / p.current - 1 >= 0.05 THEN 'green'
            WHEN coalesce(a.current, 0) / p.current - 1 >= -0.10 THEN 'amber' ELSE 'red' END AS colour
FROM l a LEFT JOIN l p ON p.site = a.site AND p.metric = a.metric AND p.month = a.month - INTERVAL 1 MONTH
"""

TOP_CAMPAIGNS_SQL = TRAFFIC + """,
c AS (SELECT campaign, sum(sessions) AS sessions, sum(ecommerce_purchases) AS purchases,
             sum(purchase_revenue) AS revenue FROM traffic GROUP BY campaign),
n AS (SELECT * FROM c WHERE lower(trim(campaign)) NOT IN ('(direct)', '(organic)', '(not set)', '(referral)',
                                                          '(cross-network)', '(none)', '')),
r AS (SELECT row_number() OVER (ORDER BY sessions DESC, campaign) AS rank, * FROM n ORDER BY rank LIMIT 15),
a AS (SELECT rank, campaign, sessions, purchases, revenue FROM r
      UNION ALL SELECT 0, 'NAMED_TOTAL', coalesce(sum(sessions), 0), coalesce(sum(purchases), 0),
                       coalesce(sum(revenue), 0) FROM n)
SELECT rank, campaign, sessions, purchases, revenue, purchases / nullif(sessions, 0) AS cr,
       sessions / nullif((SELECT sum(sessions) FROM traffic), 0) AS share
FROM a
"""

POS_SITE_DAY_CTE = f"""
pos AS (SELECT site, date, sum(total_neto) AS pos_net FROM (
            SELECT {POS_SITE_EXPR} AS site, CAST(sale_time AS DATE) AS date, total_neto FROM pos_lines
            WHERE upper(trim(local)) = 'ECOMMERCE')
        WHERE site IS NOT NULL GROUP BY 1, 2)
"""

ATTRIBUTE_SALES_SQL = TRAFFIC + "," + POS_SITE_DAY_CTE + """,
ch AS (SELECT property_name AS site, date, channel_group, sum(purchase_revenue) AS r, sum(sessions) AS s
       FROM traffic GROUP BY 1, 2, 3),
sh AS (SELECT site, date, channel_group,
              coalesce(round(r / nullif(sum(r) OVER (PARTITION BY site, date), 0), 8), 0) AS revenue_share,
              coalesce(round(s / nullif(sum(s) OVER (PARTITION BY site, date), 0), 8), 0) AS session_share FROM ch)
SELECT sh.site, sh.date, sh.channel_group, sh.revenue_share, sh.session_share, pos.pos_net,
       round(CAST(pos.pos_net AS DOUBLE) * sh.revenue_share, 4) AS attributed_net
FROM sh LEFT JOIN pos ON pos.site = sh.site AND pos.date = sh.date
UNION ALL
SELECT site, date, 'unattributed', 1.0, NULL, pos_net, round(CAST(pos_net AS DOUBLE), 4) FROM pos
WHERE NOT EXISTS (SELECT 1 FROM ch WHERE ch.site = pos.site AND ch.date = pos.date)
"""

MONTHLY_ATTRIBUTION_SQL = TRAFFIC + "," + POS_SITE_DAY_CTE + """,
pm AS (SELECT site, CAST(date_trunc('month', date) AS DATE) AS month, sum(pos_net) AS pos_net FROM pos GROUP BY 1, 2),
ch AS (SELECT property_name AS site, CAST(date_trunc('month', date) AS DATE) AS month, channel_group,
              sum(purchase_revenue) AS r FROM traffic GROUP BY 1, 2, 3),
sh AS (SELECT site, month, channel_group,
              coalesce(round(r / nullif(sum(r) OVER (PARTITION BY site, month), 0), 8), 0) AS revenue_share FROM ch)
SELECT sh.site, sh.month, sh.channel_group, sh.revenue_share, pm.pos_net,
       round(CAST(pm.pos_net AS DOUBLE) * sh.revenue_share, 4) AS attributed_net
FROM sh LEFT JOIN pm ON pm.site = sh.site AND pm.month = sh.month
UNION ALL
SELECT site, month, 'unattributed', 1.0, pos_net, round(CAST(pos_net AS DOUBLE), 4) FROM pm
WHERE NOT EXISTS (SELECT 1 FROM ch WHERE ch.site = pm.site AND ch.month = pm.month)
"""

ITEM_WINDOW_CTE = """
it AS (SELECT *, upper(trim(item_id)) AS item FROM item_traffic),
w1 AS (SELECT * FROM it WHERE end_date = (SELECT max(end_date) FROM it i2 WHERE i2.property_id = it.property_id)),
w2 AS (SELECT * FROM w1 WHERE item <> '(NOT SET)')
"""

#: The items of each site's very last extraction only.
LAST_EXTRACTION_CTE = """
it AS (SELECT *, upper(trim(item_id)) AS item FROM item_traffic),
w1 AS (SELECT * FROM it WHERE end_date = (SELECT max(end_date) FROM it i2 WHERE i2.property_id = it.property_id)),
w2 AS (SELECT * FROM w1 WHERE extracted_at = (SELECT max(extracted_at) FROM w1 x WHERE x.property_id = w1.property_id)
       AND item <> '(NOT SET)')
"""

ITEM_FUNNEL_CTE = "WITH " + LAST_EXTRACTION_CTE + """,
per AS (SELECT property_name AS site, item AS item_id, sum(items_viewed) AS views, sum(items_added_to_cart) AS carts,
               sum(items_purchased) AS purchases, min(start_date) AS start_date, max(end_date) AS end_date
        FROM w2 GROUP BY 1, 2 HAVING sum(items_viewed) >= 50),
med AS (SELECT site, quantile_cont(carts / views, 0.5) AS m FROM per GROUP BY site),
funnel AS (SELECT per.*, round(carts / views, 4) AS cart_rate, round(med.m, 4) AS site_median,
                  round(carts / views - med.m, 4) AS gap FROM per JOIN med USING (site))
"""

ITEM_FUNNEL_SQL = ITEM_FUNNEL_CTE + """
SELECT site, item_id, views, carts, purchases, cart_rate, site_median, gap FROM funnel
"""

TRAFFIC_WITHOUT_SALES_SQL = ITEM_FUNNEL_CTE + """,
r AS (SELECT row_number() OVER (ORDER BY views DESC, site, item_id) AS rank, * FROM funnel
      WHERE views >= 200 AND gap <= -0.02 ORDER BY rank LIMIT 12)
SELECT rank, site, item_id, views, gap,
       coalesce((SELECT sum(cantidad) FROM pos_lines p WHERE trim(p.codcolor) = r.item_id
                 AND CAST(p.sale_time AS DATE) BETWEEN r.start_date AND r.end_date), 0) AS units
FROM r
"""

CONVERSION_SHIFTS_SQL = """
WITH t AS (SELECT *, CAST(date_trunc('month', end_date) AS DATE) AS month FROM item_traffic),
l1 AS (SELECT * FROM t WHERE end_date = (SELECT max(end_date) FROM t x WHERE x.property_id = t.property_id
                                          AND x.month = t.month)),
r AS (SELECT property_id, month, max(property_name) AS site, sum(items_added_to_cart) / sum(items_viewed) AS rate
      FROM l1 GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY month DESC) AS n FROM r),
c AS (SELECT a.site, a.month, b.rate AS previous_rate, a.rate AS current_rate, a.rate / b.rate - 1 AS change
      FROM o a JOIN o b ON a.property_id = b.property_id AND a.n = 1 AND b.n = 2
      WHERE a.rate <> 0 AND b.rate <> 0)
SELECT *, CASE WHEN change <= -0.15 THEN 'high' WHEN change >= 0.15 THEN 'info' END AS severity FROM c
WHERE change <= -0.15 OR change >= 0.15
"""

BEST_SELLERS_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, sku, source_id
                                     ORDER BY """ + ROW_VERSION_ORDER + """) AS rn
        FROM order_rows) WHERE rn = 1
),
lines AS (SELECT id, sku, max(qty_ordered) AS q, max(row_total) AS rt, coalesce(bool_or(pago_confirmado), false) AS paid
          FROM cur GROUP BY id, sku),
per AS (SELECT CASE WHEN instr(sku, '-') > 0 THEN regexp_extract(sku, '^(.*)-[^-]*$', 1) ELSE sku END AS model,
               sum(q) AS units, count(DISTINCT id) AS orders, sum(rt) AS sales
        FROM lines WHERE paid GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY units DESC, sales DESC, model) AS rank, * FROM per ORDER BY rank LIMIT 12),
""" + ITEM_WINDOW_CTE + """,
v AS (SELECT item AS model, sum(items_viewed) AS views, sum(items_added_to_cart) AS carts,
             sum(items_purchased) AS purchases FROM w2 GROUP BY 1),
cat AS (SELECT trim(mc) AS model, max(name_web) AS name, max(nullif(trim(base_image), '')) AS image
        FROM products GROUP BY 1)
SELECT r.rank, r.model, r.units, r.orders, r.sales, v.carts / nullif(v.views, 0) AS cart_rate,
       v.purchases / nullif(v.views, 0) AS buy_rate, cat.name, cat.image
FROM r LEFT JOIN v USING (model) LEFT JOIN cat USING (model)
"""

PRODUCT_PERFORMANCE_CTE = """
WITH s AS (
    SELECT *, CAST(try_strptime(fecha, '%d-%m-%Y') AS DATE) AS snapshot_date, trim(codcolor) AS model
    FROM stock_snapshots
),
latest AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM s)),
st AS (SELECT model, sum(stock) AS web_stock, max(upper(nullif(trim(marca), ''))) AS sb,
              max(upper(nullif(trim(descripcion), ''))) AS sd
       FROM latest WHERE upper(trim(integrada)) = 'SI' GROUP BY model),
sa AS (SELECT trim(codcolor) AS model, sum(cantidad) AS units, sum(total_neto) AS net,
              max(upper(nullif(trim(marca), ''))) AS b, max(upper(nullif(trim(descripcion), ''))) AS d
       FROM pos_lines WHERE upper(trim(local)) IN ('ECOMMERCE', 'MARKETPLACE A', 'MARKETPLACE B') GROUP BY 1),
""" + ITEM_WINDOW_CTE + """,
v AS (SELECT item AS model, sum(items_viewed) AS views FROM w2 GROUP BY 1),
img AS (SELECT trim(mc) AS model, max(nullif(trim(base_image), '')) AS image FROM products GROUP BY 1),
perf AS (SELECT coalesce(sa.model, st.model) AS model, coalesce(sa.b, st.sb) AS brand,
                coalesce(sa.d, st.sd) AS description, coalesce(sa.units, 0) AS units,
                CAST(coalesce(sa.net, 0) AS DECIMAL(28,2)) AS net, coalesce(st.web_stock, 0) AS web_stock,
                coalesce(v.views, 0) AS views, img.image
         FROM sa FULL JOIN st ON st.model = sa.model
         LEFT JOIN v ON v.model = coalesce(sa.model, st.model)
         LEFT JOIN img ON img.model = coalesce(sa.model, st.model))
"""

PRODUCT_PERFORMANCE_SQL = PRODUCT_PERFORMANCE_CTE + "SELECT * FROM perf"

TOP_PRODUCTS_SQL = PRODUCT_PERFORMANCE_CTE + """,
sel AS (SELECT * FROM perf WHERE units > 0),
r AS (SELECT row_number() OVER (ORDER BY units DESC, net DESC, model) AS rank, * FROM sel ORDER BY rank LIMIT 15)
SELECT rank, model, units, net, round(units * 1.0 / (SELECT sum(units) FROM sel), 4) AS unit_share,
       round(CAST(net AS DOUBLE) / (SELECT CAST(sum(net) AS DOUBLE) FROM sel), 4) AS net_share,
       sum(web_stock) OVER () AS total_web_stock
FROM r
"""

PROMOTION_CANDIDATES_SQL = PRODUCT_PERFORMANCE_CTE + """,
ns AS (SELECT count(DISTINCT property_name) AS n FROM w2),
pv AS (SELECT item AS model, property_name, sum(items_viewed) AS v FROM w2 GROUP BY 1, 2),
mv AS (SELECT model, count(*) AS sites, min(v) AS mn FROM pv GROUP BY model),
c AS (SELECT st.model, sa.units, st.web_stock AS web_units,
             CASE WHEN coalesce(mv.sites, 0) < (SELECT n FROM ns) THEN 0 ELSE mv.mn END AS min_views
      FROM st JOIN sa ON sa.model = st.model LEFT JOIN mv ON mv.model = st.model)
SELECT row_number() OVER (ORDER BY units DESC, model) AS rank, model, units, web_units, min_views
FROM c WHERE web_units >= 30 AND units > 0 AND min_views < 200 ORDER BY rank LIMIT 3
"""

CHANNEL_MIX_SQL = TRAFFIC + """,
r AS (SELECT property_name AS site, CAST(date_trunc('month', date) AS DATE) AS month,
             lower(trim(channel_group)) AS g, trim(channel_group) AS channel,
             sessions, ecommerce_purchases, purchase_revenue FROM traffic),
v AS (
    SELECT site, month, 'owner' AS view,
           CASE WHEN g IN ('paid search', 'paid social', 'paid shopping', 'cross-network', 'display') THEN 'media'
                WHEN g = 'organic search' THEN 'seo' WHEN g = 'email' THEN 'crm'
                WHEN g = 'organic social' THEN 'social' ELSE 'unmapped' END AS label,
           sessions, ecommerce_purchases, purchase_revenue FROM r
    UNION ALL
    SELECT site, month, 'channel', channel, sessions, ecommerce_purchases, purchase_revenue FROM r
    UNION ALL
    SELECT site, month, 'paid',
           CASE WHEN g = 'paid social' THEN 'paid social'
                WHEN g IN ('paid search', 'cross-network') THEN 'paid search and cross-network'
                ELSE 'other paid' END,
           sessions, ecommerce_purchases, purchase_revenue FROM r
    WHERE g IN ('paid social', 'paid search', 'cross-network', 'display', 'paid shopping', 'paid video', 'paid other')),
a AS (SELECT site, month, view, label, sum(sessions) AS sessions, sum(purchase_revenue) AS revenue,
             sum(ecommerce_purchases) AS purchases FROM v GROUP BY ALL)
SELECT site, month, view, label, sessions, revenue, purchases,
       round(sessions / nullif(sum(CASE WHEN view = 'owner' THEN sessions END) OVER (PARTITION BY site, month), 0), 6)
           AS session_share,
       round(revenue / nullif(sum(CASE WHEN view = 'owner' THEN revenue END) OVER (PARTITION BY site, month), 0), 6)
           AS revenue_share,
       round(purchases / nullif(sessions, 0), 6) AS conversion
FROM a
"""

PRODUCT_FUNNEL_SQL = TRAFFIC + """,
w0 AS (SELECT *, CAST(date_trunc('month', end_date) AS DATE) AS month FROM item_traffic
       WHERE date_diff('day', start_date, end_date) + 1 >= 28),
w1 AS (SELECT * FROM w0 QUALIFY end_date = max(end_date) OVER (PARTITION BY property_id, month)),
f AS (SELECT property_name AS site, month, sum(items_viewed) AS items_viewed,
             sum(items_added_to_cart) AS items_added_to_cart, sum(items_purchased) AS items_purchased
      FROM w1 GROUP BY 1, 2),
s AS (SELECT property_name AS site, CAST(date_trunc('month', date) AS DATE) AS month,
             sum(ecommerce_purchases) / nullif(sum(sessions), 0) AS session_cr FROM traffic GROUP BY 1, 2),
cur AS (SELECT *, items_added_to_cart / nullif(items_viewed, 0) AS cart_rate,
               items_purchased / nullif(items_viewed, 0) AS purchase_rate
        FROM f FULL JOIN s USING (site, month))
SELECT c.site, c.month, c.items_viewed, c.items_added_to_cart, c.items_purchased, c.cart_rate, c.purchase_rate,
       c.session_cr, l.items_viewed AS items_viewed_ly, l.items_added_to_cart AS items_added_to_cart_ly,
       l.items_purchased AS items_purchased_ly, l.cart_rate AS cart_rate_ly, l.purchase_rate AS purchase_rate_ly,
       l.session_cr AS session_cr_ly,
       round(c.items_viewed / nullif(l.items_viewed, 0) - 1, 4) AS items_viewed_change,
       round(c.items_added_to_cart / nullif(l.items_added_to_cart, 0) - 1, 4) AS items_added_to_cart_change,
       round(c.items_purchased / nullif(l.items_purchased, 0) - 1, 4) AS items_purchased_change,
       round(c.cart_rate / nullif(l.cart_rate, 0) - 1, 4) AS cart_rate_change,
       round(c.purchase_rate / nullif(l.purchase_rate, 0) - 1, 4) AS purchase_rate_change,
       round(c.session_cr / nullif(l.session_cr, 0) - 1, 4) AS session_cr_change,
       c.cart_rate - 0.10 AS cart_gap, c.purchase_rate - 0.025 AS purchase_gap
FROM cur c LEFT JOIN cur l ON l.site = c.site AND l.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
"""
