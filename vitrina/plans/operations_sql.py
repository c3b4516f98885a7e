"""Reference SQL (DuckDB dialect) for daily operations, used to test the Spark plan."""

from vitrina.operators.orders_sql import CURRENT_ORDERS_CTE

# Latest extraction per traffic key; measures of that extraction summed.
CURRENT_TRAFFIC_CTES = """
t0 AS (
    SELECT property_id, date,
           coalesce(nullif(trim(session_default_channel_group), ''), '(not set)') AS channel_group,
           coalesce(nullif(trim(session_source), ''), '(not set)') AS source,
           coalesce(nullif(trim(session_medium), ''), '(not set)') AS medium,
           coalesce(nullif(trim(session_campaign_name), ''), '(not set)') AS campaign,
           nullif(trim(property_name), '') AS pname,
           sessions, engaged_sessions, total_users, ecommerce_purchases, purchase_revenue, run_id, extracted_at
    FROM traffic_daily
),
t1 AS (
    SELECT *,
           rank() OVER (PARTITION BY property_id, date, channel_group, source, medium, campaign
                        ORDER BY extracted_at DESC, run_id DESC) AS rk,
           first_value(pname) OVER (PARTITION BY property_id, date, channel_group, source, medium, campaign
                                    ORDER BY pname IS NULL, extracted_at DESC, run_id DESC) AS pn
    FROM t0
),
traffic AS (
    SELECT property_id, date, channel_group, source, medium, campaign, max(pn) AS property_name,
           sum(coalesce(sessions, 0)) AS sessions, sum(coalesce(engaged_sessions, 0)) AS engaged_sessions,
           sum(coalesce(total_users, 0)) AS total_users,
           sum(coalesce(ecommerce_purchases, 0)) AS ecommerce_purchases,
           sum(coalesce(purchase_revenue, 0)) AS purchase_revenue
    FROM t1 WHERE rk = 1
    GROUP BY property_id, date, channel_group, source, medium, campaign
)
"""

# Site of an online till line.
POS_SITE_EXPR = """
CASE WHEN upper(trim(local)) = 'ECOMMERCE' THEN
         CASE substr(documento, 1, 2) WHEN 'EK' THEN 'kestrel_pe' WHEN 'EM' THEN 'morrow_pe'
              WHEN 'ET' THEN 'tandem_pe' WHEN 'EO' THEN 'orla_pe' WHEN 'EV' THEN 'velonorte_pe' END
     WHEN upper(trim(local)) IN ('MARKETPLACE A', 'MARKETPLACE B') THEN 'marketplace' END
"""

DAILY_OPERATIONS_CTE = CURRENT_ORDERS_CTE + "," + CURRENT_TRAFFIC_CTES + f""",
demand AS (SELECT property_name AS site, date, sum(sessions) AS sessions,
                  sum(ecommerce_purchases) AS purchases
           FROM traffic GROUP BY 1, 2),
ord AS (SELECT site, CAST(created AS DATE) AS date,
               count(*) FILTER (WHERE paid) AS paid_orders,
               coalesce(sum(item_sales) FILTER (WHERE paid), 0) AS paid_sales,
               count(*) FILTER (WHERE lower(trim(order_status)) IN ('canceled', 'fraud')) AS cancelled_orders,
               coalesce(sum(item_sales) FILTER (WHERE lower(trim(order_status)) IN ('canceled', 'fraud')), 0)
                   AS cancelled_sales,
               count(*) FILTER (WHERE lower(trim(order_status)) IN ('pending', 'payment_review', 'holded')
                                  AND NOT paid) AS pending_orders
        FROM orders GROUP BY 1, 2),
inv AS (SELECT site, date, sum(total_neto) AS pos_net FROM (
            SELECT {POS_SITE_EXPR} AS site, CAST(sale_time AS DATE) AS date, total_neto FROM pos_lines)
        WHERE site IS NOT NULL GROUP BY 1, 2),
daily AS (
    SELECT site, date, sessions, purchases, paid_orders, paid_sales, cancelled_orders, cancelled_sales,
           pending_orders, pos_net,
           round(purchases / nullif(sessions, 0), 6) AS cr,
           round(cancelled_orders * 1.0 / nullif(paid_orders + cancelled_orders, 0), 6) AS cancel_rate,
           round(CAST(pos_net AS DOUBLE) / nullif(CAST(paid_sales AS DOUBLE) / 1.18, 0), 6) AS invoiced_ratio
    FROM demand FULL JOIN ord USING (site, date) FULL JOIN inv USING (site, date)
)
"""

DAILY_OPERATIONS_SQL = "WITH " + DAILY_OPERATIONS_CTE.lstrip().removeprefix("WITH") + """
SELECT * FROM daily
"""

OPERATIONS_FUNNEL_SQL = "WITH " + DAILY_OPERATIONS_CTE.lstrip().removeprefix("WITH") + """,
r AS (SELECT * FROM daily WHERE date > (SELECT max(date) FROM daily) - 30),
g AS (SELECT site, sum(coalesce(sessions, 0)) AS sessions, sum(coalesce(purchases, 0)) AS purchases,
             sum(coalesce(paid_orders, 0)) AS paid_orders, sum(coalesce(paid_sales, 0)) AS paid_sales,
             sum(coalesce(cancelled_orders, 0)) AS cancelled_orders, sum(coalesce(pos_net, 0)) AS pos_net
      FROM r GROUP BY site)
SELECT site, sessions, purchases, paid_orders, paid_sales, cancelled_orders, pos_net,
       round(100 * purchases / nullif(sessions, 0), 2) AS cr_pct,
       round(100.0 * cancelled_orders / nullif(paid_orders + cancelled_orders, 0), 2) AS cancel_pct,
       round(100 * CAST(pos_net AS DOUBLE) / nullif(CAST(paid_sales AS DOUBLE) / 1.18, 0), 2) AS invoiced_pct
FROM g
"""

PERIOD_OVERVIEW_SQL = DAILY_OPERATIONS_CTE + """,
a AS (SELECT max(CAST(created AS DATE)) AS d, CAST(date_trunc('month', d) AS DATE) AS m, CAST(date_trunc('year', d) AS DATE) AS y FROM order_rows),
p AS (SELECT 'last_7_days' AS period, d - 6 AS lo, d AS hi, d - 13 AS blo, d - 7 AS bhi FROM a
      UNION ALL SELECT 'last_month', m - INTERVAL 1 MONTH, m - 1, m - INTERVAL 2 MONTH, m - INTERVAL 1 MONTH - INTERVAL 1 DAY FROM a
      UNION ALL SELECT 'month_to_date', m, d, m - INTERVAL 1 MONTH, d - INTERVAL 1 MONTH FROM a
      UNION ALL SELECT 'month_last_year', m, d, m - INTERVAL 12 MONTH, d - INTERVAL 12 MONTH FROM a
      UNION ALL SELECT 'year_to_date', y, d, y - INTERVAL 12 MONTH, d - INTERVAL 12 MONTH FROM a),
t AS (SELECT p.period, daily.*, date BETWEEN lo AND hi AS cur FROM daily, p WHERE date BETWEEN lo AND hi OR date BETWEEN blo AND bhi),
s AS (SELECT period, site,
    coalesce(sum(sessions) FILTER (WHERE cur), 0) AS sessions, coalesce(sum(purchases) FILTER (WHERE cur), 0) AS purchases,
    coalesce(sum(paid_orders) FILTER (WHERE cur), 0) AS orders, coalesce(sum(paid_sales) FILTER (WHERE cur), 0) AS sales,
    coalesce(sum(sessions) FILTER (WHERE NOT cur), 0) AS prev_sessions, coalesce(sum(purchases) FILTER (WHERE NOT cur), 0) AS prev_purchases,
    coalesce(sum(paid_orders) FILTER (WHERE NOT cur), 0) AS prev_orders, coalesce(sum(paid_sales) FILTER (WHERE NOT cur), 0) AS prev_sales
    FROM t GROUP BY ALL)
SELECT *, purchases / nullif(sessions, 0) AS conversion, CAST(sales AS DOUBLE) / nullif(CAST(prev_sales AS DOUBLE), 0) - 1 AS sales_change FROM s
"""
