"""Reference SQL (DuckDB dialect) for the scorecard sections, used to test the Spark jobs."""

from vitrina.plans.operations_sql import CURRENT_TRAFFIC_CTES, POS_SITE_EXPR

SALES_TREND_SQL = "WITH " + CURRENT_TRAFFIC_CTES + f""",
l AS (SELECT {POS_SITE_EXPR} AS site, CAST(date_trunc('month', sale_time) AS DATE) AS month,
             total_neto, contribucion FROM pos_lines),
b AS (SELECT CAST(date_trunc('month', max(CAST(sale_time AS DATE))) - INTERVAL 2 MONTH AS DATE) AS lo,
             CAST(date_trunc('month', max(CAST(sale_time AS DATE))) AS DATE) AS hi FROM pos_lines),
s AS (SELECT site, month, CAST(sum(total_neto) AS DOUBLE) AS net, CAST(sum(coalesce(contribucion, 0)) AS DOUBLE) AS c
      FROM l, b WHERE site IS NOT NULL AND month BETWEEN lo AND hi GROUP BY 1, 2),
t AS (SELECT property_name AS site, CAST(date_trunc('month', date) AS DATE) AS month,
             sum(ecommerce_purchases) / nullif(sum(sessions), 0) AS conversion
      FROM traffic, b WHERE CAST(date_trunc('month', date) AS DATE) BETWEEN lo AND hi GROUP BY 1, 2),
sites AS (SELECT site FROM s UNION SELECT site FROM t),
cal AS (SELECT site, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
        FROM sites, b WHERE site IS NOT NULL)
SELECT cal.site, cal.month, coalesce(s.net, 0) AS net, s.c / nullif(s.net, 0) AS margin, t.conversion
FROM cal LEFT JOIN s USING (site, month) LEFT JOIN t USING (site, month)
"""
