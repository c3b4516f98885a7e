"""Reference SQL (DuckDB dialect) for traffic certification, used to test the Spark job."""

from vitrina.operators.ux_sql import UX_CTE
from vitrina.plans.operations_sql import CURRENT_TRAFFIC_CTES

CERTIFY_TRAFFIC_SQL = UX_CTE + "," + CURRENT_TRAFFIC_CTES + """,
r AS (SELECT * FROM u WHERE report_name = 'url_device' AND metric_name = 'Traffic'),
pr AS (SELECT DISTINCT ON (row_hash) * FROM r
       WHERE extraction_date_utc > (SELECT max(extraction_date_utc) FROM r) - INTERVAL 12 MONTH),
pk AS (SELECT project_name AS site, sessions,
              lower(regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', ''),
                                   '[?#].*$', '')) AS path, url FROM pr),
pt AS (SELECT site, sessions,
              CASE WHEN contains(path, 'talla') OR contains(path, 'size') THEN 'size_chart'
                   WHEN contains(path, 'search') OR contains(path, 'busca') THEN 'search'
                   WHEN contains(path, 'checkout') THEN 'checkout'
                   WHEN contains(path, 'cart') OR contains(path, 'carrito') THEN 'cart'
                   WHEN contains(path, 'account') OR contains(path, 'cuenta') OR contains(path, 'login') THEN 'account'
                   WHEN path IN ('/', '') THEN 'home'
                   WHEN contains(url, '?') THEN 'parameterised'
                   ELSE 'content' END AS page_type FROM pk),
pg AS (SELECT site, sum(sessions) AS page_sessions,
              sum(CASE WHEN page_type NOT IN ('home', 'content') THEN sessions ELSE 0 END) AS util,
              sum(CASE WHEN page_type = 'size_chart' THEN sessions ELSE 0 END) AS size_chart_sessions
       FROM pt GROUP BY site),
ch AS (SELECT property_name AS site, sum(sessions) AS channel_sessions, sum(purchase_revenue) AS rev,
              sum(CASE WHEN lower(trim(channel_group)) = 'direct' THEN sessions ELSE 0 END) AS ds,
              sum(CASE WHEN lower(trim(channel_group)) = 'direct' THEN purchase_revenue ELSE 0 END) AS dr
       FROM traffic WHERE date > (SELECT max(date) FROM traffic) - INTERVAL 12 MONTH GROUP BY 1)
SELECT site, page_sessions, round(util / nullif(page_sessions, 0), 3) AS utility_share, size_chart_sessions,
       round(size_chart_sessions / nullif(page_sessions, 0), 3) AS size_chart_share, channel_sessions,
       round(ds / nullif(channel_sessions, 0), 3) AS direct_session_share,
       round(dr / nullif(rev, 0), 3) AS direct_revenue_share
FROM pg FULL JOIN ch USING (site)
"""
