"""Reference SQL (DuckDB dialect) for UX telemetry, delivery, complaints and order documents."""

UX_CTE = """
WITH u AS (
    SELECT project_name, report_name, metric_name, extraction_date_utc, row_hash,
           coalesce(json_extract_string(try_cast(measures_json AS JSON), '$.Url'),
                    CASE WHEN dimension1_name = 'Url' THEN dimension1_value END) AS url,
           coalesce(CASE WHEN dimension2_name = 'Device' THEN dimension2_value END,
                    CASE WHEN dimension1_name = 'Device' THEN dimension1_value END) AS device,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.sessionsCount') AS DOUBLE) AS sessions,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.sessionsWithMetricPercentage') AS DOUBLE)
               AS pct_with,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.sessionsWithoutMetricPercentage') AS DOUBLE)
               AS pct_without,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.pagesViews') AS DOUBLE) AS page_views,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.subTotal') AS DOUBLE) AS sub_total,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.totalSessionCount') AS DOUBLE)
               AS total_sessions,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.totalBotSessionCount') AS DOUBLE)
               AS bot_sessions,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.distinctUserCount') AS DOUBLE)
               AS distinct_users,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.pagesPerSessionPercentage') AS DOUBLE)
               AS pages_per_session,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.averageScrollDepth') AS DOUBLE)
               AS scroll_depth,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.totalTime') AS DOUBLE) AS total_time,
           TRY_CAST(json_extract_string(try_cast(measures_json AS JSON), '$.activeTime') AS DOUBLE) AS active_time,
           dimension1_name, dimension1_value
    FROM ux_metrics
),
lx AS (SELECT * FROM u WHERE extraction_date_utc = (SELECT max(extraction_date_utc) FROM u x
                                                     WHERE x.project_name = u.project_name))
"""


def _pct(metric: str, name: str) -> str:
    hit = f"metric_name = '{metric}' AND pct_with IS NOT NULL AND sessions IS NOT NULL"
    return (f"sum(CASE WHEN {hit} THEN pct_with * sessions END) / "
            f"nullif(sum(CASE WHEN {hit} THEN sessions END), 0) AS {name}_pct")


PCTS = ",\n".join(_pct(m, n) for n, m in [("dead", "DeadClickCount"), ("error", "ErrorClickCount"),
                                           ("rage", "RageClickCount"), ("script", "ScriptErrorCount"),
                                           ("quickback", "QuickbackClick")])
TRAFFIC_SESSIONS = "sum(CASE WHEN metric_name = 'Traffic' THEN sessions END) AS sessions"
PAGE_RISK = ("3 * coalesce(script_pct, 0) + 2 * coalesce(dead_pct, 0) + 2 * coalesce(error_pct, 0) "
             "+ 3 * coalesce(rage_pct, 0) + coalesce(quickback_pct, 0)")

UX_MEASURES_SQL = UX_CTE + """
SELECT * EXCLUDE (dimension1_name, dimension1_value) FROM u
"""

UX_PAGE_CTE = UX_CTE + f""",
r AS (SELECT *, regexp_replace(url, '[?#].*$', '') AS page FROM u WHERE report_name = 'url_device'),
p AS (SELECT project_name, page, device, {TRAFFIC_SESSIONS}, {PCTS} FROM r GROUP BY 1, 2, 3),
tw AS (SELECT project_name, url, device, sum(sessions) AS w FROM r WHERE metric_name = 'Traffic' GROUP BY 1, 2, 3),
sc AS (SELECT r.project_name, r.page, r.device,
              sum(r.scroll_depth * coalesce(tw.w, 1)) / nullif(sum(coalesce(tw.w, 1)), 0) AS scroll
       FROM r LEFT JOIN tw ON tw.project_name = r.project_name AND tw.url = r.url
                          AND tw.device IS NOT DISTINCT FROM r.device
       WHERE r.metric_name = 'ScrollDepth' AND r.scroll_depth IS NOT NULL GROUP BY 1, 2, 3),
pages AS (SELECT coalesce(p.project_name, sc.project_name) AS site, coalesce(p.page, sc.page) AS page,
                 coalesce(p.device, sc.device) AS device, p.sessions,
                 round(dead_pct, 2) AS dead_pct, round(error_pct, 2) AS error_pct, round(rage_pct, 2) AS rage_pct,
                 round(script_pct, 2) AS script_pct, round(quickback_pct, 2) AS quickback_pct,
                 round(sc.scroll, 2) AS scroll,
                 round({PAGE_RISK} + CASE WHEN sc.scroll IS NULL OR sc.scroll < 25 THEN 10 ELSE 0 END, 2) AS risk
          FROM p FULL JOIN sc ON sc.project_name = p.project_name AND sc.page IS NOT DISTINCT FROM p.page
                             AND sc.device IS NOT DISTINCT FROM p.device)
"""

UX_BY_PAGE_SQL = UX_PAGE_CTE + "SELECT * FROM pages"

UX_BY_DEVICE_SQL = UX_CTE + f""",
d AS (SELECT project_name AS site, dimension1_value AS device, {TRAFFIC_SESSIONS}, {PCTS}
      FROM lx WHERE report_name = 'device' GROUP BY 1, 2)
SELECT site, device, sessions, round(dead_pct, 2) AS dead_pct, round(error_pct, 2) AS error_pct,
       round(rage_pct, 2) AS rage_pct, round(script_pct, 2) AS script_pct, round(quickback_pct, 2) AS quickback_pct,
       round({PAGE_RISK}, 2) AS risk
FROM d
"""

UX_BY_CHANNEL_SQL = UX_CTE + f""",
d AS (SELECT project_name AS site, coalesce(nullif(trim(dimension1_value), ''), '(not set)') AS channel,
             {TRAFFIC_SESSIONS}, {PCTS}
      FROM lx WHERE report_name = 'channel' GROUP BY 1, 2)
SELECT site, channel, sessions, round(dead_pct, 2) AS dead_pct, round(script_pct, 2) AS script_pct,
       round(quickback_pct, 2) AS quickback_pct,
       round(3 * coalesce(script_pct, 0) + 2 * coalesce(dead_pct, 0) + coalesce(quickback_pct, 0), 2) AS risk
FROM d
"""

NORMALIZE_PAGE_URLS_SQL = """
WITH u AS (SELECT DISTINCT dimension1_value AS url FROM ux_metrics
           WHERE dimension1_name = 'Url' AND dimension1_value IS NOT NULL),
p AS (SELECT url, lower(regexp_replace(regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', ''),
                                                    '[?#].*$', ''), '/$', '')) AS path FROM u)
SELECT url, CASE WHEN path = '' THEN '/' ELSE path END AS path, regexp_replace(url, '[?#].*$', '') AS page FROM p
"""

CLASSIFY_PAGES_SQL = """
WITH p AS (SELECT page_id, url,
                  lower(regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', ''),
                                       '[?#].*$', '')) AS path FROM pages),
t AS (SELECT page_id, url,
             CASE WHEN contains(path, 'talla') OR contains(path, 'size') THEN 'size_chart'
                  WHEN contains(path, 'search') OR contains(path, 'busca') THEN 'search'
                  WHEN contains(path, 'checkout') THEN 'checkout'
                  WHEN contains(path, 'cart') OR contains(path, 'carrito') THEN 'cart'
                  WHEN contains(path, 'account') OR contains(path, 'cuenta') OR contains(path, 'login') THEN 'account'
                  WHEN path IN ('/', '') THEN 'home'
                  WHEN contains(url, '?') THEN 'parameterised'
                  ELSE 'content' END AS page_type FROM p)
SELECT page_id, url, page_type, page_type NOT IN ('home', 'content') AS utility FROM t
"""

LEAD_CTE = """
WITH d AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (trim(order_id) AS order_id),
               row_number() OVER (PARTITION BY trim(order_id) ORDER BY delivery_at DESC NULLS LAST,
                                  dias_lead DESC NULLS LAST) AS rn
        FROM lead_times) WHERE rn = 1
),
a AS (SELECT max(CAST(created_at AS DATE)) AS d FROM lead_times)
"""

COURIER_LEAD_TIMES_SQL = LEAD_CTE + """,
w AS (SELECT * FROM d WHERE created_at > (SELECT max(created_at) FROM lead_times) - INTERVAL 90 DAY)
SELECT coalesce(upper(nullif(trim(courier), '')), 'SIN COURIER') AS courier, count(*) AS orders,
       count(delivery_at) AS deliveries, count(*) FILTER (WHERE incluida_en_promedio) AS eligible,
       round(avg(dias_lead_limpio) FILTER (WHERE incluida_en_promedio), 2) AS mean_days
FROM w GROUP BY 1 HAVING count(delivery_at) >= 30
"""

COURIER_GAPS_SQL = LEAD_CTE + """,
w AS (SELECT * FROM d WHERE created_at > (SELECT max(created_at) FROM lead_times) - INTERVAL 90 DAY
      AND incluida_en_promedio),
per AS (SELECT upper(trim(logistics_zone)) AS zone, coalesce(upper(nullif(trim(courier), '')), 'SIN COURIER') AS courier,
               avg(dias_lead_limpio) AS days FROM w GROUP BY 1, 2 HAVING count(*) >= 20),
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY days, courier) AS f,
             row_number() OVER (PARTITION BY zone ORDER BY days DESC, courier) AS s,
             count(*) OVER (PARTITION BY zone) AS n FROM per)
SELECT a.zone, a.courier AS fastest, a.days AS fast_days, b.courier AS slowest, b.days AS slow_days,
       b.days - a.days AS gap_days, (b.days - a.days) / nullif(a.days, 0) AS gap_pct,
       coalesce(b.days - a.days >= 1 AND (b.days - a.days) / nullif(a.days, 0) >= 0.20, false) AS flagged
FROM r a JOIN r b ON a.zone = b.zone AND a.f = 1 AND b.s = 1 WHERE a.n >= 2
"""

LEAD_TIMES_WINDOW_REPLACE_SQL = """
WITH a AS (SELECT max(CAST(created_at AS DATE)) AS d FROM lead_times),
w AS (SELECT lead_times.* REPLACE (trim(order_id) AS order_id) FROM lead_times, a
      WHERE CAST(created_at AS DATE) > a.d - 120 AND CAST(created_at AS DATE) <= a.d)
SELECT order_id, courier, logistics_zone, created_at, delivery_at, dias_lead, dias_lead_limpio, incluida_en_promedio
FROM w QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_at DESC NULLS LAST, dias_lead DESC NULLS LAST) = 1
"""

CLEAN_COMPLAINTS_SQL = """
SELECT entity_id, id_complaintsbook,
       TRY_CAST(nullif(CASE WHEN contains(trim(product_amount), ',')
                            THEN replace(replace(trim(product_amount), '.', ''), ',', '.')
                            ELSE trim(product_amount) END, '') AS DECIMAL(18,2)) AS amount,
       CASE WHEN strip_accents(lower(trim(minor_age))) IN ('si', 'yes', 'true', '1') THEN true
            WHEN strip_accents(lower(trim(minor_age))) IN ('no', 'false', '0') THEN false END AS minor,
       upper(trim(complaint_type)) AS complaint_type, TRY_CAST(created_at AS TIMESTAMP) AS created_at
FROM complaints
"""

COMPLAINTS_INSERT_NEW_SQL = """
SELECT entity_id, id_complaintsbook, order_id, complaint_type, product_amount, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY created_at NULLS LAST,
                                 id_complaintsbook NULLS LAST) AS rn
    FROM complaints WHERE entity_id IS NOT NULL) WHERE rn = 1
"""

STREAM_NEW_COMPLAINTS_SQL = """
SELECT entity_id, id_complaintsbook, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY created_at NULLS LAST,
                                 id_complaintsbook NULLS LAST) AS rn
    FROM complaints WHERE entity_id IS NOT NULL) WHERE rn = 1
"""

ORDER_DOCS_LATEST_SQL = """
SELECT entity_id, increment_id, updated_at, status, grand_total FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id
                                 ORDER BY try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST) AS rn
    FROM order_docs) WHERE rn = 1
"""

PAYMENT_EVIDENCE_SQL = """
WITH h AS (SELECT entity_id, unnest(status_histories, recursive := true) FROM order_docs),
n AS (SELECT entity_id, comment, created_at,
             trim(regexp_replace(strip_accents(lower(regexp_replace(replace(coalesce(comment, ''), '&nbsp;', ' '),
                                                                    '<[^>]*>', ' ', 'g'))), '\\s+', ' ', 'g')) AS t
      FROM h),
e AS (SELECT DISTINCT entity_id FROM order_docs)
SELECT e.entity_id,
       coalesce(bool_or(t LIKE '%pago aprobado%' OR t LIKE '%pago confirmado%' OR t LIKE '%pago recibido%'
                        OR t LIKE '%pago validado%' OR t LIKE '%transaccion aprobada%' OR t LIKE '%orden pagada%'),
                false) AS paid,
       arg_min(comment, (try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL,
                         try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), comment))
           FILTER (WHERE regexp_matches(comment, '(TKT-\\d+)|(\\b[BF]\\d{1,3})')) AS invoice
FROM e LEFT JOIN n USING (entity_id) GROUP BY e.entity_id
"""

ATTACH_PROMOTIONS_SQL = """
WITH p AS (SELECT DISTINCT entity_id, applied_rule_ids FROM order_docs),
t AS (SELECT entity_id, applied_rule_ids, trim(tok) AS tok, pos FROM (
          SELECT entity_id, applied_rule_ids, unnest(string_split(coalesce(applied_rule_ids, ''), ',')) AS tok,
                 generate_subscripts(string_split(coalesce(applied_rule_ids, ''), ','), 1) AS pos FROM p)),
v AS (SELECT entity_id, applied_rule_ids, pos,
             TRY_CAST(regexp_replace(tok, '\\.0+$', '') AS INTEGER) AS rid
      FROM t WHERE regexp_full_match(tok, '\\d+(\\.0+)?')),
f AS (SELECT entity_id, applied_rule_ids, rid, min(pos) AS pos FROM v WHERE rid IS NOT NULL AND rid <> 0
      GROUP BY 1, 2, 3),
j AS (SELECT f.*, nullif(trim(r.name), '') AS n, nullif(trim(r.description), '') AS d
      FROM f LEFT JOIN promo_rules r ON r.rule_id = f.rid),
g AS (SELECT entity_id, applied_rule_ids, list(rid ORDER BY pos) AS rule_ids,
             nullif(string_agg(n, ', ' ORDER BY pos), '') AS promo_names,
             nullif(string_agg(d, ', ' ORDER BY pos), '') AS promo_descriptions
      FROM j GROUP BY 1, 2)
SELECT p.entity_id, p.applied_rule_ids, coalesce(g.rule_ids, []) AS rule_ids, g.promo_names, g.promo_descriptions
FROM p LEFT JOIN g ON g.entity_id = p.entity_id AND g.applied_rule_ids IS NOT DISTINCT FROM p.applied_rule_ids
"""

SPLIT_SKUS_SQL = """
SELECT sku, CASE WHEN instr(sku, '-') > 0 THEN regexp_extract(sku, '^(.*)-[^-]*$', 1) ELSE sku END AS model,
       CASE WHEN instr(sku, '-') > 0 THEN regexp_extract(sku, '-([^-]*)$', 1) END AS size
FROM (SELECT DISTINCT trim(codigo_gp) AS sku FROM products)
"""

RECONCILE_VOLUMES_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS rows_flat,
                  count(DISTINCT id) AS orders_flat FROM order_rows GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', try_strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
             count(*) AS rows_docs, count(DISTINCT entity_id) AS orders_docs FROM order_docs GROUP BY 1)
SELECT coalesce(f.month, d.month) AS month, coalesce(rows_flat, 0) AS rows_flat,
       coalesce(orders_flat, 0) AS orders_flat, coalesce(rows_docs, 0) AS rows_docs,
       coalesce(orders_docs, 0) AS orders_docs, coalesce(orders_flat, 0) - coalesce(orders_docs, 0) AS order_gap
FROM f FULL JOIN d ON f.month IS NOT DISTINCT FROM d.month
"""

PROMO_RULES_NORMALIZE_SQL = """
SELECT rule_id, name,
       CASE trim(coupon_type) WHEN '1' THEN 'no coupon' WHEN '2' THEN 'specific coupon'
            WHEN '3' THEN 'auto-generated' ELSE upper(trim(coupon_type)) END AS coupon_label,
       CASE simple_action WHEN 'by_percent' THEN 'percent off' WHEN 'by_fixed' THEN 'fixed off per item'
            WHEN 'cart_fixed' THEN 'fixed off cart' WHEN 'buy_x_get_y' THEN 'buy x get y'
            ELSE simple_action END AS action_label,
       list_transform(website_ids, lambda i: CASE i WHEN 1 THEN 'kestrel_pe' WHEN 2 THEN 'morrow_pe'
                                               WHEN 3 THEN 'tandem_pe' WHEN 4 THEN 'orla_pe'
                                               WHEN 5 THEN 'velonorte_pe' WHEN 6 THEN 'multitienda_pe'
                                               ELSE CAST(i AS VARCHAR) END) AS site_names,
       is_active, discount_amount
FROM promo_rules
"""

SESSIONIZE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
           ORDER BY event_id),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS b
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM s GROUP BY user_id, session_no
"""

STOCK_SNAPSHOT_LOAD_SQL = """
WITH s AS (SELECT *, CAST(try_strptime(fecha, '%d-%m-%Y') AS DATE) AS snapshot_date,
                  row_number() OVER () AS pos FROM stock_snapshots)
SELECT snapshot_date, upper(trim(local)) AS local, upper(trim(tipo)) AS tipo, upper(trim(codigo_gp)) AS codigo_gp,
       arg_min(codcolor, pos) FILTER (WHERE codcolor IS NOT NULL) AS codcolor,
       arg_min(integrada, pos) FILTER (WHERE integrada IS NOT NULL) AS integrada,
       sum(stock) AS stock, sum(fl) AS fl, sum(total) AS total, max(price) AS price
FROM s WHERE snapshot_date IS NOT NULL GROUP BY 1, 2, 3, 4
"""

PRODUCTS_FULL_REFRESH_SQL = """
SELECT id, nullif(trim(mc), '') AS mc, nullif(trim(codigo_gp), '') AS codigo_gp,
       nullif(trim(sku_tipo), '') AS sku_tipo, upper(nullif(trim(marca), '')) AS marca,
       nullif(trim(name_web), '') AS name_web, price_web, special_price_web, producto_vigente
FROM products
"""

POS_LINES_DAY_LOAD_SQL = """
SELECT CAST(sale_time AS DATE) AS sale_date, sale_time, nullif(trim(documento), '') AS documento,
       nullif(trim(marca), '') AS marca, nullif(trim(local), '') AS local, nullif(trim(codigo_gp), '') AS codigo_gp,
       cantidad, total_neto, total_costo, contribucion
FROM pos_lines WHERE sale_time IS NOT NULL
"""

ORDER_ROWS_CURRENT_CTE = """
WITH k AS (SELECT * REPLACE (nullif(trim(id), '') AS id, nullif(trim(sku), '') AS sku,
                             coalesce(regexp_replace(nullif(trim(source_id), ''), '^0+(.)', '\\1'), '0') AS source_id,
                             nullif(trim(store_name), '') AS store_name, nullif(trim(order_status), '') AS order_status)
           FROM order_rows),
c AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY id, sku, source_id
                                       ORDER BY updated DESC NULLS LAST, _ingested_at DESC NULLS LAST) AS rn
          FROM k WHERE id IS NOT NULL AND sku IS NOT NULL) WHERE rn = 1)
"""

ORDER_ROWS_INCREMENTAL_LOAD_SQL = ORDER_ROWS_CURRENT_CTE + """
SELECT id, sku, source_id, order_id, store_name, order_status, pago_confirmado, created, updated, qty_ordered,
       qty_confirmed, row_total, grand_total_purchased FROM c
"""

STREAM_ORDER_UPSERT_SQL = ORDER_ROWS_CURRENT_CTE + """
SELECT id, sku, source_id, order_status, pago_confirmado, updated, row_total FROM c
"""

STREAM_DAILY_SALES_SQL = """
SELECT upper(trim(local)) AS location, CAST(sale_time AS DATE) AS sale_date, count(*) AS rows,
       sum(cantidad) AS units, sum(total_neto) AS net
FROM pos_lines GROUP BY 1, 2
"""

DERIVE_LEAD_TIMES_SQL = """
WITH docs AS (SELECT trim(increment_id) AS order_id, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_cast(created_at AS TIMESTAMP) END AS created_at, status_histories FROM order_docs),
e AS (SELECT order_id, unnest(status_histories, recursive := true) FROM (SELECT order_id, status_histories FROM docs)),
ev AS (SELECT order_id, comment, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(created_at AS TIMESTAMP) END AS seen_at FROM e),
o AS (SELECT order_id, min(created_at) AS created_at FROM docs GROUP BY 1),
l AS (SELECT order_id, max(seen_at) AS last_at, min(seen_at) FILTER (WHERE lower(comment) LIKE '%entregado%' OR lower(comment) LIKE '%delivered%') AS delivery_at
      FROM ev GROUP BY 1)
SELECT order_id, created_at, delivery_at, date_diff('day', CAST(created_at AS DATE), CAST(last_at AS DATE)) AS dias_lead,
       date_diff('day', CAST(created_at AS DATE), CAST(delivery_at AS DATE)) AS dias_lead_limpio,
       delivery_at IS NOT NULL AND coalesce(date_diff('day', CAST(created_at AS DATE), CAST(last_at AS DATE)) BETWEEN 0 AND 45, false)
           AS incluida_en_promedio
FROM o LEFT JOIN l USING (order_id)
"""

UX_BY_CAMPAIGN_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(response_json) THEN response_json END AS j FROM experience_reports WHERE report_name = 'ux_campaign'),
m AS (SELECT property_name AS site, report_date AS extraction_date, num_of_days, source, medium, campaign,
    max(try_cast(j->>'totalSessionCount' AS DOUBLE)) FILTER (WHERE metric_name = 'Traffic') AS sessions,
    max(try_cast(j->>'averageScrollDepth' AS DOUBLE)) FILTER (WHERE metric_name = 'ScrollDepth') AS scroll_depth,
    max(try_cast(j->>'activeTime' AS DOUBLE)) FILTER (WHERE metric_name = 'EngagementTime') AS active_time,
    max(try_cast(j->>'sessionsWithMetricPercentage' AS DOUBLE)) FILTER (WHERE metric_name = 'DeadClickCount') AS dead_pct,
    max(try_cast(j->>'sessionsWithMetricPercentage' AS DOUBLE)) FILTER (WHERE metric_name = 'QuickbackClick') AS quickback_pct,
    max(try_cast(j->>'sessionsWithMetricPercentage' AS DOUBLE)) FILTER (WHERE metric_name = 'ScriptErrorCount') AS script_pct
    FROM r GROUP BY ALL)
SELECT *, 3 * coalesce(script_pct, 0) + 2 * coalesce(dead_pct, 0) + coalesce(quickback_pct, 0) AS risk FROM m
"""

PAGE_SPEED_GAPS_SQL = """
WITH r AS (SELECT trim(property_name) AS site, nullif(trim(url), '') AS url, lower(trim(device)) AS device, report_date AS run,
                  CASE WHEN json_valid(response_json) THEN json_type(response_json, '$.lighthouseResult') END = 'OBJECT' AS ok
           FROM experience_reports WHERE report_name = 'page_speed'),
runs AS (SELECT run, row_number() OVER (ORDER BY run) AS n FROM (SELECT DISTINCT run FROM r WHERE run IS NOT NULL)),
pages AS (SELECT site, url, min(run) AS first_run FROM r WHERE url IS NOT NULL GROUP BY ALL),
due AS (SELECT site, url, d.device, run, n FROM pages, (VALUES ('mobile'), ('desktop')) d(device), runs WHERE run >= first_run),
missing AS (SELECT *, n - row_number() OVER (PARTITION BY site, url, device ORDER BY n) AS island FROM due
            WHERE NOT EXISTS (FROM r WHERE ok AND r.site = due.site AND r.url = due.url AND r.device = due.device AND r.run = due.run))
SELECT site, url, device, min(run) AS gap_start, max(run) AS gap_end, count(*) AS missing_runs,
       max(run) = (SELECT max(run) FROM runs) AS still_open
FROM missing GROUP BY site, url, device, island
"""

CHECKOUT_ERROR_LOG_SQL = """
WITH e AS (SELECT run_id, property_name AS site, audit_id, device, unnest(errors) AS e, generate_subscripts(errors, 1) AS place FROM checkout_audits)
SELECT run_id, site, row_number() OVER (PARTITION BY run_id, site ORDER BY audit_id, place) AS error_no, audit_id, device,
       e.err_type AS err_type, e.err_text AS err_text, e.err_location AS err_location, e.stage AS stage
FROM e WHERE e IS NOT NULL
"""

CHECKOUT_OBSTACLES_SQL = """
WITH a AS (SELECT property_name AS site, lower(trim(device)) AS device, CAST(date_trunc('month', audit_date) AS DATE) AS month, unnest([
    {'o': 'no_guest_checkout', 'x': guest_checkout IS NOT TRUE}, {'o': 'login_wall', 'x': login_wall IS TRUE},
    {'o': 'long_form', 'x': coalesce(form_fields > 14, false)}, {'o': 'poor_autocomplete', 'x': coalesce(autocomplete_pct, 0) < 30},
    {'o': 'no_shipping_cost', 'x': shipping_cost_shown IS NOT TRUE}, {'o': 'cost_after_address', 'x': cost_after_address IS TRUE},
    {'o': 'no_delivery_date', 'x': shipping_date_shown IS NOT TRUE}, {'o': 'browser_errors', 'x': coalesce(console_errors > 0, false)}]) AS o
    FROM checkout_audits WHERE reached_checkout)
SELECT site, device, month, o.o AS obstacle, count(*) AS audits, count(*) FILTER (WHERE o.x) AS affected,
       count(*) FILTER (WHERE o.x) / count(*) AS share
FROM a GROUP BY ALL
"""
