"""Reference SQL (DuckDB dialect) for the till-sales and stock reports, used to test the Spark jobs.

Discount bands use whole-cent integer arithmetic (round half away from
zero) so both engines band a line identically.
"""

from vitrina.plans.operations_sql import POS_SITE_EXPR

BRANDED_CTE = """
WITH b AS (
    SELECT *, upper(trim(marca)) AS brand FROM pos_lines
    WHERE nullif(trim(marca), '') IS NOT NULL AND upper(trim(marca)) <> 'UNICO'
)
"""

# round(x * step) for x = 1 - precio / full_precio, half away from zero, on whole cents.
BAND_EXPR = """
(sign(CAST(round((full_precio - precio) * 100) AS BIGINT)) *
 ((2 * abs(CAST(round((full_precio - precio) * 100) AS BIGINT)) * {step} + CAST(round(full_precio * 100) AS BIGINT))
  // (2 * CAST(round(full_precio * 100) AS BIGINT))))
"""

POS_DAILY_SQL = BRANDED_CTE + """
SELECT upper(trim(local)) AS channel, CAST(sale_time AS DATE) AS sale_date,
       count(DISTINCT nullif(trim(documento), '')) AS receipts, sum(cantidad) AS units,
       sum(total_neto) AS net, sum(coalesce(contribucion, 0)) AS contribution
FROM b WHERE upper(trim(local)) IN ('ECOMMERCE', 'MARKETPLACE A', 'MARKETPLACE B')
GROUP BY 1, 2
"""

SALES_DAILY_SQL = BRANDED_CTE + """
SELECT CAST(sale_time AS DATE) AS sale_date, upper(trim(local)) AS location, brand,
       sum(total_neto) AS net, sum(cantidad) AS units, sum(coalesce(contribucion, 0)) AS contribution,
       round(CAST(sum(coalesce(contribucion, 0)) AS DOUBLE) / nullif(CAST(sum(total_neto) AS DOUBLE), 0), 4)
           AS margin,
       count(DISTINCT nullif(trim(documento), '')) AS receipts
FROM b GROUP BY 1, 2, 3
"""

DISCOUNT_BANDS_SQL = BRANDED_CTE + """,
l AS (SELECT brand, cantidad, total_neto, coalesce(contribucion, 0) AS c,
             least(greatest(""" + BAND_EXPR.format(step=10) + """, 0), 6) * 10 AS band
      FROM b WHERE full_precio > 0),
per AS (SELECT brand, band, sum(cantidad) AS units, sum(total_neto) AS net, sum(c) AS c FROM l GROUP BY 1, 2),
top AS (SELECT brand FROM per GROUP BY brand ORDER BY sum(net) DESC, brand LIMIT 8),
both_ AS (SELECT 'ALL' AS scope, band, sum(units) AS units, sum(net) AS net, sum(c) AS c FROM per GROUP BY band
          UNION ALL
          SELECT brand, band, units, net, c FROM per WHERE brand IN (SELECT brand FROM top))
SELECT scope, CAST(band AS INTEGER) AS band, band <= 20 AS full_price, units,
       round(units * 1.0 / nullif(sum(units) OVER (PARTITION BY scope), 0), 4) AS share, net,
       round(CAST(c AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0), 4) AS margin
FROM both_
"""

FULL_PRICE_SPLIT_SQL = BRANDED_CTE + """,
per AS (SELECT brand, """ + BAND_EXPR.format(step=20) + """ * 5 AS band5, sum(cantidad) AS units
        FROM b WHERE full_precio > 0 GROUP BY 1, 2)
SELECT brand, CAST(band5 AS INTEGER) AS band5, units,
       round(units * 1.0 / nullif(sum(units) OVER w, 0), 4) AS unit_share,
       round(sum(CASE WHEN band5 <= 0 THEN units ELSE 0 END) OVER w * 1.0 / nullif(sum(units) OVER w, 0), 4)
           AS at_list_share,
       round(sum(CASE WHEN band5 <= 20 THEN units ELSE 0 END) OVER w * 1.0 / nullif(sum(units) OVER w, 0), 4)
           AS under20_share
FROM per WINDOW w AS (PARTITION BY brand)
"""

SALES_PERFORMANCE_SQL = BRANDED_CTE + """,
m AS (SELECT brand, CAST(date_trunc('month', sale_time) AS DATE) AS month, sum(total_neto) AS net,
             sum(coalesce(contribucion, 0)) AS contribution, sum(cantidad) AS units,
             count(DISTINCT nullif(trim(documento), '')) AS receipts
      FROM b GROUP BY 1, 2)
SELECT m.brand, m.month, m.net, m.contribution, m.units, m.receipts,
       round(CAST(m.contribution AS DOUBLE) / nullif(CAST(m.net AS DOUBLE), 0), 4) AS margin,
       round(CAST(m.net AS DOUBLE) / nullif(m.receipts, 0), 4) AS ticket,
       round(m.units * 1.0 / nullif(m.receipts, 0), 4) AS upt,
       ly.net AS net_ly, ly.units AS units_ly,
       round(CAST(m.net AS DOUBLE) / nullif(CAST(ly.net AS DOUBLE), 0) - 1, 4) AS net_change
FROM m LEFT JOIN m AS ly ON ly.brand = m.brand AND ly.month = m.month - INTERVAL 12 MONTH
"""

SALES_MATRIX_SQL = """
WITH l AS (SELECT upper(trim(local)) AS location, upper(nullif(trim(marca), '')) AS brand,
                  CAST(sale_time AS DATE) AS day, total_neto, cantidad, contribucion FROM pos_lines),
bnd AS (SELECT max(CAST(sale_time AS DATE)) AS hi FROM pos_lines),
d AS (SELECT location, brand, day, sum(total_neto) AS net, sum(cantidad) AS units,
             sum(coalesce(contribucion, 0)) AS c
      FROM l, bnd WHERE day >= date_trunc('month', bnd.hi) AND day <= bnd.hi GROUP BY 1, 2, 3),
pairs AS (SELECT DISTINCT location, brand FROM d),
cal AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', hi) AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                           INTERVAL 1 DAY)) AS DATE) AS day FROM bnd),
cells AS (SELECT p.location, p.brand, strftime(cal.day, '%Y-%m-%d') AS col,
                 CAST(coalesce(d.net, 0) AS DECIMAL(28,2)) AS net, coalesce(d.units, 0) AS units, d.c
          FROM pairs p CROSS JOIN cal
          LEFT JOIN d ON d.location = p.location AND d.brand IS NOT DISTINCT FROM p.brand AND d.day = cal.day),
tot AS (SELECT location, brand, 'TOTAL' AS col, sum(net) AS net, sum(units) AS units, sum(c) AS c
        FROM d GROUP BY 1, 2)
SELECT location, brand, col AS "column", net, units,
       CAST(c AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0) AS margin FROM cells
UNION ALL
SELECT location, brand, col, net, units, CAST(c AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0) FROM tot
"""

BRAND_REVIEW_SQL = BRANDED_CTE + """,
l AS (SELECT *, CAST(date_trunc('month', sale_time) AS DATE) AS month FROM b),
cur AS (SELECT max(month) AS m FROM l),
p AS (SELECT 'current' AS period, m AS month FROM cur
      UNION ALL SELECT 'previous', CAST(m - INTERVAL 1 MONTH AS DATE) FROM cur
      UNION ALL SELECT 'last_year', CAST(m - INTERVAL 12 MONTH AS DATE) FROM cur),
per AS (SELECT brand, month, sum(total_neto) AS revenue, sum(cantidad) AS units,
               sum(coalesce(total_costo, 0)) AS cost
        FROM l WHERE month IN (SELECT month FROM p) GROUP BY 1, 2),
brands AS (SELECT DISTINCT brand FROM per)
SELECT br.brand, p.period, p.month, CAST(coalesce(per.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       coalesce(per.units, 0) AS units,
       round(CAST(per.revenue AS DOUBLE) / nullif(per.units, 0), 4) AS revenue_per_unit,
       round(1 - CAST(per.cost AS DOUBLE) / nullif(CAST(per.revenue AS DOUBLE), 0), 4) AS margin
FROM brands br CROSS JOIN p LEFT JOIN per ON per.brand = br.brand AND per.month = p.month
"""

WEEKLY_SALES_ALERTS_SQL = """
WITH a AS (SELECT max(CAST(sale_time AS DATE)) AS d FROM pos_lines),
l AS (SELECT upper(trim(local)) AS channel, CAST(sale_time AS DATE) AS day, total_neto FROM pos_lines
      WHERE upper(trim(local)) IN ('ECOMMERCE', 'MARKETPLACE A', 'MARKETPLACE B')),
g AS (SELECT ch.channel,
             coalesce(sum(total_neto) FILTER (WHERE day BETWEEN a.d - 7 AND a.d), 0) AS current_net,
             coalesce(sum(total_neto) FILTER (WHERE day BETWEEN a.d - 14 AND a.d - 8), 0) AS previous_net
      FROM (VALUES ('ECOMMERCE'), ('MARKETPLACE A'), ('MARKETPLACE B')) ch(channel) CROSS JOIN a
      LEFT JOIN l ON l.channel = ch.channel GROUP BY ch.channel),
c AS (SELECT *, CAST(current_net AS DOUBLE) / nullif(CAST(previous_net AS DOUBLE), 0) - 1 AS change FROM g),
s AS (SELECT *, CASE WHEN channel = 'ECOMMERCE' THEN
                     CASE WHEN previous_net >= 3000 AND change <= -0.20 THEN 'high' END
                ELSE CASE WHEN change <= -0.10 THEN 'medium' ELSE 'info' END END AS severity FROM c)
SELECT channel, current_net, previous_net, change, severity FROM s WHERE severity IS NOT NULL
"""

DATE_COVERAGE_SQL = """
WITH d AS (SELECT CAST(sale_time AS DATE) AS sale_date, count(*) AS rows FROM pos_lines
           WHERE sale_time IS NOT NULL GROUP BY 1)
SELECT sale_date, rows,
       max(sale_date) OVER (PARTITION BY date_trunc('month', sale_date)) = last_day(sale_date) AS month_complete
FROM d
"""

STOCK_CTE = """
WITH s AS (
    SELECT *, CAST(try_strptime(fecha, '%d-%m-%Y') AS DATE) AS snapshot_date, trim(codcolor) AS model,
           trim(codigo_gp) AS sku, upper(trim(integrada)) = 'SI' AS web_enabled,
           CASE WHEN instr(trim(codigo_gp), '-') > 0
                THEN regexp_extract(trim(codigo_gp), '-([^-]*)$', 1) END AS size
    FROM stock_snapshots
),
latest AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM s))
"""

AS_OF_SNAPSHOT_SQL = STOCK_CTE + """,
dates AS (SELECT DISTINCT snapshot_date AS d FROM s WHERE snapshot_date IS NOT NULL),
cut AS (SELECT CAST(last_day(m) AS DATE) AS cutoff FROM (
            SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)),
                                          INTERVAL 1 MONTH)) AS m FROM dates)),
pick AS (SELECT cutoff, (SELECT max(d) FROM dates WHERE d <= cutoff) AS snapshot_date FROM cut)
SELECT pick.cutoff, s.snapshot_date, s.local, s.tipo, s.codigo_gp, s.stock
FROM pick JOIN s ON s.snapshot_date = pick.snapshot_date
"""

SIZE_COVERAGE_SQL = STOCK_CTE + """,
sk AS (SELECT model, sku, size, sum(stock) AS st FROM latest WHERE web_enabled GROUP BY 1, 2, 3),
sz AS (SELECT model, size, sum(st) AS st, sum(greatest(st, 0)) AS pos FROM sk GROUP BY 1, 2)
SELECT model, count(size) AS sizes_listed, count(size) FILTER (WHERE st > 0) AS sizes_in_stock,
       round(count(size) FILTER (WHERE st > 0) * 1.0 / nullif(count(size), 0), 4) AS coverage,
       sum(pos) AS units
FROM sz GROUP BY model
"""

MODEL_STOCK_SQL = STOCK_CTE + """,
sz AS (SELECT snapshot_date, model, size, sum(stock) AS st,
              sum(CASE WHEN upper(trim(tipo)) = 'ECOMMERCE' THEN stock ELSE 0 END) AS e,
              sum(CASE WHEN upper(trim(tipo)) = 'MARKETPLACE' THEN stock ELSE 0 END) AS mk
       FROM s GROUP BY 1, 2, 3)
SELECT snapshot_date, model, sum(st) AS total_units, sum(e) AS ecom_units, sum(mk) AS marketplace_units,
       count(size) FILTER (WHERE st > 0) AS sizes,
       CASE WHEN count(size) FILTER (WHERE st > 0) >= 3 THEN 'complete'
            WHEN count(size) FILTER (WHERE st > 0) > 0 THEN 'broken' ELSE 'none' END AS curve
FROM sz GROUP BY 1, 2
"""

LOCATIONS_CTE = """
loc AS (
    SELECT * FROM (
        SELECT strip_accents(upper(trim(local))) AS key,
               nullif(strip_accents(upper(trim(tipo))), '-') AS tipo,
               nullif(strip_accents(upper(trim(tienda))), '-') AS tienda,
               nullif(strip_accents(upper(trim(subtipo))), '-') AS subtipo,
               nullif(strip_accents(upper(trim(id_tienda))), '-') AS id_tienda,
               coalesce(nullif(strip_accents(upper(trim(integrada))), '-') = 'SI', false) AS web_enabled,
               row_number() OVER (PARTITION BY strip_accents(upper(trim(local))) ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM store_locations))
    WHERE rn = 1
)
"""

PREPARE_LOCATIONS_SQL = "WITH " + LOCATIONS_CTE + """
SELECT key, tipo, tienda, subtipo, id_tienda, web_enabled FROM loc
"""

SELLABLE_STOCK_SQL = STOCK_CTE + "," + LOCATIONS_CTE + """
SELECT s.snapshot_date, s.local, s.tipo, s.codigo_gp, s.codcolor, s.stock
FROM s JOIN loc ON loc.key = strip_accents(upper(trim(s.local))) AND loc.web_enabled
WHERE upper(coalesce(s.descripcion, '')) NOT LIKE '%BOLSA%'
  AND upper(coalesce(s.descripcion, '')) NOT LIKE '%FLETE%'
  AND upper(coalesce(s.descripcion, '')) NOT LIKE '%REGALO%'
"""

LOCATION_COVERAGE_SQL = STOCK_CTE + "," + LOCATIONS_CTE + """,
feed AS (SELECT DISTINCT strip_accents(upper(trim(local))) AS location FROM latest)
SELECT coalesce(loc.key, feed.location) AS location, loc.key IS NOT NULL AS in_lookup,
       feed.location IS NOT NULL AS in_feed, CASE WHEN loc.key IS NOT NULL THEN loc.web_enabled END AS web_enabled,
       CASE WHEN loc.key IS NOT NULL AND loc.web_enabled AND feed.location IS NULL THEN 'missing_from_feed'
            WHEN feed.location IS NOT NULL AND loc.key IS NULL THEN 'missing_from_lookup' END AS issue
FROM loc FULL JOIN feed ON feed.location = loc.key
"""

SEGMENT_STOCK_SQL = STOCK_CTE + """,
snap AS (SELECT * FROM s WHERE snapshot_date = (
             SELECT max(snapshot_date) FROM s
             WHERE snapshot_date <= last_day((SELECT max(snapshot_date) FROM s))) AND web_enabled),
seg AS (SELECT * FROM (VALUES ('ZAPATILLA', 'ZAPATILLA'), ('TEXTIL', 'POLO'), ('TEXTIL', 'CASACA'),
                              ('TEXTIL', 'PANTALON'), ('ACCESORIO', 'MOCHILA'), ('ACCESORIO', 'GORRA'),
                              ('ACCESORIO', 'MEDIAS'), ('ACCESORIO', 'BOLSO')) t(segment, word)),
segs AS (SELECT DISTINCT segment FROM seg),
hits AS (SELECT segs.segment, snap.* FROM snap JOIN segs ON EXISTS (
             SELECT 1 FROM seg WHERE seg.segment = segs.segment
               AND contains(upper(coalesce(snap.categoria, '')) || ' ' || upper(coalesce(snap.descripcion, '')),
                            seg.word)))
SELECT segment, snapshot_date, sum(stock) AS units, count(DISTINCT model) AS models FROM hits GROUP BY 1, 2
"""

WEB_UNITS_CTE = """
web AS (SELECT model, sum(stock) AS web_units, max(upper(nullif(trim(descripcion), ''))) AS description
        FROM latest WHERE web_enabled GROUP BY model)
"""

STOCK_WITHOUT_TRAFFIC_SQL = STOCK_CTE + """,
it AS (SELECT *, upper(trim(item_id)) AS item FROM item_traffic),
w1 AS (SELECT * FROM it WHERE end_date = (SELECT max(end_date) FROM it i2 WHERE i2.property_id = it.property_id)),
w2 AS (SELECT * FROM w1 WHERE item <> '(NOT SET)'),
views AS (SELECT item AS model, sum(items_viewed) AS views FROM w2 GROUP BY 1),
st AS (SELECT model, sum(stock) AS ecom_units FROM latest WHERE upper(trim(tipo)) = 'ECOMMERCE' GROUP BY 1),
k AS (SELECT st.model, st.ecom_units, coalesce(views.views, 0) AS views FROM st LEFT JOIN views USING (model)
      WHERE st.ecom_units >= 30 AND coalesce(views.views, 0) < 200)
SELECT row_number() OVER (ORDER BY ecom_units DESC, model) AS rank, model, ecom_units, views
FROM k ORDER BY rank LIMIT 12
"""

CLEARANCE_CANDIDATES_SQL = STOCK_CTE + "," + WEB_UNITS_CTE + """,
lm AS (SELECT date_trunc('month', max(sale_time)) AS m FROM pos_lines),
sold AS (SELECT trim(codcolor) AS model FROM pos_lines, lm WHERE date_trunc('month', sale_time) = lm.m
         GROUP BY 1 HAVING sum(cantidad) <> 0),
pool AS (SELECT * FROM web WHERE web_units >= 50 AND model NOT IN (SELECT model FROM sold WHERE model IS NOT NULL)
         ORDER BY web_units DESC, model LIMIT 15),
firsts AS (SELECT *, row_number() OVER (PARTITION BY description ORDER BY web_units DESC, model) AS n FROM pool)
SELECT row_number() OVER (ORDER BY web_units DESC, model) AS rank, model, description, web_units
FROM firsts WHERE n = 1 ORDER BY rank LIMIT 3
"""

GENDER_MIX_SQL = STOCK_CTE + "," + BRANDED_CTE.replace("WITH", "", 1) + """,
g AS (SELECT model, max(upper(nullif(trim(genero), ''))) AS gender FROM s GROUP BY model),
l AS (SELECT coalesce(g.gender, 'SIN GENERO') AS gender, upper(nullif(trim(b.categoria), '')) AS cat,
             b.total_neto, b.cantidad
      FROM b LEFT JOIN g ON g.model = trim(b.codcolor)),
bc AS (SELECT gender, cat, sum(total_neto) AS net FROM l GROUP BY 1, 2),
top AS (SELECT gender, list(cat ORDER BY net DESC, cat) FILTER (WHERE rn <= 3) AS top_categories FROM (
            SELECT *, row_number() OVER (PARTITION BY gender ORDER BY net DESC, cat NULLS FIRST) AS rn FROM bc)
        GROUP BY gender),
tot AS (SELECT gender, sum(total_neto) AS net, sum(cantidad) AS units FROM l GROUP BY gender)
SELECT tot.gender, tot.net, tot.units,
       round(CAST(tot.net AS DOUBLE) / CAST(sum(tot.net) OVER () AS DOUBLE), 4) AS share, top.top_categories
FROM tot JOIN top USING (gender)
"""

RECENT_BEST_SELLERS_SQL = STOCK_CTE + "," + BRANDED_CTE.replace("WITH", "", 1) + """,
a AS (SELECT max(CAST(sale_time AS DATE)) AS d FROM pos_lines),
per AS (SELECT brand, trim(codcolor) AS model, sum(cantidad) AS units, sum(total_neto) AS net,
               sum(coalesce(contribucion, 0)) AS c
        FROM b, a WHERE upper(trim(local)) IN ('ECOMMERCE', 'MARKETPLACE A', 'MARKETPLACE B')
          AND CAST(sale_time AS DATE) > a.d - 28 AND CAST(sale_time AS DATE) <= a.d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY units DESC, net DESC, model) AS rank FROM per),
snap AS (SELECT model, sum(stock) AS web_stock FROM s
         WHERE web_enabled AND snapshot_date = (SELECT max(snapshot_date) FROM s, a WHERE snapshot_date <= a.d)
         GROUP BY model)
SELECT brand, CAST(rank AS INTEGER) AS rank, r.model, units, net,
       round(CAST(c AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0), 4) AS margin, coalesce(snap.web_stock, 0) AS web_stock
FROM r LEFT JOIN snap ON snap.model = r.model WHERE rank <= 10
"""

SEGMENT_SHARE_SQL = f"""
WITH l AS (
    SELECT {POS_SITE_EXPR} AS site, CAST(date_trunc('month', sale_time) AS DATE) AS month,
           total_neto, cantidad, coalesce(contribucion, 0) AS c,
           coalesce(contains(upper(trim(coleccion)), 'CORE'), false) AS is_core,
           coalesce(contains(upper(trim(descripcion)), 'PLAT'), false) AS is_platform
    FROM pos_lines),
a AS (SELECT site, month, sum(total_neto) AS site_net,
             sum(CASE WHEN is_core THEN total_neto ELSE 0 END) AS core_net,
             sum(CASE WHEN is_core THEN cantidad ELSE 0 END) AS core_units,
             sum(CASE WHEN is_core THEN c ELSE 0 END) AS core_c,
             sum(CASE WHEN is_platform THEN total_neto ELSE 0 END) AS platform_net,
             sum(CASE WHEN is_platform THEN cantidad ELSE 0 END) AS platform_units,
             sum(CASE WHEN is_platform THEN c ELSE 0 END) AS platform_c
      FROM l WHERE site IS NOT NULL GROUP BY 1, 2)
SELECT site, month, 'core' AS segment, core_net AS net, core_units AS units,
       round(core_net / nullif(site_net, 0), 4) AS share, round(core_c / nullif(core_net, 0), 4) AS margin FROM a
UNION ALL
SELECT site, month, 'platform', platform_net, platform_units,
       round(platform_net / nullif(site_net, 0), 4), round(platform_c / nullif(platform_net, 0), 4) FROM a
"""

SALES_BASE_SQL = """
WITH s AS (SELECT upper(strip_accents(trim(local))) AS k, max(nullif(nullif(upper(trim(tienda)), ''), '-')) AS store,
                  max(nullif(nullif(upper(trim(tipo)), ''), '-')) AS location_type FROM store_locations GROUP BY 1),
p AS (SELECT upper(trim(codigo_gp)) AS k, linea, genero FROM products
      QUALIFY row_number() OVER (PARTITION BY upper(trim(codigo_gp)) ORDER BY updated_at DESC NULLS LAST, id DESC) = 1)
SELECT CAST(sale_time AS DATE) AS sale_date, CAST(date_trunc('month', sale_time) AS DATE) AS month, nullif(trim(documento), '') AS receipt,
       nullif(upper(trim(local)), '') AS location, store, location_type, coalesce(location_type IN ('ECOMMERCE', 'MARKETPLACE'), false) AS is_online,
       nullif(nullif(upper(trim(marca)), ''), 'UNICO') AS brand, nullif(upper(trim(codcolor)), '') AS model, nullif(upper(trim(codigo_gp)), '') AS sku,
       p.linea AS line, p.genero AS gender, cantidad AS units, total_neto AS net, total_costo AS cost, contribucion AS contribution
FROM pos_lines l LEFT JOIN s ON s.k = upper(strip_accents(trim(l.local))) LEFT JOIN p ON p.k = upper(trim(l.codigo_gp))
"""

STOCK_COVER_SQL = """
WITH m AS (SELECT date_trunc('month', max(sale_time)) AS start FROM pos_lines),
s AS (SELECT upper(trim(codcolor)) AS model, sum(cantidad) AS units FROM pos_lines, m
      WHERE sale_time >= start AND upper(trim(local)) IN ('ECOMMERCE', 'MARKETPLACE A', 'MARKETPLACE B') GROUP BY 1),
d AS (SELECT *, strptime(fecha, '%d-%m-%Y') AS day FROM stock_snapshots),
w AS (SELECT upper(trim(codcolor)) AS model, sum(stock) AS web_stock FROM d
      WHERE upper(trim(integrada)) = 'SI' AND day = (SELECT max(day) FROM d, m WHERE day <= last_day(start)) GROUP BY 1),
b AS (SELECT model, coalesce(web_stock, 0) AS web_stock, coalesce(units, 0) AS units FROM w FULL JOIN s USING (model))
SELECT *, CASE WHEN units > 0 THEN web_stock / units END AS months,
       CASE WHEN units <= 0 THEN 'no_sales' WHEN web_stock / units >= 4 THEN 'overstock' WHEN web_stock / units < 1 THEN 'running_out' ELSE 'normal' END AS state
FROM b WHERE units > 0 OR web_stock > 0
"""
