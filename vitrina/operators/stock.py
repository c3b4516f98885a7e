"""Stock snapshots: parsing, as-of snapshots, size curves, sellable stock and location checks.

Snapshots are whole pictures of stock on a date: they never add across
dates, and a sku missing from a snapshot is gone, not carried forward.  Jobs
therefore pick snapshot *dates* first (a tiny set) and then filter the rows
of those dates with an equi-join, instead of taking the latest row per sku.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import ratio
from vitrina.functions.text import fold_key, size_of, upper_clean
from vitrina.functions.values import value_of

WEB_ENABLED = "SI"
# Words in a description that mark non-merchandise rows (bags, freight, gifts).
NON_MERCHANDISE = ("BOLSA", "FLETE", "REGALO")
# Default keyword segments: segment -> words looked for in category or description.
DEFAULT_SEGMENTS = {
    "ZAPATILLA": ["ZAPATILLA"],
    "TEXTIL": ["POLO", "CASACA", "PANTALON"],
    "ACCESORIO": ["MOCHILA", "GORRA", "MEDIAS", "BOLSO"],
}


def parse_stock(stock: DataFrame) -> DataFrame:
    """Adds snapshot_date (from dd-MM-yyyy text), model, sku and the web-enabled flag."""
    return stock.select(
        "*",
        F.try_to_date(F.col("fecha"), "dd-MM-yyyy").alias("snapshot_date"),
        F.trim("codcolor").alias("model"),
        F.trim("codigo_gp").alias("sku"),
        (F.upper(F.trim("integrada")) == WEB_ENABLED).alias("web_enabled"))


def latest_snapshot(parsed: DataFrame, on_or_before: Column | None = None) -> DataFrame:
    """All rows of the latest snapshot date (optionally on or before a date)."""
    dated = parsed if on_or_before is None else parsed.filter(F.col("snapshot_date") <= on_or_before)
    latest = value_of(dated.agg(F.max("snapshot_date")))
    if "fecha" in dated.columns:  # the date as stored, so that the scan can skip other snapshots
        dated = dated.filter(F.col("fecha") == F.date_format(latest, "dd-MM-yyyy"))
    return dated.filter(F.col("snapshot_date") == latest)


def month_end_cutoffs(parsed: DataFrame) -> DataFrame:
    """One cut-off per month end from the first to the last snapshot month."""
    bounds = parsed.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    months = bounds.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                                F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return months.select(F.last_day("m").alias("cutoff"))


def as_of_snapshot(parsed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The whole latest snapshot on or before each cut-off, tagged with the cut-off.

    Snapshot dates and cut-offs are merged in one small sorted list; the last
    snapshot date seen before each cut-off is its snapshot.  The rows are then
    picked by an equi-join on that date, so no range join touches the rows.
    """
    dates = parsed.select(F.col("snapshot_date").alias("d")).filter("d IS NOT NULL").distinct() \
        .withColumn("cutoff", F.lit(None).cast("date"))
    marks = dates.unionByName(cutoffs.select(F.col("cutoff").alias("d"), "cutoff"))
    w = Window.orderBy("d", F.col("cutoff").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    pick = (marks.withColumn("snap", F.last(F.when(F.col("cutoff").isNull(), F.col("d")), True).over(w))
            .filter(F.col("cutoff").isNotNull() & F.col("snap").isNotNull())
            .select("cutoff", F.col("snap").alias("snapshot_date")))
    return parsed.join(pick, "snapshot_date")


def size_coverage(parsed: DataFrame) -> DataFrame:
    """Per model at the latest snapshot: sizes listed, sizes in stock, coverage and units."""
    web = latest_snapshot(parsed).filter("web_enabled")
    per_sku = web.groupBy("model", "sku").agg(F.sum("stock").alias("s"))
    per_size = per_sku.groupBy("model", size_of("sku").alias("size")).agg(
        F.sum("s").alias("size_stock"), F.sum(F.greatest(F.col("s"), F.lit(0.0))).alias("pos_units"))
    agg = per_size.groupBy("model").agg(
        F.count("size").alias("sizes_listed"),
        F.count(F.when(F.col("size").isNotNull() & (F.col("size_stock") > 0), 1)).alias("sizes_in_stock"),
        F.sum("pos_units").alias("units"))
    return agg.select("model", "sizes_listed", "sizes_in_stock",
                      ratio("sizes_in_stock", "sizes_listed", 4).alias("coverage"), "units")


def model_stock(parsed: DataFrame, min_sizes: int = 3) -> DataFrame:
    """Per snapshot and model: total, e-commerce and marketplace units, sizes in stock and curve."""
    tipo = F.upper(F.trim("tipo"))
    per_sku = parsed.groupBy("snapshot_date", "model", "sku").agg(
        F.sum("stock").alias("s"),
        F.sum(F.when(tipo == "ECOMMERCE", F.col("stock")).otherwise(0.0)).alias("e"),
        F.sum(F.when(tipo == "MARKETPLACE", F.col("stock")).otherwise(0.0)).alias("m"))
    per_size = per_sku.groupBy("snapshot_date", "model", size_of("sku").alias("size")).agg(
        F.sum("s").alias("s"), F.sum("e").alias("e"), F.sum("m").alias("m"))
    agg = per_size.groupBy("snapshot_date", "model").agg(
        F.sum("s").alias("total_units"), F.sum("e").alias("ecom_units"),
        F.sum("m").alias("marketplace_units"),
        F.count(F.when(F.col("size").isNotNull() & (F.col("s") > 0), 1)).alias("sizes"))
    curve = (F.when(F.col("sizes") >= min_sizes, "complete").when(F.col("sizes") > 0, "broken")
             .otherwise("none"))
    return agg.withColumn("curve", curve)


def prepare_locations(locations: DataFrame) -> DataFrame:
    """Location lookup folded (trimmed, upper-cased, accents removed), first row per key in file order."""
    def fold(c: str) -> Column:
        v = fold_key(c)
        return F.when(v != "-", v)

    keyed = locations.select(fold_key("local").alias("key"), fold("tipo").alias("tipo"),
                             fold("tienda").alias("tienda"), fold("subtipo").alias("subtipo"),
                             fold("id_tienda").alias("id_tienda"), fold("integrada").alias("integrada"),
                             F.monotonically_increasing_id().alias("_pos"))
    first = keyed.groupBy("key").agg(F.min_by(F.struct("tipo", "tienda", "subtipo", "id_tienda",
                                                       "integrada"), "_pos").alias("r"))
    return first.select("key", "r.tipo", "r.tienda", "r.subtipo", "r.id_tienda",
                        F.coalesce(F.col("r.integrada") == WEB_ENABLED, F.lit(False)).alias("web_enabled"))


def sellable_stock(parsed: DataFrame, locations: DataFrame,
                   exclude: tuple = NON_MERCHANDISE) -> DataFrame:
    """Rows at web-enabled locations of the lookup, without bags, freight and gift items.

    The lookup has one row per store; adaptive execution broadcasts it once
    its measured size is under the broadcast threshold.
    """
    web = prepare_locations(locations).filter("web_enabled").select(F.col("key").alias("_key"))
    keyed = parsed.withColumn("_key", fold_key("local"))
    kept = keyed.join(web, "_key", "left_semi")
    desc = F.upper(F.coalesce(F.col("descripcion"), F.lit("")))
    for word in exclude:
        kept = kept.filter(~desc.contains(word))
    return kept.select("snapshot_date", "local", "tipo", "codigo_gp", "codcolor", "stock")


def location_coverage(parsed: DataFrame, locations: DataFrame) -> DataFrame:
    """Locations of the feed (latest snapshot) against the lookup, with the issue found."""
    lookup = prepare_locations(locations).select(
        F.col("key").alias("location"), F.lit(True).alias("in_lookup"), "web_enabled")
    feed = latest_snapshot(parsed).select(fold_key("local").alias("location")).distinct() \
        .withColumn("in_feed", F.lit(True))
    both = lookup.join(feed, "location", "full")
    in_lookup = F.coalesce(F.col("in_lookup"), F.lit(False))
    in_feed = F.coalesce(F.col("in_feed"), F.lit(False))
    issue = (F.when(in_lookup & F.coalesce(F.col("web_enabled"), F.lit(False)) & ~in_feed, "missing_from_feed")
             .when(in_feed & ~in_lookup, "missing_from_lookup"))
    return both.select("location", in_lookup.alias("in_lookup"), in_feed.alias("in_feed"),
                       F.when(in_lookup, F.col("web_enabled")).alias("web_enabled"), issue.alias("issue"))


def segment_stock(parsed: DataFrame, month: dt.date | str | None = None,
                  segments: dict | None = None) -> DataFrame:
    """Web stock per keyword segment at the latest snapshot up to the month's end."""
    segments = segments or DEFAULT_SEGMENTS
    if month is None:
        month_end = F.last_day(value_of(parsed.agg(F.max("snapshot_date"))))
    else:
        month_end = F.last_day(F.lit(month).cast("date"))
    snap = latest_snapshot(parsed, month_end).filter("web_enabled")
    text = F.concat_ws(" ", F.upper(F.coalesce(F.col("categoria"), F.lit(""))),
                       F.upper(F.coalesce(F.col("descripcion"), F.lit(""))))
    hits = F.array_compact(F.array(*[
        F.when(F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.instr(text, w) > 0), F.lit(name))
        for name, words in segments.items()]))
    tagged = snap.select("snapshot_date", "model", "stock", F.explode(hits).alias("segment"))
    return tagged.groupBy("segment", "snapshot_date").agg(
        F.sum("stock").alias("units"), F.countDistinct("model").alias("models"))


def web_units_latest(parsed: DataFrame) -> DataFrame:
    """Per model: summed stock of web-enabled rows in the latest snapshot."""
    return (latest_snapshot(parsed).filter("web_enabled")
            .groupBy("model").agg(F.sum("stock").alias("web_units"),
                                  F.max(upper_clean("descripcion")).alias("description"),
                                  F.max(upper_clean("marca")).alias("brand")))


def sku_availability(parsed: DataFrame, products: DataFrame, min_units: float = 1.0) -> DataFrame:
    """Per sku at the latest snapshot: e-commerce and store units, listable online or why not.

    A sku can be listed when it is in the catalogue, the catalogue entry is
    current, and web-enabled locations hold at least ``min_units``.
    """
    tipo = F.upper(F.trim("tipo"))
    snap = latest_snapshot(parsed)
    per_sku = snap.groupBy("sku").agg(
        F.max("model").alias("model"),
        F.sum(F.when(tipo == "ECOMMERCE", F.col("stock")).otherwise(0.0)).alias("ecom_units"),
        F.sum(F.when(tipo == "TIENDA", F.col("stock")).otherwise(0.0)).alias("store_units"),
        F.sum(F.when(F.col("web_enabled"), F.col("stock")).otherwise(0.0)).alias("web_units"))
    catalog = products.groupBy(F.trim("codigo_gp").alias("sku")).agg(
        F.max(F.coalesce(F.col("producto_vigente"), F.lit(False))).alias("current"))
    joined = per_sku.join(catalog, "sku", "left")
    reason = (F.when(F.col("current").isNull(), "not_in_catalog")
              .when(~F.col("current"), "not_current")
              .when(F.col("web_units") < min_units, "no_web_stock"))
    return joined.select("sku", "model", "ecom_units", "store_units", "web_units",
                         reason.isNull().alias("can_list"), reason.alias("reason"))
