"""Loads: bring each source into its keyed table so that reruns never duplicate rows.

Each load cleans its batch with column expressions, then hands it to one of
the table sinks.  The incremental order load keeps a run ledger: a run reads
changes from the last successful watermark minus an overlap, and only a run
that finished records its new watermark, so a stopped run is simply
re-read next time (the upsert makes the re-read harmless).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.text import clean, warehouse_key
from vitrina.functions.values import value_of
from vitrina.operators import audits as A
from vitrina.operators import delivery as D
from vitrina.operators import order_docs as OD
from vitrina.operators import sales as S
from vitrina.operators import stock as ST
from vitrina.operators import traffic as T
from vitrina.sinks import tables as TB

log = logging.getLogger(__name__)

ORDER_KEY = ["id", "sku", "source_id"]
LEDGER_SCHEMA = ("run_id int, started_at timestamp_ntz, finished_at timestamp_ntz, since timestamp_ntz, "
                 "watermark_after timestamp_ntz, rows_read long, rows_upserted long, rows_rejected long, "
                 "status string")


def clean_text(df: DataFrame, upper: tuple = ()) -> DataFrame:
    """Every text column trimmed with blank as NULL; the named ones also upper-cased."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            c = clean(f.name)
            cols.append((F.upper(c) if f.name in upper else c).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _now() -> Column:
    return F.localtimestamp().cast("timestamp_ntz")


def next_watermark(spark: SparkSession, ledger_path: str, overlap_days: int = 2):
    """Greatest watermark of the successful runs minus the overlap, or None before the first run."""
    if not TB.table_exists(spark, ledger_path):
        return None
    row = (spark.read.parquet(ledger_path).filter(F.col("status") == "success")
           .agg(F.max("watermark_after").alias("w")).first())
    if row is None or row["w"] is None:
        return None
    return row["w"] - dt.timedelta(days=overlap_days)


def load_order_rows(feed: DataFrame, target: str, ledger: str, quarantine: str,
                    since: dt.datetime | None = None, overlap_days: int = 2) -> DataFrame:
    """Incremental upsert of order rows changed since the last successful run.

    Keys are trimmed; the warehouse code drops leading zeros and a missing
    one becomes '0'.  Rows without id or sku are quarantined with a reason.
    Per key the greatest ``updated`` wins, then the greatest ``_ingested_at``.
    """
    spark = feed.sparkSession
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    since = since if since is not None else next_watermark(spark, ledger, overlap_days)
    batch = feed if since is None else feed.filter(F.col("updated") >= F.lit(since).cast("timestamp_ntz"))
    batch = clean_text(batch).withColumn("source_id", warehouse_key("source_id"))
    reason = (F.when(F.col("id").isNull(), "blank id").when(F.col("sku").isNull(), "blank sku"))
    batch = batch.withColumn("_reject", reason)
    stats = batch.agg(F.count(F.lit(1)).alias("read"), F.count("_reject").alias("rejected"),
                      F.max("updated").alias("mark")).first()
    rejected = batch.filter(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reject_reason") \
        .withColumn("rejected_at", F.lit(started))
    if stats["rejected"]:  # rows that an earlier, overlapping run rejected are there already
        known = TB.read_or_empty(spark, quarantine, rejected).drop("rejected_at")
        fresh = rejected.join(known.distinct(), [rejected[c].eqNullSafe(known[c]) for c in known.columns], "left_anti")
        TB.materialize(fresh).write.mode("append").parquet(quarantine)
    good = batch.filter(F.col("_reject").isNull()).drop("_reject")
    best = TB.latest_per_key(good, ORDER_KEY, [F.desc_nulls_last("updated"), F.desc_nulls_last("_ingested_at")])
    best = best.withColumn("created_month", F.trunc(F.to_date("created"), "month"))
    TB.upsert(best, target, ORDER_KEY, [F.desc_nulls_last("updated"), F.desc_nulls_last("_ingested_at")],
              ["created_month"])
    merged = best.count()
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_row = [(0, started, finished, since, stats["mark"] or since, int(stats["read"]),
                merged, int(stats["rejected"]), "success")]
    TB.append_run(spark.createDataFrame(run_row, LEDGER_SCHEMA).drop("run_id"), ledger)
    return spark.read.parquet(target)


def load_pos_days(batch: DataFrame, target: str, start: dt.date | str | None = None,
                  end: dt.date | str | None = None) -> DataFrame:
    """Replace the till lines of the day range [start, end] with the batch's lines of those days."""
    day = F.to_date("sale_time")
    lo = F.lit(start).cast("date") if start else value_of(batch.agg(F.min(day)))
    hi = F.lit(end).cast("date") if end else value_of(batch.agg(F.max(day)))
    rows = clean_text(batch).withColumn("sale_date", day).filter(F.col("sale_date").between(lo, hi))
    in_range = F.col("sale_date").between(lo, hi)
    TB.replace_scope(rows, target, in_range, ["sale_date"])
    return TB.read_or_empty(batch.sparkSession, target, rows)


def consolidate_stock(stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(consolidated rows, rejected rows): one row per date, location, type and sku.

    Quantities are summed, price is the maximum and descriptive columns take
    the first non-null value in input order.  NULL keys form their own group.
    """
    parsed = stock.withColumn("snapshot_date", F.try_to_date(F.col("fecha"), "dd-MM-yyyy")) \
        .withColumn("_pos", F.monotonically_increasing_id())
    rejected = parsed.filter(F.col("snapshot_date").isNull()).drop("_pos") \
        .withColumn("reject_reason", F.lit("unparsable fecha"))
    good = parsed.filter(F.col("snapshot_date").isNotNull())
    keys = [F.upper(F.trim(c)).alias(c) for c in ("local", "tipo", "codigo_gp")]

    def first(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(c)

    grouped = good.groupBy("snapshot_date", *keys).agg(
        first("codcolor"), first("marca"), first("linea"), first("descripcion"), first("genero"),
        first("categoria"), first("temporada"), first("integrada"), first("storeid"),
        F.sum("stock").alias("stock"), F.sum("fl").alias("fl"), F.sum("total").alias("total"),
        F.max("price").alias("price"))
    return grouped, rejected


def load_stock_snapshots(batch: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Consolidate the batch and replace each snapshot date it holds."""
    rows, rejected = consolidate_stock(batch)
    if not rejected.isEmpty():
        rejected.write.mode("append").parquet(quarantine)
    TB.write_partitions(rows, target, ["snapshot_date"])
    return batch.sparkSession.read.parquet(target)


def refresh_products(batch: DataFrame, target: str) -> DataFrame:
    """Replace the catalogue with a cleaned copy (brand upper-cased); refuses an empty batch."""
    TB.full_refresh(clean_text(batch, upper=("marca",)), target)
    return batch.sparkSession.read.parquet(target)


def load_lead_times(batch: DataFrame, target: str, as_of: dt.date | str | None = None,
                    days: int = 120, keep_on_empty: bool = False) -> DataFrame:
    """Replace the last ``days`` days of lead times (by creation date) with one row per order."""
    in_window = D.lead_time_window(batch, as_of, days)
    rows = D.dedupe_lead_times(batch.filter(in_window)).withColumn(
        "created_month", F.trunc(F.to_date("created_at"), "month"))
    TB.replace_scope(rows, target, in_window, ["created_month"], keep_on_empty=keep_on_empty)
    return TB.read_or_empty(batch.sparkSession, target, rows)


def insert_new_complaints(batch: DataFrame, target: str) -> DataFrame:
    """Append complaints with a new entity id (first by creation time); returns the rows appended."""
    return TB.insert_new(D.first_complaints(batch), target, ["entity_id"])


def load_traffic(batch: DataFrame, target: str) -> DataFrame:
    """Replace each site's extracted date window with the batch's latest extraction per key."""
    rows = T.current_traffic(batch).withColumn("month", F.trunc("date", "month"))
    windows = rows.groupBy("property_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    TB.replace_windows(rows, target, windows, "property_id", "date", ["month"])
    return TB.read_or_empty(batch.sparkSession, target, rows)


def load_order_report(docs: DataFrame, products: DataFrame, locations: DataFrame, rules: DataFrame,
                      target: str) -> DataFrame:
    """Warehouse-level report rows; each order's stored rows are replaced by its new rows."""
    report = OD.order_report(docs, products, locations, rules).withColumn(
        "created_month", F.trunc(F.to_date("created_at"), "month"))
    TB.replace_groups(report, target, ["entity_id"], ["created_month"])
    return batch_read(report, target)


def batch_read(batch: DataFrame, target: str) -> DataFrame:
    return TB.read_or_empty(batch.sparkSession, target, batch)


def load_summary(traffic: DataFrame) -> DataFrame:
    """Per load run: rows loaded, sites loaded and sites that failed.

    A site is expected in every run from the first run that loaded it; a run
    that loads fewer sites than it expects failed those sites and is
    partial, otherwise complete.
    """
    runs = traffic.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("property_id").alias("sites_loaded"),
                                         F.min("extracted_at").alias("started_at"),
                                         F.max("extracted_at").alias("finished_at"))
    first_seen = (traffic.groupBy("property_id").agg(F.min("run_id").alias("run_id"))
                  .groupBy("run_id").agg(F.count(F.lit(1)).alias("_new_sites")))
    known = F.sum(F.coalesce(F.col("_new_sites"), F.lit(0))).over(
        Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0))
    out = runs.join(first_seen, "run_id", "left").withColumn("sites_expected", known)
    failed = F.col("sites_expected") - F.col("sites_loaded")
    return out.select("run_id", "started_at", "finished_at", "rows", "sites_loaded", "sites_expected",
                      failed.alias("sites_failed"),
                      F.when(failed == 0, "complete").otherwise("partial").alias("status"))


def load_sales_base(pos: DataFrame, locations: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Writes the sales table and returns it; lines without a store or a catalogue entry are logged.

    The lines are counted while they pass, before and after the lookups, without a
    scan of their own.  The load fails if the lookups lose or multiply lines.
    """
    before, after = Observation("lines read"), Observation("lines joined")
    joined = S.sales_base(pos.observe(before, F.count(F.lit(1)).alias("lines")), locations, products).observe(
        after, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("store").isNull()).alias("no_store"),
        F.count_if(~F.col("in_catalogue")).alias("no_product"))
    joined.drop("in_catalogue").write.mode("overwrite").parquet(target)
    written = pos.sparkSession.read.parquet(target)
    # a task that ran again may have counted twice, so a difference is checked on the tables themselves
    if before.get["lines"] != after.get["lines"] and pos.count() != written.count():
        raise ValueError(f"{before.get['lines']} till lines became {after.get['lines']} in the sales table")
    log.info("%(lines)d till lines, %(no_store)d without a store, %(no_product)d without a catalogue entry", after.get)
    return written


def load_error_log(audits: DataFrame, target: str) -> DataFrame:
    """Appends the numbered browser errors of audit runs that the log lacks, and returns the whole log."""
    TB.insert_new(A.error_log(audits), target, ["run_id"])
    return TB.read_or_empty(audits.sparkSession, target, A.error_log(audits))
