"""Structured Streaming jobs whose state lives in the target tables.

The sources only append; what matters is the table left behind.  Each
micro-batch is merged into its target with an idempotent table write inside
``foreachBatch``, so a replayed batch (after a restart from the checkpoint)
changes nothing, and late rows are never dropped by a watermark: they are
simply merged when they arrive.  Sessionisation is the exception, where a
watermark bounds the open sessions kept in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions.text import warehouse_key
from vitrina.operators import delivery as D
from vitrina.plans.loads import ORDER_KEY, clean_text
from vitrina.sinks import tables as TB

def _order_rank() -> list:
    return [F.desc_nulls_last("updated"), F.desc_nulls_last("_ingested_at")]


def file_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (optionally only names matching ``file_glob``)
    with the table's declared schema."""
    reader = spark.readStream.schema(" ".join(schemas.TABLES[table].split()))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream ``<folder>/<table>.parquet``, whether it is one file or a folder of files.

    The braces make the path a pattern: a plain path of a stream must be a folder.
    """
    return file_stream(spark, f"{folder.rstrip('/')}/{{{table}.parquet}}", table, max_files=max_files)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_order_upsert(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the current state of each order row: greatest updated, then _ingested_at, per key."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = clean_text(batch).withColumn("source_id", warehouse_key("source_id")) \
            .filter(F.col("id").isNotNull() & F.col("sku").isNotNull())
        best = TB.latest_per_key(rows, ORDER_KEY, _order_rank()) \
            .withColumn("created_month", F.trunc(F.to_date("created"), "month"))
        TB.upsert(best, target, ORDER_KEY, _order_rank(), ["created_month"])

    _run(stream, merge, checkpoint)


def stream_daily_sales(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Daily till totals per location, updated as lines (however late) arrive.

    Each micro-batch writes its own partial totals under its batch id
    (rewriting that partition on replay), then the totals of the months it
    touched are recomputed from all partials and rewritten.
    """
    partials_path = f"{target}/partials"
    totals_path = f"{target}/totals"

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(F.upper(F.trim("local")).alias("location"),
                                 F.to_date("sale_time").alias("sale_date"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum("cantidad").alias("units"),
                        F.sum("total_neto").alias("net"))
                   .withColumn("batch_id", F.lit(batch_id)))
        TB.write_partitions(partial, partials_path, ["batch_id"])
        months = partial.select(F.trunc("sale_date", "month").alias("month")).distinct()
        stored = batch.sparkSession.read.parquet(partials_path).withColumn("month", F.trunc("sale_date", "month"))
        totals = (stored.join(months, "month", "left_semi")
                  .groupBy("month", "location", "sale_date")
                  .agg(F.sum("rows").alias("rows"), F.sum("units").alias("units"),
                       F.sum("net").cast("decimal(28,2)").alias("net")))
        TB.write_partitions(totals, totals_path, ["month"])

    _run(stream, merge, checkpoint)


def stream_new_complaints(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append each complaint id once: the first arrival, never a later repeat."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        TB.insert_new(D.first_complaints(batch), target, ["entity_id"])

    _run(stream, merge, checkpoint)


def stream_sessions(stream: DataFrame, gap_minutes: int = 30, lateness: str = "1 hour") -> DataFrame:
    """Streaming sessions (see ``vitrina.operators.sessions``): closed sessions are emitted once the watermark passes them."""
    gap = f"{gap_minutes} minutes 1 microsecond"
    return (stream.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .withWatermark("ts", lateness)
            .dropDuplicatesWithinWatermark(["event_id"])
            .groupBy("user_id", F.session_window("ts", gap).alias("s"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("event_type") == "purchase", 1)).alias("n_purchases")))
