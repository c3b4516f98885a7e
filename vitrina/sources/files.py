"""File sources and raw archives: order documents, CSV lookups and saved export pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrina import schemas


#: The last date in a file's path, as in ``orders_20250131_0900.json.gz`` or ``month=2025-01-01/part-0.json.gz``.
DATE_IN_PATH = r".*[=_](\d{4}-?\d{2}-?\d{2})[/_.]"


def read_order_docs(spark: SparkSession, path: str, fmt: str = "json", start: str | None = None, end: str | None = None,
                    file_days: tuple[Column | str, Column | str] | None = None) -> DataFrame:
    """Order documents from newline JSON (plain or gzipped; blank lines skipped) or Parquet.

    The declared schema is always applied.  With ``start``/``end`` (yyyy-MM-dd)
    documents are kept when their creation date falls in [start, end].  With
    ``file_days``, files whose path names a day outside of them are not opened;
    files without a date are read.
    """
    ddl = " ".join(schemas.ORDER_DOCS.split())
    if fmt == "json":
        docs = spark.read.schema(ddl).option("mode", "PERMISSIVE").json(path)
        docs = docs.filter(F.col("entity_id").isNotNull() | F.col("increment_id").isNotNull())
    else:
        docs = spark.read.schema(ddl).parquet(path)
    if file_days:
        named = F.try_to_date(F.replace(F.regexp_extract("_metadata.file_path", DATE_IN_PATH, 1), F.lit("-")), "yyyyMMdd")
        first, last = (day if isinstance(day, Column) else F.lit(day).cast("date") for day in file_days)
        docs = docs.filter(F.coalesce(named.between(first, last), F.lit(True)))
    docs = docs.select(*StructType.fromDDL(ddl).names)
    day = F.try_to_date(F.substring("created_at", 1, 10), "yyyy-MM-dd")
    if start:
        docs = docs.filter(day >= F.lit(start).cast("date"))
    if end:
        docs = docs.filter(day <= F.lit(end).cast("date"))
    return docs


def read_lookup(spark: SparkSession, path: str, required: list[str], sep: str | None = None,
                encoding: str = "UTF-8") -> DataFrame:
    """A CSV dimension read as text: BOM stripped, headers trimmed and lower-cased, row position kept.

    The separator is ``,`` unless given (``;`` files pass ``sep=";"``).  Missing
    required columns raise.  ``_pos`` keeps file order for first-row-wins rules.
    """
    raw = (spark.read.option("header", True).option("sep", sep or ",").option("encoding", encoding)
           .option("inferSchema", False).csv(path))
    renamed = raw.toDF(*[c.replace("﻿", "").strip().lower() for c in raw.columns])
    missing = [c for c in required if c.lower() not in renamed.columns]
    if missing:
        raise ValueError(f"lookup {path} lacks columns {missing}")
    return renamed.withColumn("_pos", F.monotonically_increasing_id())


def read_export_pages(spark: SparkSession, path: str, field: str, schema: str) -> DataFrame:
    """Records from saved API pages: each file is one JSON page holding a list under ``field``."""
    page = spark.read.schema(f"{field} array<struct<{schema}>>").option("multiLine", True).json(path)
    return page.select(F.inline(field))


def archive(df: DataFrame, path: str, fmt: str = "json", by: list[str] | None = None,
            compression: str = "gzip") -> None:
    """Raw copy of a batch as JSON lines or CSV, optionally partitioned (e.g. by site and report)."""
    if by:
        df = df.hint("rebalance", *by)  # few files per folder
    writer = df.write.mode("append").option("compression", compression)
    if by:
        writer = writer.partitionBy(*by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.json(path)
