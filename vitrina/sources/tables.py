"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions.periods import on_days


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    ddl = schemas.TABLES[name]
    return spark.read.schema(" ".join(ddl.split())).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table_range(spark: SparkSession, folder: str, name: str, col: str, start: dt.date | str,
                     end: dt.date | str | None = None) -> DataFrame:
    """Rows of a table on the days ``start``..``end`` of ``col``, or on the single day ``start``.

    A timestamp column is filtered as the half-open range [start, end + 1 day)
    and a date column by its bounds, so the Parquet scan skips other row groups.
    """
    df = read_table(spark, folder, name)
    lo = F.lit(start).cast("date")
    hi = F.lit(end if end is not None else start).cast("date")
    if dict(df.dtypes)[col].startswith("timestamp"):
        return df.filter(on_days(col, lo, hi))
    return df.filter(F.col(col).between(lo, hi))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).order_rows``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
