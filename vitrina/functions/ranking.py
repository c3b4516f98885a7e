"""Top-k and ranking helpers that stay distributed.

``top_k`` uses ``orderBy().limit()`` so Spark plans a per-partition top-k
followed by a small merge (TakeOrderedAndProject); the rank is numbered only
over the k surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` over the whole frame, numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per(df: DataFrame, by: list[str], order: list[Column], k: int,
              rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group, numbered 1..k; Spark pushes the limit below the shuffle."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def first_distinct(df: DataFrame, order: list[Column], label: str, k: int,
                   pool: int | None = None, rank_col: str = "rank") -> DataFrame:
    """From the best ``pool`` rows, keep the best row per ``label``, then the first k.

    Used where several colours of one model would otherwise fill a short list.
    """
    head = df.orderBy(*order).limit(pool) if pool else df
    best = head.withColumn("_n", F.row_number().over(Window.partitionBy(label).orderBy(*order)))
    best = best.filter("_n = 1").drop("_n")
    return top_k(best, order, k, rank_col)


def keep_latest(df: DataFrame, by: list[str], col: str | list[str]) -> DataFrame:
    """Rows whose ``col`` equals the greatest ``col`` of their group.

    With several columns the order is lexicographic: the greatest first
    column, then among those rows the greatest second, and so on.  The maxima
    come from a partial aggregate (one small row per group; a max over a
    struct for several columns) joined back on equality, so no group's rows
    are ever gathered into one task the way a window over the group would.
    """
    cols = [col] if isinstance(col, str) else list(col)
    if len(cols) == 1:
        latest = df.groupBy(*by).agg(F.max(cols[0]).alias(cols[0]))
    else:
        top = df.groupBy(*by).agg(F.max(F.struct(*cols)).alias("_top"))
        latest = top.select(*by, *[F.col(f"_top.{c}").alias(c) for c in cols])
    return df.join(latest, [*by, *cols], "left_semi")

