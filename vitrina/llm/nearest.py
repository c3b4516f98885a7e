"""Finds nearest vectors with an adaptive scan over their dimensions.

Vectors are kept in lists around centroids that a bounded sample fits.  A query
visits its nearest lists.  Within a list, randomly rotated vectors are read in
blocks of dimensions: after each block, the distance so far estimates the whole
one, and a candidate that a hypothesis test finds too far is abandoned.
Those that remain are measured exactly on the original vectors.

Lists hold every vector.  A list beyond LIST_ROWS is split, and its queries visit all parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Centroids are fitted on at most so many vectors, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
ROWS_PER_LIST = 1000
MOST_LISTS = 2048
LIST_ROWS = 20_000
#: Share of the lists that a query visits, besides one more; vectors with little structure need most of them for a recall over 0.9.
PROBED_SHARE = 0.75
DIMENSIONS = 16
#: How many standard errors a partial distance must lie beyond the bound.
DOUBT = 2.1
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of each id; of repeated ids the smallest vector counts.

    Left out are NULL ids and vectors, NULL or non-finite components, zero vectors
    and those whose length is not the most common one.
    """
    value = F.col(vector_column).cast("array<double>")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull()))
    rows = rows.filter(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                       & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (size.n if size else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def _centroids(rows: DataFrame) -> np.ndarray:
    """Lloyd's k-means on the sample; the number of lists follows the number of vectors."""
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        return np.zeros((1, 1))
    data = np.stack(sample["vector"].to_numpy())
    centres = data[:max(1, min(count // ROWS_PER_LIST, MOST_LISTS, len(data)))].copy()
    for _ in range(8):
        nearest = _squares(data, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(sizes)
        centres[used] = np.add.reduceat(data[order], (np.cumsum(sizes) - sizes)[used]) / sizes[used, None]
    return centres


def scan_list(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, turned: np.ndarray,
              turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k nearest vectors of one list (``turned``: rotated, one row per dimension)."""
    alive = np.flatnonzero(ids != own_id)
    first = alive[:4 * k]
    near = np.sort(((vectors[first] - query) ** 2).sum(axis=1))
    if len(alive) > len(first):
        bound, size = near[k - 1] * (1 + 1e-9), len(turned)
        rotated, total = query @ turn, np.zeros(len(alive))
        for start in range(0, size, DIMENSIONS):
            block = turned[start:start + DIMENSIONS, alive] - rotated[start:start + DIMENSIONS, None]
            total = total + (block * block).sum(axis=0)
            seen = min(start + DIMENSIONS, size)
            limit = bound * (1 + DOUBT / np.sqrt(seen)) ** 2 * seen / size if seen < size else bound * (1 + 1e-6)
            keep = total <= limit
            alive, total = alive[keep], total[keep]
        alive = np.union1d(alive, first)
    exact = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[alive], exact))[:k]
    return ids[alive][best], exact[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                    vector_column: str = "embedding", probes: float = PROBED_SHARE) -> DataFrame:
    """The k nearest other vectors found for each query vector: query_id, rank (from 1), vec_id and score.

    ``is_query`` is an expression over ``id``; score is the Euclidean distance in
    double precision; ties go to the smaller id.  Fewer than k other vectors give
    fewer rows.  ``usable_vectors`` says what takes part; other columns are ignored.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    centres = _centroids(rows)
    turn = np.linalg.qr(np.random.default_rng(7).standard_normal((centres.shape[1],) * 2))[0]

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                lists = _squares(_matrix(batch.column("vector")), centres).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists)], ["id", "vector", "list"])

    listed = rows.mapInArrow(assign, "id long, vector array<double>, list long")
    sizes = np.zeros(len(centres), dtype=np.int64)
    for row in listed.groupBy("list").agg(F.count("*").alias("n")).collect():  # one row per centroid
        sizes[row.list] = row.n
    parts = np.maximum(-(-sizes // LIST_ROWS), 1)

    def visit(batches):
        """One row per query, list and part of the list: the nearest lists, and more until they hold enough vectors."""
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(_squares(_matrix(batch.column("vector")), centres), axis=1)
            held = np.cumsum(sizes[order], axis=1) - sizes[order]
            query, place = np.nonzero((np.arange(len(centres)) < probes * len(centres) + 1) | (held <= 5 * k))
            lists = order[query, place]
            many = parts[lists]
            part = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
            rows = pa.array(np.repeat(query, many))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("vector").take(rows), pa.array(
                np.repeat(lists, many)), pa.array(part)], ["query_id", "query", "list", "part"])

    def search(table: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if table.num_rows and queries.num_rows:
            table = table.sort_by("id")
            ids, data = table["id"].to_numpy(), _matrix(table["vector"])
            turned = np.ascontiguousarray((data @ turn).T)
            for own, query in zip(queries["query_id"].to_pylist(), _matrix(queries["query"])):
                near, score = scan_list(query, own, ids, data, turned, turn, k)
                found.append((np.full(len(near), own), near, score))
        columns = zip(*found) if found else ([np.zeros(0, t)] for t in (np.int64, np.int64, np.float64))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns))))

    split = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), (F.col("list") + 1).cast("int"))
    listed = listed.withColumn("part", F.pmod(F.xxhash64("id"), split).cast("long"))
    visits = rows.filter(is_query).mapInArrow(visit, "query_id long, query array<double>, list long, part long")
    found = listed.groupBy("list", "part").cogroup(visits.groupBy("list", "part")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
