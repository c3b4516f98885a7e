"""Names the language of texts by the nearest centroid of byte n-gram vectors.

A text is a vector of hashed two- and three-byte n-grams, weighted by TF-IDF and
normalised.  Each language has several centroids, found by clustering a bounded
sample of its texts, so that prose, tables and noisy text need not share one.
The nearest centroid by cosine names the language; a text farther away than
nearly all training texts of that centroid counts as rejected, and its score is halved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import each_batch
from vitrina.llm.words import text_buffers

SIZE = 1 << 12
#: Centroids are fitted on at most so many texts of each language, chosen by a hash of their ids.
SAMPLE_TEXTS = 1500
#: The sample is chosen in so many equal parts of each language, as one language may hold most texts.
SAMPLE_PARTS = 30
CENTROIDS = 4
UNDETERMINED = "und"
GUESSES = "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"


def _lowered(raw: np.ndarray) -> np.ndarray:
    """Lower-cases ASCII and accented Latin letters; digits and signs become spaces."""
    out = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint32)
    out[(out < 97) | ((out > 122) & (out < 128))] = 32
    accented = np.flatnonzero((raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[:-1] == 0xC3)) + 1
    out[accented] += 32
    return out


def _counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed n-gram occurs in each text."""
    raw, starts = text_buffers(texts)
    out = np.zeros((len(starts) - 1, SIZE), dtype=np.float32)
    if not len(raw):
        return out
    letters = np.concatenate((_lowered(raw), np.full(2, 32, dtype=np.uint32)))
    pair = letters[:-2] * 131 + letters[1:-1]
    keys = [(code * np.uint32(0x9E3779B1)) >> np.uint32(20) for code in (pair, pair * np.uint32(137) + letters[2:] + np.uint32(7))]
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        for width, key in zip((1, 2), keys):
            if b - a > width:
                out[i] += np.bincount(key[a:b - width], minlength=SIZE)
    return out


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _small(texts: pa.Array, rows: int = 256) -> list[pa.Array]:
    return [texts.slice(i, rows) for i in range(0, len(texts), rows)]


def _rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed n-gram over all texts."""
    def seen(batches):
        total, n = np.zeros(SIZE, dtype=np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for part in _small(batch.column("text")):
                total += (_counts(part) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1)), pa.array(np.append(total, n))], ["place", "n"])

    rows = texts.select("text").mapInArrow(seen, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(SIZE + 1)
    for row in rows:
        total[row.place] = row.n
    return np.log((1 + total[SIZE]) / (1 + total[:SIZE])).astype(np.float32) + np.float32(0.1)


def _clusters(rarity: np.ndarray):
    """Centroids of one language's sample (spherical k-means), each with the cosine that 99 % of its texts exceed."""
    def fit(table: pa.Table) -> pa.Table:
        order = np.argsort(table["turn"].to_numpy())
        texts = table["text"].combine_chunks().take(pa.array(order))
        vectors = np.concatenate([_vectors(_counts(part), rarity) for part in _small(texts)])
        centres = vectors[np.linspace(0, len(vectors) - 1, min(CENTROIDS, len(vectors))).astype(int)]
        for _ in range(12):
            nearest = (vectors @ centres.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
        near = vectors @ centres.T
        nearest = near.argmax(axis=1)
        limits = [float(np.quantile(near[nearest == k, k], 0.01)) if (nearest == k).any() else 1.0 for k in range(len(centres))]
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(centres), pa.string()),
                         "centre": pa.array([c.astype("<f4").tobytes() for c in centres], pa.binary()), "limit": limits})
    return fit


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of each text, learned from the non-NULL ``lang`` of texts for which ``held_out`` is false.

    Returns doc_id, held_out, lang_pred (``und`` for a NULL text or one without
    letters, or if nothing could be learned), score from 0 to 1 and rejected.
    Very short texts are matched like others; repeated rows agree; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = docs.filter("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL")
    rarity = _rarity(known)
    turn = F.xxhash64("doc_id", F.octet_length("text")).alias("turn")
    part = Window.partitionBy("lang", F.pmod("turn", F.lit(SAMPLE_PARTS))).orderBy("turn")
    chosen = (known.select("lang", turn).withColumn("place", F.row_number().over(part))
              .filter(F.col("place") <= SAMPLE_TEXTS // SAMPLE_PARTS).select("lang", "turn").distinct())  # SAMPLE_TEXTS per language
    sample = (known.select("lang", turn, "text").join(F.broadcast(chosen), ["lang", "turn"])
              .groupBy("lang", "turn").agg(F.min("text").alias("text")))
    rows = sample.groupBy("lang").applyInArrow(_clusters(rarity), "lang string, centre binary, limit double").collect()
    rows = sorted(rows, key=lambda r: (r.lang, bytes(r.centre)))
    names = np.array([r.lang for r in rows], dtype=object)
    centres = np.stack([np.frombuffer(r.centre, dtype="<f4") for r in rows]) if rows else np.zeros((0, SIZE), np.float32)
    limits = np.array([r["limit"] for r in rows])

    def guess(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        near = np.concatenate([_vectors(_counts(part), rarity) @ centres.T for part in _small(texts)])
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]) & (len(names) > 0)
        best = near.argmax(axis=1) if len(names) else np.zeros(len(texts), dtype=int)
        top = near[np.arange(len(texts)), best] if len(names) else np.zeros(len(texts))
        rejected = ~lettered | (top < (limits[best] if len(names) else 1.0))
        score = np.where(lettered, np.clip(top, 0, 1) * np.where(rejected, 0.5, 1.0), 0.0)
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("held_out"),
            pa.array([names[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)], pa.string()),
            pa.array(score.astype(np.float64)), pa.array(rejected)], ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(each_batch(guess, "text"), GUESSES)
