"""Scores texts for toxicity by their maximum-scoring passages.

1. Words and word stems get log-odds between toxic and clean training texts,
   smoothed with a Dirichlet prior that follows their overall frequency and
   lowered by their uncertainty, so that a rare word needs more evidence.
2. A linear scan per text finds every maximal-scoring run of words, where other
   words cost a small amount each (Ruzzo and Tompa's algorithm).
3. A run's score is judged by the extreme-value distribution of the best score
   that clean text of the same length reaches by chance; the surprise of all
   runs together gives the probability, fitted on labelled texts not used for the log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import each_batch
from vitrina.llm.words import LETTERS_AND_DIGITS, word_keys

#: The classifier learns from at most so many labelled texts, chosen by a hash of their ids.
TRAINING_TEXTS = 30_000
STEM_BYTES = 5
PRIOR = 10.0
#: Standard errors taken off a word's log-odds, and what must remain.
CAUTION, LEAST_ODDS = 1.3, 0.5
#: The same for words that more clean than toxic texts hold: thousands are tried, and weak ones would add up in long texts.
MIXED_CAUTION, MIXED_LEAST_ODDS = 4.0, 2.0
STEP_COST = 0.2
SCORES = "doc_id long, held_out boolean, score double, passages array<struct<start:long,end:long,score:double>>"


@dataclass
class Model:
    keys: np.ndarray
    odds: np.ndarray
    decay: float = 1.0
    scale: float = 1e-3
    bias: float = -3.0
    slope: float = 1.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of whole words (odd) and of their stems (even), and words per text."""
    words, counts = word_keys(texts, LETTERS_AND_DIGITS)
    stems, _ = word_keys(texts, LETTERS_AND_DIGITS, STEM_BYTES)
    return words | np.uint64(1), stems & ~np.uint64(1), counts


def _word_odds(training: DataFrame) -> Model:
    """Log-odds of words and stems that several toxic texts hold, and a greater share of them than of all texts."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, stems, counts = _features(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(counts)), counts)
        keys, text = np.concatenate((words, stems)), np.concatenate((text, text))
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[:len(keys)]
        distinct, place = np.unique(keys[fresh], return_inverse=True)
        bad = np.bincount(place, toxic[text[fresh]], len(distinct))
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array(
            np.bincount(place, minlength=len(distinct)).astype(np.int64))], ["key", "bad", "n"])

    total = training.agg(F.sum("toxic").cast("double"), F.count("*").cast("double")).first()
    toxic, clean = total[0] or 0.0, total[1] - (total[0] or 0.0)
    rows = (training.mapInArrow(each_batch(count, "text"), "key long, bad long, n long").groupBy("key")
            .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
            .filter((F.col("bad") >= 3) & (F.col("bad") * (toxic + clean) > F.col("n") * toxic)).toPandas())
    bad, good = rows["bad"].to_numpy(float), (rows["n"] - rows["bad"]).to_numpy(float)
    prior = PRIOR * (bad + good) / max(toxic + clean, 1)
    caution = np.where(bad > good, CAUTION, MIXED_CAUTION)
    held = np.stack([bad + prior, good + prior])  # texts with the word and without, toxic and clean
    lacking = np.array([[toxic + PRIOR], [clean + PRIOR]]) - held
    odds = np.log(held[0] / lacking[0]) - np.log(held[1] / lacking[1]) - caution * np.sqrt((1 / held + 1 / lacking).sum(axis=0))
    keys, use = rows["key"].to_numpy(np.int64).view(np.uint64), odds > np.where(bad > good, LEAST_ODDS, MIXED_LEAST_ODDS)
    order = np.argsort(keys[use])
    return Model(keys[use][order], odds[use][order])


def _scored(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and scores of telling words among all words of the texts, and words per text."""
    words, stems, counts = _features(texts)
    score = np.zeros(len(words))
    if len(model.keys):
        for keys in (words, stems):
            place = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
            score = np.maximum(score, np.where(model.keys[place] == keys, model.odds[place], 0.0))
    at = np.flatnonzero(score)
    return at, score[at], counts


def best_runs(at: list[int], score: list[float], cost: float = STEP_COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (start, end, score) of a text whose words at ``at`` score and others cost ``cost``.

    Each run keeps the running total before and after it, and the nearest earlier
    run with a lower total before; following these links takes linear time.  A
    new run either stands alone or swallows earlier ones that it can only improve on.
    """
    runs: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, gain in zip(at, score):
        begin, low = place, total - cost * (place - last - 1)
        total, last = low + gain, place
        lower = len(runs) - 1
        while lower >= 0 and runs[lower][2] >= low:
            lower = runs[lower][4]
        while lower >= 0 and runs[lower][3] < total:
            begin, _, low, _, further = runs[lower]
            del runs[lower:]
            lower = further
        runs.append((begin, place + 1, low, total, lower))
    return [(a, b, high - low) for a, b, low, high, _ in runs]


def _surprise(model: Model, words: int, runs: list[tuple[int, int, float]]) -> list[float]:
    """How far each run exceeds what clean text of this length reaches by chance, in natural-log units; 0 if it doesn't."""
    chance = float(np.log1p(model.scale * words))
    return [max(0.0, model.decay * score - chance) for _, _, score in runs]


def _runs(model: Model, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    at, score, counts = _scored(model, texts)
    ends = np.cumsum(counts)
    cuts = np.searchsorted(at, np.concatenate(([0], ends)))
    return counts, [best_runs((at[a:b] - begin).tolist(), score[a:b].tolist()) if b > a else []
                    for a, b, begin in zip(cuts[:-1].tolist(), cuts[1:].tolist(), (ends - counts).tolist())]


def _calibrated(model: Model, texts: DataFrame) -> Model:
    """Fits the chance distribution on clean texts, then the probability of the label given the surprise."""
    def best(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, runs = _runs(model, batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(counts.astype(np.int64)), pa.array(
            [[r[2] for r in own] for own in runs], pa.list_(pa.float64()))], ["toxic", "words", "runs"])

    rows = texts.mapInArrow(each_batch(best, "text"), "toxic int, words long, runs array<double>").collect()
    clean = [r for r in rows if not r.toxic]
    tops = np.array([max(r.runs, default=0.0) for r in clean])
    above = tops[tops > 0]
    if len(above) > 1:  # excesses over a low bar fall off exponentially; their mean gives the decay
        model.decay = float(np.clip(1 / max(above.mean(), 0.1), 0.05, 3.0))
    model.scale = float((len(above) + 0.5) / max(sum(r.words for r in clean), 1))
    x = np.log1p([sum(_surprise(model, r.words, [(0, 0, s) for s in r.runs])) for r in rows])
    y = np.array([r.toxic for r in rows], dtype=float)
    weights = np.array([-3.0, 1.0])
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(25 if len(x) else 0):  # Newton steps of a ridge-regularised logistic fit
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - 0.1 * (weights - [-3.0, 1.0])
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    model.bias, model.slope = float(weights[0]), float(max(weights[1], 0.01))
    return model


def train(docs: DataFrame, labels: DataFrame, held_out: Column) -> Model:
    """Fits the model on labelled texts for which ``held_out`` is false."""
    chosen = (labels.filter(~held_out & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).withColumn("turn", F.xxhash64("doc_id"))
              .orderBy("turn", "doc_id").limit(TRAINING_TEXTS))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most TRAINING_TEXTS rows
             .select("text", "toxic", (F.pmod("turn", F.lit(4)) == 0).alias("second")))
    return _calibrated(_word_odds(texts.filter("NOT second")), texts.filter("second"))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The probability that each text is labelled toxic, and its passages that raise it.

    ``labels`` holds doc_id and toxic (0 or 1); ``held_out``, an expression over
    doc_id, keeps labels out of training.  Passages are runs of words that score more
    than chance explains, counted from 0, end exclusive.  NULL and empty texts score like texts without telling words;
    repeated rows score alike; of repeated labels the greatest counts; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held_out = F.coalesce(held_out, F.lit(False))
    return score_texts(train(docs, labels, held_out), docs.withColumn("held_out", held_out))


def score_texts(model: Model, docs: DataFrame) -> DataFrame:
    """Scores doc_id, text and held_out (passed on) with a fitted model; see ``score_toxicity``."""
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, runs = _runs(model, batch.column("text"))
        excess = [_surprise(model, n, own) for n, own in zip(counts.tolist(), runs)]
        surprise = np.log1p([sum(own) for own in excess])
        passages = [[{"start": a, "end": b, "score": s} for (a, b, s), more in zip(own, beyond) if more > 0]
                    for own, beyond in zip(runs, excess)]
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("held_out"),
            pa.array(1 / (1 + np.exp(-model.bias - model.slope * surprise))),
            pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))],
            ["doc_id", "held_out", "score", "passages"])

    return docs.select("doc_id", "text", "held_out").mapInArrow(each_batch(score, "text"), SCORES)
