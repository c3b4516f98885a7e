"""Scores texts with an interpolated word-pair model (deleted interpolation).

A token's probability mixes three maximum-likelihood estimates: the word after
its predecessor, the word alone, and a uniform share.  The weights depend on how
often the predecessor occurs, in doubling steps, and are learned by
expectation-maximisation: each training token is scored with its own occurrence
taken out of the counts, so the weights are fitted on held-out counts of the whole corpus.

Counts cover all training texts.  They reach the documents through
``vitrina.llm.tallies``; no vocabulary is broadcast or collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm import tallies
from vitrina.llm.storage import each_batch, written
from vitrina.llm.words import mix, word_keys

#: Bytes kept of the keys of words and of pairs; a pair count may be wrong once in millions.
WORD_BYTES, PAIR_BYTES = 6, 5
#: Larger shards repeat fewer word pairs between them, so less is exchanged.
SHARD_BYTES = 10 << 20
END = np.uint64(0xE17D)
COUNTS = "doc_id long, held_out boolean, word_counts binary, pair_counts binary, vocabulary long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")
#: Context counts fall into one class per power of two; probabilities into quarter powers for fitting.
CONTEXT_CLASSES = 40
STEPS = 4


def _token_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens (odd, in the upper half), then of all token pairs (even, in the lower half); tokens per text; which count as training.

    Each text ends with an end token, which is also the predecessor of its first token.
    """
    words, sizes = word_keys(table["text"])
    stops = np.cumsum(sizes + 1)
    tokens = np.full(int(stops[-1]), END)
    inner = np.ones(len(tokens), dtype=bool)
    inner[stops - 1] = False
    tokens[inner] = words
    before = np.concatenate(([END], tokens[:-1]))
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    odd, upper = np.uint64(1), np.uint64(1 << 63)
    training = np.repeat(~table["held_out"].to_numpy(zero_copy_only=False), sizes + 1)
    return np.concatenate((mix(tokens) | odd | upper, pairs & ~(odd | upper))), sizes + 1, np.concatenate((training, training))


def _packed(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Each text's share of ``values`` as one binary value: all low bytes first, then the next ones, which compresses well."""
    data = values.astype("<i4").view(np.uint8).reshape(-1, 4)
    return pa.array([data[a:b].T.tobytes() for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())], pa.binary())


def _counts_in(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype=np.uint8).reshape(4, -1).T.copy().view("<i4").ravel() for b in column.to_pylist()]


def corpus_counts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per text, the training counts of each of its tokens and token pairs, in order."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    shards = tallies.shard_count(docs, shard_bytes=SHARD_BYTES)
    buckets = 4 * shards
    width = np.where(np.arange(buckets) < buckets // 2, PAIR_BYTES, WORD_BYTES)
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        keys, _, training = _token_keys(table)
        distinct, counts, _ = tallies.tally(keys, training)
        return tallies.requests(key[0].as_py(), distinct, counts, buckets, width)

    def use(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, sizes, _ = _token_keys(table)
        totals = tallies.totals_of(replies)[tallies.tally(keys)[2]]
        stops, half = np.cumsum(sizes), len(keys) // 2
        vocabulary = np.zeros(len(sizes), dtype=np.int64)
        vocabulary[0] = sum(replies["first_seen"].to_pylist())
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"],
                         "word_counts": _packed(totals[:half], stops), "pair_counts": _packed(totals[half:], stops),
                         "vocabulary": vocabulary})

    replies = tallies.answered(docs.groupBy("shard").applyInArrow(ask, tallies.REQUEST))
    return docs.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(use, COUNTS)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of tokens, of pairs and of predecessors in a batch, and where each text starts."""
    blocks = _counts_in(batch.column("word_counts"))
    words = np.concatenate(blocks).astype(np.float64)
    pairs = np.concatenate(_counts_in(batch.column("pair_counts"))).astype(np.float64)
    sizes = np.array([len(b) for b in blocks])
    starts = np.cumsum(sizes) - sizes
    contexts = np.empty_like(words)
    contexts[1:] = words[:-1]
    contexts[starts] = words[starts + sizes - 1]  # the end token's count
    return words, pairs, contexts, starts


def _context_class(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(contexts)[1], CONTEXT_CLASSES - 1)


def mixture_weights(counts: DataFrame, tokens: int, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Weights of (uniform, word, pair) per context class, fitted on counts without the scored token.

    The tokens are first added up in a grid of context class and rounded
    log-probabilities; its size does not depend on the corpus.
    """
    width = 64 * STEPS

    def grid(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, pairs, contexts, _ = _unpacked(batch)
        with np.errstate(divide="ignore", invalid="ignore"):
            alone = np.where(words > 1, np.log2((words - 1) / max(tokens - 1, 1)), -np.inf)
            after = np.where(pairs > 1, np.log2((pairs - 1) / (contexts - 1)), -np.inf)
        place = [np.where(np.isfinite(p), np.clip(np.rint(-p * STEPS), 0, width - 2), width - 1).astype(np.int64)
                 for p in (alone, after)]
        cells, n = np.unique((_context_class(contexts - 1) * width + place[0]) * width + place[1], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n.astype(np.int64))], ["cell", "n"])

    rows = (counts.filter(~F.col("held_out")).mapInArrow(each_batch(grid), "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    weights = np.tile([0.1, 0.4, 0.5], (CONTEXT_CLASSES, 1))
    if not rows:
        return weights
    cell, n = np.array([r.cell for r in rows]), np.array([r.n for r in rows], dtype=np.float64)
    kind = cell // (width * width)
    share = [np.where(p == width - 1, 0.0, 2.0 ** (-p / STEPS)) for p in ((cell // width) % width, cell % width)]
    estimates = np.stack([np.full(len(cell), 1 / (vocabulary + 1)), *share], axis=1)
    for _ in range(rounds):
        parts = weights[kind] * estimates
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(kind, parts[:, i], CONTEXT_CLASSES) for i in range(3)], axis=1) + [0.01, 0.01, 0.01]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of each text, learned from the texts for which ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word model) and score (the
    interpolated model).  A NULL or empty text is its end token alone; a NULL
    ``held_out`` counts as training; repeated rows are scored and counted each; other columns are ignored.
    """
    counts = written(corpus_counts(docs, held_out), "word-counts")
    totals = counts.agg(F.sum(F.when(~F.col("held_out"), F.octet_length("word_counts") / 4)).cast("long").alias("n"),
                        F.sum("vocabulary").alias("v")).first()
    tokens, vocabulary = totals.n or 0, totals.v or 0
    weights = mixture_weights(counts, tokens, vocabulary)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, pairs, contexts, starts = _unpacked(batch)
        mixed = weights[_context_class(contexts)]
        likely = (mixed[:, 0] / (vocabulary + 1) + mixed[:, 1] * words / max(tokens, 1)
                  + mixed[:, 2] * pairs / np.maximum(contexts, 1))
        base = np.log10((words + 1) / (tokens + vocabulary + 1))
        sizes = np.diff(np.append(starts, len(words)))
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("held_out"), pa.array(sizes.astype(np.int64)),
            pa.array(np.add.reduceat((words > 0).astype(np.int64), starts)), pa.array(np.full(len(sizes), tokens)),
            pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(likely), starts))], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                        ("score", pa.float64())])
    return counts.mapInArrow(each_batch(score), SCORES)
