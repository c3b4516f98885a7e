"""Corpus-wide totals for the keys of each shard of documents, exchanged as packed blocks.

Counting every word pair or shingle of a corpus moves more rows than any other
step.  Here each shard of documents first adds up its own keys, then sends them
bucket by bucket as sorted binary blocks; a bucket adds the blocks of all shards
and answers each one with the totals in the same order.  Spark partitions,
shuffles and retries the work; a row stands for thousands of keys, and a key
that fills a third of the corpus is one number per shard.

A block keeps the low bytes of each key.  Keys of one bucket that agree in them
count as one: with six bytes and a million keys in a bucket that meets one key in 300 million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 6 << 20
REQUEST = "shard long, bucket long, keys binary, counts binary"
REPLY = "shard long, bucket long, totals binary, first_seen long"


def shard_count(docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES) -> int:
    """How many shards give each about ``shard_bytes`` of text; it grows with the corpus."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long") + 64)).first()[0] or 0
    return int(size // shard_bytes) + 1


def tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of each one's weights, and where each input key stands among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    fresh = np.ones(len(ranked), dtype=bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(keys), dtype=np.int32)
    place[order] = np.cumsum(fresh, dtype=np.int32) - 1
    sums = np.bincount(place, weights=weights, minlength=int(fresh.sum())).astype(np.int32)
    return ranked[fresh], sums, place


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys start among sorted keys; buckets are equal ranges of the key's top 32 bits."""
    edges = (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets)
    return np.concatenate((np.searchsorted(keys, edges[:-1] << np.uint64(32)), [len(keys)]))


def requests(shard: int, keys: np.ndarray, counts: np.ndarray, buckets: int, width: int | np.ndarray) -> pa.Table:
    """One row per bucket that holds keys of this shard; ``width`` is the number of bytes kept of a key, or one per bucket."""
    cuts = _cuts(keys, buckets)
    used = np.flatnonzero(np.diff(cuts))
    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)
    widths = np.broadcast_to(width, buckets)
    return pa.table({
        "shard": pa.array(np.full(len(used), shard), pa.int64()),
        "bucket": pa.array(used, pa.int64()),
        "keys": pa.array([low[cuts[b]:cuts[b + 1], :widths[b]].tobytes() for b in used], pa.binary()),
        "counts": pa.array([counts[cuts[b]:cuts[b + 1]].astype("<i4").tobytes() for b in used], pa.binary())})


def _answer(table: pa.Table) -> pa.Table:
    """Adds up one bucket's blocks and answers each."""
    counts = [np.frombuffer(c, dtype="<i4") for c in table["counts"].to_pylist()]
    sizes = [len(c) for c in counts]
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint8).reshape(sum(sizes), -1)
    wide = np.zeros((len(keys), 8), dtype=np.uint8)
    wide[:, :keys.shape[1]] = keys
    distinct, sums, place = tally(wide.view("<u8").ravel(), np.concatenate(counts))
    totals = np.split(sums[place].astype("<i4"), np.cumsum(sizes)[:-1])
    seen = np.zeros(len(sizes), dtype=np.int64)
    seen[0] = int(((sums > 0) & (distinct % np.uint64(2) == 1)).sum())
    return pa.table({"shard": table["shard"], "bucket": table["bucket"],
                     "totals": pa.array([t.tobytes() for t in totals], pa.binary()), "first_seen": pa.array(seen)})


def answered(asked: DataFrame) -> DataFrame:
    """Replies to the requests: totals over all shards; ``first_seen`` adds up to the number of odd keys with a total above 0."""
    return asked.groupBy("bucket").applyInArrow(_answer, REPLY)


def totals_of(replies: pa.Table) -> np.ndarray:
    """The totals of one shard's sorted keys, from all its replies."""
    if not replies.num_rows:
        return np.zeros(0, dtype=np.int32)
    parts = replies["totals"].to_pylist()
    return np.concatenate([np.frombuffer(parts[i], dtype="<i4") for i in np.argsort(replies["bucket"].to_numpy())])
