"""Finds texts whose word-shingle sets overlap by a Jaccard similarity of at least 3/4, with signature trees.

1. Equal texts are one class.  ``vitrina.llm.tallies`` tells how many classes
   hold each shingle; a class that shares fewer than 3/4 of its shingles with
   others has no link and stops here, which is most of a corpus.
2. Linked sets must share one of their rarest quarter of shingles (plus one).
   Connecting classes over those keys gives families that no link leaves.
3. Each family's sets go into a signature tree: a node holds the OR of its
   members' token bitmaps and their range of sizes.  Node pairs are visited
   together from the root down and dropped when the greatest possible overlap is
   too small or when all their members are already connected; pairs that reach
   the leaves are compared exactly.

Families beyond CELL_SETS classes are split in cells, and each pair of cells is
searched, so no task gathers a whole family.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm import tallies
from vitrina.llm.components import connected
from vitrina.llm.storage import written
from vitrina.llm.words import shingle_sets, word_keys

WIDTH = 5
KEY_BYTES = 5
CELL_SETS = 6000
FANOUT = 8
NO_ID = -(1 << 63)
SETS = "class long, n_shingles long, keys binary, prefix array<long>"


def _link_sizes(size: np.ndarray) -> np.ndarray:
    """The least overlap that a set of this size needs with any linked set: 3/4 of its size, rounded up."""
    return (3 * size + 3) // 4


def text_hash() -> Column:
    """The hash that names a row's text; NULL counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_classes(docs: DataFrame) -> DataFrame:
    """One row per different text: its class (a 64-bit hash) and one document that holds it."""
    return docs.groupBy("class").agg(F.max("class").alias("held"), F.min("doc_id").alias("doc_id")).drop("class")


def shared_sets(docs: DataFrame) -> DataFrame:
    """Per class its set size and, if it may link at all, its shingles, rarest first, and the keys a link must share."""
    shards = tallies.shard_count(docs)
    buckets = 2 * shards
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    holders = text_classes(docs).select(shard, "held", "doc_id")
    docs = docs.select(shard, "class", "doc_id", "text")

    nothing = pa.table({"class": pa.array([], pa.int64()), "n_shingles": pa.array([], pa.int64()),
                        "keys": pa.array([], pa.binary()), "prefix": pa.array([], pa.list_(pa.int64()))})

    def sets(table: pa.Table, chosen: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of which this shard has the chosen document, their shingles and set sizes."""
        ids = np.stack([table[c].to_numpy() for c in ("class", "doc_id")], axis=1)
        wanted = set(map(tuple, np.stack([chosen[c].to_numpy() for c in ("held", "doc_id")], axis=1).tolist()))
        rows = []
        for i, key in enumerate(map(tuple, ids.tolist())):
            if key in wanted:
                wanted.remove(key)
                rows.append(i)
        rows = np.array(rows, dtype=np.int64)
        rows = rows[np.argsort(ids[rows, 0])]
        keys, sizes = shingle_sets(*word_keys(table["text"].take(pa.array(rows))), WIDTH)
        return ids[rows, 0], keys, sizes

    def ask(key: tuple, table: pa.Table, chosen: pa.Table) -> pa.Table:
        if not chosen.num_rows:  # this shard has copies only
            return tallies.requests(0, np.zeros(0, dtype=np.uint64), np.zeros(0), buckets, KEY_BYTES)
        distinct, counts, _ = tallies.tally(sets(table, chosen)[1])
        return tallies.requests(key[0].as_py(), distinct, counts, buckets, KEY_BYTES)

    def use(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not replies.num_rows:
            return nothing
        is_reply = pc.is_valid(replies["totals"])
        classes, keys, sizes = sets(table, replies.filter(pc.invert(is_reply)))
        holders_of = tallies.totals_of(replies.filter(is_reply))[tallies.tally(keys)[2]]
        stops = np.cumsum(sizes)
        running = np.concatenate(([0], np.cumsum(holders_of > 1)))
        shared = running[stops] - running[stops - sizes]
        blocks, prefixes = [], []
        for stop, size, n in zip(stops.tolist(), sizes.tolist(), shared.tolist()):
            if not size or n < _link_sizes(size):
                blocks.append(None)
                prefixes.append(None)
                continue
            own, common = keys[stop - size:stop], holders_of[stop - size:stop]
            rare = np.lexsort((own, common))[:size - _link_sizes(size) + 1]
            blocks.append(own.tobytes())
            prefixes.append(own[rare[common[rare] > 1]].astype(np.int64))
        return pa.table({"class": classes, "n_shingles": sizes.astype(np.int64), "keys": pa.array(blocks, pa.binary()),
                         "prefix": pa.array(prefixes, pa.list_(pa.int64()))})

    asked = docs.groupBy("shard").cogroup(holders.groupBy("shard")).applyInArrow(ask, tallies.REQUEST)
    replies = tallies.answered(asked).select("shard", "bucket", "totals", F.lit(None).cast("long").alias("held"),
                                                        F.lit(None).cast("long").alias("doc_id"))
    told = replies.unionByName(holders.select("shard", F.lit(None).cast("long").alias("bucket"),
                                              F.lit(None).cast("binary").alias("totals"), "held", "doc_id"))
    return docs.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(use, SETS)


class _Forest:
    """Connected members: each has the smallest member of its component as label."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, one: int, others: np.ndarray) -> None:
        labels = np.unique(np.append(self.label[others], self.label[one]))
        if len(labels) > 1:
            self.label[np.isin(self.label, labels[1:])] = labels[0]


def _linked(one: int, others: np.ndarray, keys: np.ndarray, stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Those of ``others`` whose exact Jaccard similarity with ``one`` is at least 3/4."""
    own = keys[stops[one] - sizes[one]:stops[one]]
    lengths = sizes[others]
    ends = np.cumsum(lengths)
    theirs = keys[np.arange(ends[-1]) + np.repeat(stops[others] - ends, lengths)]
    place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
    both = np.add.reduceat((own[place] == theirs).astype(np.int64), ends - lengths)
    return others[4 * both >= 3 * (len(own) + lengths - both)]


def search_tree(keys: np.ndarray, sizes: np.ndarray, side: np.ndarray | None = None) -> np.ndarray:
    """The component label of each set (the position of its first member), by dual traversal of one signature tree.

    ``keys`` holds the sorted sets one after another.  With ``side``, only links
    between sets of different sides are sought.
    """
    count, stops = len(sizes), np.cumsum(sizes)
    forest = _Forest(count)
    waiting = np.arange(count)
    for _ in range(4):  # large groups of near copies connect through a few hubs, which the tree then skips
        if side is not None or len(waiting) < 3:
            break
        near = _linked(int(waiting[0]), waiting[1:], keys, stops, sizes)
        forest.join(int(waiting[0]), near)
        waiting = np.setdiff1d(waiting[1:], near)
    bits = 1 << int(np.ceil(np.log2(max(64, 4 * int(np.median(sizes))))))
    marks = np.zeros((count, min(bits, 1 << 14) // 8), dtype=np.uint8)
    place = (keys % np.uint64(marks.shape[1] * 8)).astype(np.int64)
    np.bitwise_or.at(marks, (np.repeat(np.arange(count), sizes), place >> 3), (1 << (place & 7)).astype(np.uint8))
    marks = marks.view(np.uint64)
    order = np.lexsort((keys[stops - sizes], forest.label))
    folded = sizes - np.bitwise_count(marks).sum(axis=1)  # tokens that share a bit with another one
    levels = [(marks[order], sizes[order], sizes[order], folded[order], order)]
    while len(levels[-1][0]) > 1:
        bitmap, low, high, extra, _ = levels[-1]
        cuts = np.arange(0, len(bitmap), FANOUT)
        levels.append((np.bitwise_or.reduceat(bitmap, cuts), np.minimum.reduceat(low, cuts),
                       np.maximum.reduceat(high, cuts), np.maximum.reduceat(extra, cuts), None))
    stack = [(len(levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > 20_000:
            stack += [(depth, a[i:i + 20_000], b[i:i + 20_000]) for i in range(0, len(a), 20_000)]
            continue
        bitmap, low, high, extra, _ = levels[depth]
        most = np.bitwise_count(bitmap[a] & bitmap[b]).sum(axis=1) + np.minimum(extra[a], extra[b])
        keep = (7 * most >= 3 * (low[a] + low[b])) & (4 * high[a] >= 3 * low[b]) & (4 * high[b] >= 3 * low[a])
        span = FANOUT ** depth
        first, last = np.minimum.reduceat(forest.label[order], np.arange(0, count, span)), \
            np.maximum.reduceat(forest.label[order], np.arange(0, count, span))
        keep &= (first[a] != last[b]) | (last[a] != first[b])
        a, b = a[keep], b[keep]
        if depth:
            steps = np.arange(FANOUT)
            left = (a[:, None, None] * FANOUT + steps[None, :, None] + 0 * steps[None, None, :]).ravel()
            right = (b[:, None, None] * FANOUT + steps[None, None, :] + 0 * steps[None, :, None]).ravel()
            real = (left <= right) & (right < len(levels[depth - 1][0]))
            if depth == 1:
                real &= left < right
            if real.any():
                stack.append((depth - 1, left[real], right[real]))
            continue
        one, other = order[a], order[b]
        if side is not None:
            across = side[one] != side[other]
            one, other = one[across], other[across]
        for x in np.unique(one).tolist():
            ys = other[one == x]
            ys = ys[forest.label[ys] != forest.label[x]]
            if len(ys):
                forest.join(x, _linked(x, ys, keys, stops, sizes))
    return forest.label


def _cell_links(table: pa.Table) -> pa.Table:
    """Edges from each class to the first class of its component, family by family."""
    family, classes = table["family"].to_numpy(), table["class"].to_numpy()
    cell = table["cell"].to_numpy()
    blocks = table["keys"].to_pylist()
    order = np.lexsort((classes, family))
    ends = np.flatnonzero(np.append(family[order][1:] != family[order][:-1], True)) + 1
    left, right, start = [], [], 0
    for end in ends.tolist():
        rows = order[start:end]
        start = end
        if len(rows) == 1:
            continue
        sets = [np.frombuffer(blocks[i], dtype=np.uint64) for i in rows]
        sides = cell[rows] if len(np.unique(cell[rows])) > 1 else None
        label = search_tree(np.concatenate(sets), np.array([len(s) for s in sets]), sides)
        moved = label != np.arange(len(rows))
        left.append(classes[rows][moved])
        right.append(classes[rows][label[moved]])
    none = [np.zeros(0, dtype=np.int64)]
    return pa.table({"a": np.concatenate(left + none), "b": np.concatenate(right + none)})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups texts that are linked, directly or over others, by a shingle similarity of 3/4 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id of the group (the document's own without links), and two hashes
    for callers that choose among rows: text_hash of the text, group_hash of the
    group (NULL for a text without words).  Words are
    split at white space, A-Z lower-cased, five words to a shingle; a shorter text
    is one shingle.  NULL and empty texts have none and link with nothing.  Rows
    that repeat a doc_id are documents of their own; a NULL doc_id never names a
    group unless all its members lack one.  Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.select("doc_id", "text", text_hash().alias("class"))
    sets = written(shared_sets(docs), "shingle-sets")
    loose = sets.filter("keys IS NOT NULL")
    rare = loose.select("class", F.explode("prefix").alias("key"))
    hubs = rare.groupBy("key").agg(F.min("class").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    near = rare.join(hubs, "key").filter("class != hub").select(F.col("class").alias("a"), F.col("hub").alias("b"))
    families = written(connected(near.distinct(), "families"), "families")
    members = loose.join(families.withColumnRenamed("id", "class"), "class").select(
        F.col("component").alias("family"), "class", "keys")
    cells = families.groupBy(F.col("component").alias("family")).agg(
        F.ceil(F.count("*") / CELL_SETS).cast("int").alias("cells"))
    members = members.join(cells, "family").withColumn("cell", F.pmod(F.xxhash64("class"), F.col("cells")).cast("int"))
    # small families share tasks; of a large one, each pair of cells is a task of its own
    spread = F.when(F.col("cells") == 1, F.array(F.pmod(F.xxhash64("family"), F.lit(1024)))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("cells") - 1),
                    lambda other: F.xxhash64("family", F.least("cell", other), F.greatest("cell", other))))
    links = (members.withColumn("task", F.explode(spread)).select("task", "family", "cell", "class", "keys")
             .groupBy("task").applyInArrow(lambda table: _cell_links(table), "a long, b long"))
    groups = connected(links, "links")
    named = docs.select("doc_id", "class").join(sets.select("class", "n_shingles"), "class")
    named = named.join(groups.withColumnRenamed("id", "class"), "class", "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")))
    first = named.filter("group IS NOT NULL").groupBy("group").agg(
        F.min(F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).alias("component_id"))
    real = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return named.join(first, "group", "left").select(
        real.alias("doc_id"), "n_shingles",
        F.when(F.col("group").isNull(), real).otherwise(F.col("component_id")).alias("component_id"),
        F.col("class").alias("text_hash"), F.col("group").alias("group_hash"))
