"""Groups near copies with a forest of sorted MinHash signatures.

1. Each text's set of word shingles is sketched by the least values of many hash
   functions, four to a tree.  Equal sets stand as one.
2. Each tree sorts all signatures.  Sets with a long common prefix lie side by side,
   so a set is compared with its neighbours that share at least DEPTH values; where a
   region is crowded, the nearest ones share more, and so the depth adapts.  A run of
   equal signatures that is longer than the neighbourhood joins as a whole.
3. Neighbours whose signatures agree often enough form families.  Within a family the
   full sets are compared, and only confirmed links count.

Trees are dealt over tasks by ranges of their order, so a crowded region spreads over
many; sets at the border of two ranges are compared in a second, small step.  A pair
with a similarity of 0.85 is missed by all trees with a chance of 2 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.components import connected
from vitrina.llm.storage import each_batch, written
from vitrina.llm.words import mix, shingle_sets, word_keys

WIDTH = 5
#: Two sets are linked if the shingles they share are at least so many percent of all they have together.
PERCENT = 85
TREES = 12
#: How many signature values neighbours must share; a tree's signature has four.
DEPTH = 2
NEIGHBOURS = 32
#: Of all 48 signature values, a linked pair agrees in fewer than this with a chance of 2 in a million.
LEAST_EQUAL = 28
#: Links are first joined up in tasks of about so many.
TASK_LINKS = 1_000_000
#: A family with more sets is compared part by part, every part with every other.
PART_SETS = 4000
SIGNATURE = [f"tree_{i}" for i in range(TREES)]
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, " + ", ".join(f"{name} long" for name in SIGNATURE)
ORDERED = "tree int, place long, id long, " + ", ".join(f"{name} long" for name in SIGNATURE)


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys, sizes = shingle_sets(*word_keys(batch.column("text")), WIDTH)
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]

    def spread(values: np.ndarray) -> pa.Array:
        out = np.zeros(len(sizes), dtype=np.int64)
        out[filled] = values.view(np.int64)
        return pa.array(out)

    columns = [np.add.reduceat(mix(keys ^ np.uint64(salt)), starts) if len(starts) else np.zeros(0, np.uint64) for salt in (1, 2)]
    factors = mix(np.arange(1, 4 * TREES + 1, dtype=np.uint64)) | np.uint64(1)
    for tree in range(TREES):
        signature = np.zeros(len(starts), dtype=np.uint64)
        for factor in factors[4 * tree:4 * tree + 4] if len(starts) else ():
            signature = signature << np.uint64(16) | mix(np.minimum.reduceat(keys * factor, starts)) >> np.uint64(48)
        columns.append(signature)
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes.astype(np.int64)), *map(spread, columns)],
                                      ["doc_id", "n_shingles", "set_a", "set_b", *SIGNATURE])


def first_of_component(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``size`` positions over the edges."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[one], label[other])
        lower = label.copy()
        np.minimum.at(lower, label[one], least)
        np.minimum.at(lower, label[other], least)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _neighbour_links(tree: np.ndarray, place: np.ndarray, ids: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likely near copies among rows in tree order: pairs of each set and the first one of its component."""
    one, other = [], []
    place = place.view(np.uint64)
    for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
        prefix = (place[step:] ^ place[:-step]) >> np.uint64(64 - 16 * DEPTH)
        near = np.flatnonzero((tree[step:] == tree[:-step]) & (prefix == 0))
        if not len(near):
            break
        equal = np.zeros(len(near), dtype=np.uint8)
        for values in signatures.T:
            equal += values[near] == values[near + step]
        near = near[equal >= LEAST_EQUAL]
        one.append(near)
        other.append(near + step)
    if len(ids) > NEIGHBOURS:
        crowded = np.flatnonzero((place[NEIGHBOURS:] == place[:-NEIGHBOURS]) & (tree[NEIGHBOURS:] == tree[:-NEIGHBOURS]))
        one += [crowded, crowded]
        other += [crowded + 1, crowded + NEIGHBOURS]
    if not one:
        return ids[:0], ids[:0]
    label = first_of_component(len(ids), np.concatenate(one), np.concatenate(other))
    moved = np.flatnonzero(ids != ids[label])
    return ids[moved], ids[label[moved]]


def _columns(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    signatures = np.stack([table.column(name).to_numpy() for name in SIGNATURE], axis=1)
    return (*(table.column(name).to_numpy() for name in ("tree", "place", "id")), signatures.view(np.uint16))


def candidate_links(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids that connect all sets that lie close to each other in one of the sorted orders."""
    trees = sets.select(F.posexplode(F.array(*SIGNATURE)).alias("tree", "place"), "id", *SIGNATURE)
    order = ["tree", "place", "id"]
    ordered = trees.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id())

    def edges(a: np.ndarray, b: np.ndarray) -> list[pa.Array]:
        return [pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "border", "tree", "place", "id", *SIGNATURE]
        last, first = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            number = batch.column("range")[0].as_py()
            rows = pa.Table.from_batches([batch.drop_columns(["range"])])
            if first:
                yield _border_rows(rows.slice(0, NEIGHBOURS), number, names)
                first = False
            rows = pa.concat_tables([last, rows]).combine_chunks() if last else rows
            a, b = _neighbour_links(*_columns(rows))
            yield pa.RecordBatch.from_arrays(
                edges(a, b) + [pa.nulls(len(a), rows.schema.field(name).type) for name in names[3:]], names)
            last = rows.slice(max(rows.num_rows - NEIGHBOURS, 0))
        if last:
            yield _border_rows(last, number + 1, names)

    def compare_border(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in order])
        return pa.table(dict(zip(("a", "b"), _neighbour_links(*_columns(table)))))

    found = written(ordered.mapInArrow(compare, "a long, b long, border int, " + ORDERED), "signature-neighbours")
    across = (found.filter("border IS NOT NULL").select("border", *order, *SIGNATURE).groupBy("border")
              .applyInArrow(compare_border, "a long, b long"))
    return found.filter("border IS NULL").select("a", "b").unionByName(written(across, "border-neighbours"))


def _border_rows(rows: pa.Table, border: int, names: list[str]) -> pa.RecordBatch:
    """The first or last rows of a range, to be compared with those on the other side of its border."""
    rows = rows.combine_chunks()
    empty = pa.nulls(rows.num_rows, pa.int64())
    return pa.RecordBatch.from_arrays([empty, empty, pa.array(np.full(rows.num_rows, border, np.int32)),
                                       *(rows[name].combine_chunks() for name in names[3:])], names)


def groups_of(links: DataFrame, name: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all ids of the written links (a, b).

    Each task joins up its own links first.  Only where ids still have several
    smaller ones are the tasks' results joined step by step.
    """
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [np.stack([batch.column(end).to_numpy() for end in "ab"]) for batch in batches]
        ids, place = np.unique(np.concatenate(ends or [np.zeros((2, 0), np.int64)], axis=1), return_inverse=True)
        one, other = place.reshape(2, -1)
        label = first_of_component(len(ids), one, other)
        moved = label != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])

    links = written(links.coalesce(links.count() // TASK_LINKS + 1).mapInArrow(contract, "a long, b long"), name)
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    if not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 AND up > 0").isEmpty():
        return connected(links, name)
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def linked_sets(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The position of the first set of each set's group, comparing whole sets (``keys`` holds them one after another)."""
    codes = np.unique(keys, return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(codes.max(initial=0) + 1, dtype=bool)
    label, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            one = waiting.pop()
            fits = (100 * np.minimum(sizes[left], sizes[one]) >= PERCENT * np.maximum(sizes[left], sizes[one]))
            others = left[fits]
            if not len(others):
                continue
            mine = codes[starts[one]:starts[one] + sizes[one]]
            own[mine] = True
            ends = np.cumsum(sizes[others])
            theirs = codes[np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])]
            both = np.add.reduceat(own[theirs].astype(np.int64), ends - sizes[others])
            own[mine] = False
            near = others[100 * both >= PERCENT * (sizes[one] + sizes[others] - both)]
            label[near] = first
            waiting.extend(near.tolist())
            left = np.setdiff1d(left, near, assume_unique=True)
    return label


def _confirmed(table: pa.Table) -> pa.Table:
    """Links between the members of each family whose full sets are similar enough."""
    keys, sizes = shingle_sets(*word_keys(table["text"]), WIDTH)
    stops, ids, family = np.cumsum(sizes), table["id"].to_numpy(), table["family"].to_numpy()
    order = np.lexsort((ids, family))
    cuts = np.flatnonzero(np.diff(family[order])) + 1
    left, right = [ids[:0]], [ids[:0]]
    for rows in np.split(order, cuts):
        if len(rows) > 1:
            label = linked_sets(np.concatenate([keys[stops[i] - sizes[i]:stops[i]] for i in rows]), sizes[rows])
            moved = label != np.arange(len(rows))
            left.append(ids[rows][moved])
            right.append(ids[rows][label[moved]])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def confirmed_links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the truly linked members of each family (id, component)."""
    sizes = families.groupBy(F.col("component").alias("family")).agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("parts"))
    members = families.withColumnRenamed("component", "family").join(sizes, "family")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # small families share tasks; of a large one, every pair of parts is a task of its own
    small = families.count() // PART_SETS + 1
    tasks = F.when(F.col("parts") == 1, F.array(F.pmod(F.xxhash64("family"), F.lit(small)))).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0))),
        lambda other: F.xxhash64("family", F.least(part, other), F.greatest(part, other))))
    members = members.select("id", "family", tasks.alias("tasks")).hint("merge")  # they grow with the corpus: never broadcast
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(members, "id")
    return (texts.select(F.explode("tasks").alias("task"), "family", "id", "text").groupBy("task")
            .applyInArrow(lambda table: _confirmed(table), "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups texts whose sets of five-word shingles have a Jaccard similarity of 0.85 or more, directly or over others.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id of the group, its own without links) and ``kept``, whether the row is the one
    that stands for its group.  Words are split at white space, A-Z lower-cased; a text of
    fewer than five words is one shingle; NULL and empty texts have none and link with
    nothing.  Where rows repeat a doc_id, each takes the group of its own text, and texts
    with the same smallest doc_id count as linked.  A row without doc_id never names a
    group; if no row with its text has one, component_id is NULL.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(docs.mapInArrow(each_batch(_sketch, "text"), SKETCH), "sketches")
    sets = sketches.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), *[F.min(name).alias(name) for name in SIGNATURE]).filter("id IS NOT NULL")
    families = written(groups_of(candidate_links(sets), "signature-families"), "signature-families")
    links = written(confirmed_links(docs, families), "confirmed-copies")
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(sets.select("set_a", "set_b", "id"), ["set_a", "set_b"], "left")
    found = found.withColumn("id", F.expr("CASE WHEN n_shingles > 0 THEN id END")).join(groups_of(links, "copies"), "id", "left")
    found = found.withColumn("component_id", F.coalesce("component", "id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
