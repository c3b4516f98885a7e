"""Finds benchmark passages inside documents: a prefix-filtered containment join over word shingles.

An item's windows are its runs of ten consecutive words; a shorter item is one
window.  A document contains a window only if it contains every shingle of it,
so each window is indexed under one necessary shingle, the rarest in the
documents.  Where a document holds that shingle, its place gives the only
possible start; the window must lie within the text and match word by word.

Both sides are tables that Spark partitions and joins, so neither needs to fit
in one process.  A bit table of fixed size keeps shingles that no window has out
of the shuffles; the documents' texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import each_batch, written
from vitrina.llm.words import BLOCK_BYTES, LETTERS_AND_DIGITS, run_keys, text_slices, word_keys

WINDOW = 10
SHINGLE = 5
SLOT_BITS = 27  # the bit table takes 16 MB, however large the benchmark
WINDOWS_AT_ONCE = 100_000
WINDOWS = "item long, width int, words array<long>, shingles array<long>"
PLACES = "doc_id long, row_key long, n_words long, key long, place long, before int, around array<long>"
FOUND = "doc_id long, n_words long, hits array<struct<start:long,end:long>>, items array<long>"


def _lists(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """One list per row: ``sizes`` values from ``first`` on."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    place = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[place].view(np.int64)))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of items: their words, and their shingles in order."""
    for batch in (part for whole in batches for part in text_slices(whole, "text", BLOCK_BYTES)):
        words, counts = word_keys(batch.column("text"), LETTERS_AND_DIGITS)
        number = np.where(counts > WINDOW, counts - WINDOW + 1, np.minimum(counts, 1))
        first = np.arange(number.sum()) + np.repeat(np.cumsum(counts) - counts - np.cumsum(number) + number, number)
        owner, sizes = np.repeat(np.arange(len(counts)), number), np.repeat(np.minimum(counts, WINDOW), number)
        for width in range(1, SHINGLE + 1):
            runs, chosen = run_keys(words, width), np.flatnonzero(np.minimum(sizes, SHINGLE) == width)
            for part in np.split(chosen, range(WINDOWS_AT_ONCE, len(chosen), WINDOWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([
                    batch.column("item_id").take(pa.array(owner[part])), pa.array(np.full(len(part), width, np.int32)),
                    _lists(words, first[part], sizes[part]), _lists(runs, first[part], sizes[part] - width + 1)],
                    ["item", "width", "words", "shingles"])


class ShingleFilter:
    """Tells in fixed memory which shingles may be among given ones; a few others pass too."""

    def __init__(self, keys: DataFrame):
        """``keys`` has the columns key and width."""
        slot = f"shiftrightunsigned(key, {64 - SLOT_BITS})"
        rows = keys.groupBy(F.expr(f"int({slot} div 64)").alias("cell")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, int({slot} % 64))")).alias("bits"),
            F.bit_or(F.expr("shiftleft(1, width)")).alias("widths")).toArrow()
        self.bits = np.zeros(1 << (SLOT_BITS - 6), dtype=np.uint64)
        self.bits[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        widths = int(np.bitwise_or.reduce(rows["widths"].to_numpy())) if len(rows) else 0
        self.widths = [width for width in range(1, SHINGLE + 1) if widths >> width & 1]

    def places(self, runs: np.ndarray) -> np.ndarray:
        slot = runs >> np.uint64(64 - SLOT_BITS)
        return np.flatnonzero(self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))


def _shingle_counts(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """How often the shingles occur in all documents; a few others are counted too."""
    shared = docs.sparkSession.sparkContext.broadcast(ShingleFilter(shingles))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, _ = word_keys(batch.column("text"), LETTERS_AND_DIGITS)
        found = [np.zeros(0, dtype=np.uint64)]
        for width in shared.value.widths:
            runs = run_keys(words, width)
            found.append(runs[shared.value.places(runs)])
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    return docs.select("text").mapInArrow(each_batch(count, "text"), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def index_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each item's windows under their rarest shingle: key, width, offset in the window, words and item.

    Windows with a shingle that no document holds are left out.
    """
    windows = items.select("item_id", "text").mapInArrow(_windows, WINDOWS)
    shingles = windows.select("item", "width", "words", F.posexplode("shingles").alias("offset", "key"))
    counts = _shingle_counts(docs, shingles.select("key", "width"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("rarest")
    return (shingles.join(counts, "key", "left").groupBy("item", "width", "words").agg(rarest)
            .filter("rarest.n > 0").select("rarest.key", "width", "rarest.offset", "words", "item"))


def _places(docs: DataFrame, index: DataFrame) -> DataFrame:
    """One row per document with its ``n_words``, and one per place of an indexed shingle with the words around it."""
    shared = docs.sparkSession.sparkContext.broadcast(ShingleFilter(index))

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = word_keys(batch.column("text"), LETTERS_AND_DIGITS)
        ends, owner = np.cumsum(counts), np.repeat(np.arange(len(counts)), counts)
        found = [np.zeros(0, dtype=np.int64)]
        for width in shared.value.widths:
            place = shared.value.places(run_keys(words, width))
            found.append(place[place + width <= ends[owner[place]]])
        sizes = [len(place) for place in found[1:]]
        keys = [run_keys(words, width)[place] for width, place in zip(shared.value.widths, found[1:])]
        place = np.concatenate(found)
        text = owner[place]
        inside = place - (ends - counts)[text]
        before = np.minimum(inside, WINDOW - SHINGLE)
        around = _lists(words, place - before, before + np.minimum(WINDOW, ends[text] - place))
        none, rows = len(counts), pa.array(np.concatenate((np.arange(len(counts)), text)))
        row_keys = batch.column("row_key")
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(rows), row_keys.take(rows),
            pa.concat_arrays([pa.array(counts.astype(np.int64)), pa.nulls(sum(sizes), pa.int64())]),
            pa.concat_arrays([row_keys, *[pa.array(k.view(np.int64)) for k in keys]]),
            pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(inside)]),
            pa.concat_arrays([pa.nulls(none, pa.int32()), pa.array(before.astype(np.int32))]),
            pa.concat_arrays([pa.nulls(none, around.type), around])],
            ["doc_id", "row_key", "n_words", "key", "place", "before", "around"])

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(each_batch(search, "text"), PLACES)


def _join_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Joins up hits that overlap or touch; each row's hits are sorted."""
    hits = batch.column("hits")
    sizes = np.diff(hits.offsets.to_numpy())
    flat = hits.flatten()
    shift = np.repeat(np.arange(len(sizes)) << 40, sizes)  # no run reaches from one row into the next
    start, end = flat.field("start").to_numpy() + shift, np.maximum.accumulate(flat.field("end").to_numpy() + shift)
    opens = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
    closes = np.append(opens[1:], len(start))[:len(opens)] - 1
    runs = pa.StructArray.from_arrays([pa.array((start - shift)[opens]), pa.array((end - shift)[closes])], ["start", "end"])
    offsets = pa.array(np.searchsorted(opens, hits.offsets.to_numpy() - hits.offsets[0].as_py()), pa.int32())
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.ListArray.from_arrays(offsets, runs),
                                       batch.column("items")], ["doc_id", "n_words", "hits", "items"])


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items: doc_id, n_words, hits and items.

    ``hits`` are the runs of document words that lie inside an occurrence of a
    window (start inclusive, end exclusive), ``items`` the item_ids that occur.
    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    NULL and empty texts have no words and no hits; items without words match
    nothing; items without an id give hits but no item; repeated rows each have
    their own row; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    index = written(index_windows(docs, items), "benchmark-windows")
    places, windows = _places(docs, index).alias("p"), index.alias("w")
    first = F.col("before") - F.col("offset")
    same = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    start = F.col("place") - F.col("offset")
    found = places.join(windows, (F.col("p.key") == F.col("w.key")) & F.col("place").isNotNull() & same, "left")
    hit = F.when(start.isNotNull(), F.struct(start.alias("start"), (start + F.size("words")).alias("end")))
    rows = found.groupBy("doc_id", "row_key").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(hit)).alias("hits"),
        F.array_sort(F.collect_set("item")).alias("items"), F.count("n_words").cast("int").alias("copies"))
    each = rows.select("doc_id", "n_words", "hits", "items", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
    return each.drop("copy").mapInArrow(each_batch(_join_runs), FOUND)


def digest(found: DataFrame) -> DataFrame:
    """Counts per document: hit words, occurring items and whether there are any."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
