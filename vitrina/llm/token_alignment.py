"""Aligns the tokens of two tokenizers: where do both end a token, and which tokens end together?

Each text is encoded by a byte-level BPE (A) and a sentence-piece model (B).  Both
token sequences spell the same bytes, so a batch of texts is one row of bytes with two
sets of borders.  A state vector holds one pair of pointers for each text, and several for a
long one, LANE_BYTES apart.  Every step moves all pointers at once: the token that ends
first gives way to the next, and where both end together a link and a cut are written.
Pairs that are through leave the vector.

How often each pair of ids is linked is counted over the whole corpus.  One token of a
linked pair ends with the bytes of the other, so the number of different pairs is bound
by the vocabularies (entries times bytes of an entry), and every task can hold the counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import written
from vitrina.llm.token_files import PieceTokenizer, byte_alphabet
from vitrina.llm.words import text_slices

LANE_BYTES = 1024
#: A worker keeps the ids of so many pieces of text, as it holds a second tokenizer too.
CACHED_PIECES = 200_000
#: Batches are cut to so many bytes of text or ids, which bounds the arrays of a task.
SLICE_BYTES = 1 << 20
TOKENS = "doc_id long, a_ids binary, b_ids binary, a_cuts binary, b_cuts binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def _sliced(function: Callable[[pa.RecordBatch], pa.RecordBatch],
            column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lifts a function of a small batch to ``mapInArrow``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(function, text_slices(batch, column, SLICE_BYTES))
    return run


class _Tokenizers:
    """Both tokenizers, and the bytes of each of their entries."""

    def __init__(self, a_definition: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.a, self.b = PieceTokenizer(a_definition, CACHED_PIECES), SentencePieceProcessor(model_proto=b_model)
        byte_of = {chr(code): byte for byte, code in {**{i: i for i in range(256)}, **byte_alphabet()}.items()}
        entries = self.a.tokenizer.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for piece, number in entries.items():
            self.a_bytes[number] = bytes(byte_of[c] for c in piece) if set(piece) <= byte_of.keys() else piece.encode()
        self.b_bytes = []
        for piece in map(self.b.id_to_piece, range(self.b.get_piece_size())):
            byte = _BYTE_PIECE.fullmatch(piece)
            self.b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.a_sizes, self.b_sizes = (np.array([len(entry) for entry in own]) for own in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text by A and B; none where the bytes of either differ from a space and the text."""
        none = np.zeros(0, dtype="<u4")
        found = []
        for text, a, b in zip(texts, self.a.encode([f" {text or ''}" for text in texts]),
                              self.b.encode([text or "" for text in texts], num_threads=1)):
            a, want = np.frombuffer(a, dtype="<u4"), f" {text}".encode()
            fits = text and all(b"".join(map(entries.__getitem__, ids)) == want
                                for entries, ids in ((self.a_bytes, a.tolist()), (self.b_bytes, b)))
            found.append((a, np.array(b, dtype="<u4")) if fits else (none, none))
        return found


@lru_cache(maxsize=1)
def _tokenizers(a_definition: str, b_model: bytes) -> _Tokenizers:
    return _Tokenizers(a_definition, b_model)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both sequences of rising ends where the ends are equal, by pointers that advance in lockstep.

    Both sequences end at each of ``doc_ends``.
    """
    if not len(a_ends):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    stop = np.union1d(doc_ends, np.arange(LANE_BYTES, int(a_ends[-1]), LANE_BYTES))  # where each pair of pointers is through
    start = np.concatenate(([0], stop[:-1]))
    a, b = np.searchsorted(a_ends, start, side="right"), np.searchsorted(b_ends, start, side="right")
    a_ends, b_ends = np.append(a_ends, a_ends[-1] + 1), np.append(b_ends, b_ends[-1] + 1)
    a_found, b_found = [], []
    while True:
        a_end, b_end = a_ends[a], b_ends[b]
        active = np.maximum(a_end, b_end) <= stop
        if not active.all():
            a, b, stop, a_end, b_end = a[active], b[active], stop[active], a_end[active], b_end[active]
        if not len(a):
            break
        tie = a_end == b_end
        a_found.append(a[tie])
        b_found.append(b[tie])
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
    return np.sort(np.concatenate(a_found)), np.sort(np.concatenate(b_found))


def _cut_marks(cuts: np.ndarray, sizes: list[int]) -> pa.Array:
    """One bit per token of each text: whether a group ends with it."""
    marks = np.zeros(sum(sizes), dtype=bool)
    marks[cuts] = True
    return pa.array([np.packbits(part).tobytes() for part in np.split(marks, np.cumsum(sizes)[:-1])], pa.binary())


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The ids of each whole text by both tokenizers (32-bit little-endian), and marks at the tokens that end together."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizers = _tokenizers(*shared.value)
        a, b = zip(*tokenizers.encode(batch.column("text").to_pylist()))
        a_sizes, b_sizes = [len(ids) for ids in a], [len(ids) for ids in b]
        a_ends = np.cumsum(tokenizers.a_sizes[np.concatenate(a)])
        b_ends = np.cumsum(tokenizers.b_sizes[np.concatenate(b)])
        last = np.cumsum(a_sizes)[np.array(a_sizes) > 0] - 1
        a_cuts, b_cuts = common_ends(a_ends, b_ends, a_ends[last])
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), *(pa.array([ids.tobytes() for ids in own], pa.binary()) for own in (a, b)),
            _cut_marks(a_cuts, a_sizes), _cut_marks(b_cuts, b_sizes)], ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_sliced(align, "text"), TOKENS)


class _Sequence:
    """One tokenizer's ids and cuts of a batch of texts, one text after another."""

    def __init__(self, ids: pa.Array, cuts: pa.Array):
        own = ids.to_pylist()
        self.sizes = np.array([len(part) // 4 for part in own], dtype=np.int64)
        self.ids = np.frombuffer(b"".join(own), dtype="<u4").astype(np.int64)
        marks = [np.unpackbits(np.frombuffer(part, dtype=np.uint8), count=n) for part, n in zip(cuts.to_pylist(), self.sizes)]
        self.cut = np.concatenate(marks).astype(bool) if marks else np.zeros(0, dtype=bool)
        self.group = np.cumsum(self.cut) - self.cut
        self.linked = self.ids[self.cut]


def _read(batch: pa.RecordBatch) -> tuple[_Sequence, _Sequence, np.ndarray]:
    """Both sequences of a batch and its linked pairs, each packed into one number."""
    a, b = (_Sequence(batch.column(f"{name}_ids"), batch.column(f"{name}_cuts")) for name in "ab")
    return a, b, b.linked << 32 | a.linked


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids (the B id in the upper half of ``pair``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for part in (part for batch in batches for part in text_slices(batch, "a_ids", SLICE_BYTES)):
            new, own = np.unique(_read(part)[2], return_counts=True)
            pairs, place = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, own)), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return aligned.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=1)
def _writings(size: int) -> pa.Array:
    """Every id as text, followed by a comma, by a bar and by a semicolon."""
    return pa.array([f"{number}{end}" for end in ",|;" for number in range(size)])


def _group_texts(a: _Sequence, b: _Sequence) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text: groups of ids that spell the same bytes."""
    size = 1 << max(int(a.ids.max(initial=0)), int(b.ids.max(initial=0)), 1 << 15).bit_length()
    order = np.argsort(np.concatenate((2 * a.group, 2 * b.group + 1)), kind="stable")
    pieces = np.concatenate((a.ids + a.cut * size, b.ids + b.cut * (2 * size)))[order]
    offsets = np.concatenate(([0], np.cumsum(a.sizes + b.sizes))).astype(np.int32)
    texts = pa.ListArray.from_arrays(pa.array(offsets), _writings(size).take(pa.array(pieces)))
    return pc.utf8_rtrim(pc.binary_join(texts, ""), ";")


def compare_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How the tokens of A (a byte-level BPE in JSON) and B (a sentence-piece model) line up in each whole text.

    A encodes a space and the text, B the text, to which it adds the space; strings of special
    tokens are ordinary text.  Returns per row of ``docs``: the numbers of tokens; ``n_groups``, the
    parts between places where both end a token; ``n_links``, the pairs of tokens that end together;
    ``n_best``, the links whose pair is the most frequent of its B id in the corpus, ties included;
    ``count_sum``, the corpus-wide counts of all links together; and the groups as text.

    Texts that are NULL or empty, or that a tokenizer does not reproduce byte by byte, have no tokens.
    Repeated rows and ids are rows of their own and count each; other columns are ignored.
    """
    aligned = written(align_tokens(docs, a_file, b_file), "aligned-tokens")
    counts = pair_counts(aligned).orderBy("pair").toPandas()  # bound by the vocabularies, see above
    pairs, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    best = counts["n"].groupby(pairs >> 32).transform("max").to_numpy(np.int64) == n
    shared = docs.sparkSession.sparkContext.broadcast((pairs, n, best))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs, n, best = shared.value
        a, b, links = _read(batch)
        place = np.searchsorted(pairs, links)
        ends = np.cumsum(a.sizes)

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(a.ids) + 1, dtype=np.int64)
            sums[1:][a.cut] = values
            sums = np.cumsum(sums)
            return sums[ends] - sums[ends - a.sizes]

        groups = per_text(np.ones(len(links), dtype=np.int64))
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), *map(pa.array, (a.sizes, b.sizes, groups, groups, per_text(best[place]), per_text(n[place]))),
            _group_texts(a, b)], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return aligned.mapInArrow(_sliced(score, "a_ids"), ALIGNED)
