"""Token-id files: ids of a byte-level BPE tokenizer, Huffman-coded in independent blocks.

A folder holds two tables.  ``codebook`` gives each id its code length; the codes
follow from the lengths (canonical Huffman codes of at most MAX_BITS bits, built
from the counts of all ids).  ``blocks`` holds the ids in ascending doc_id order:
whole documents per block, and the bit offset of every CHECKPOINT-th id, from
which decoding can start.  Decoding looks MAX_BITS bits up in a table and works
on all checkpoints of a block at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import each_batch, written

MAX_BITS = 16
CHECKPOINT = 256
BLOCK_IDS = 1 << 19
#: A worker keeps the ids of so many pieces, about 20 MB; of a full cache, those that have just returned stay.
CACHED_PIECES = 400_000
BLOCKS = ("part int, block int, doc_ids array<long>, sizes array<int>, checkpoints array<int>, "
          "n_tokens long, bits binary")


#: Places where byte-level BPE always starts a new pre-token: white space after other characters, and a comma or full
#: stop after a Latin letter or digit.
CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[0-9A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F])(?=[,.])")
#: What makes a comma, full stop, space or line end no such place.
UNSURE = re.compile(r"[ \n,.\0](?:(?<=\s[ \n])"
                    r"|(?<![0-9A-Za-zÀ-ÖØ-öø-ɏ][,.])(?<=[,.\0]))")


LETTERS = "[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]"
SIGNS = r"[!-&(-/:-@\[-`{-~]"
#: Pieces whose pre-tokens are known: Latin letters after at most one space or line end, then ASCII signs but no apostrophe.
WORD = re.compile(f"[ \n]?{LETTERS}+{SIGNS}*")
#: Where the pre-tokens of such pieces meet.
MEETING = re.compile(f"(?<=\n)|(?<={LETTERS})(?={SIGNS})")


def byte_alphabet() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte: itself, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: 256 + i for i, byte in enumerate(others)}


#: Stands between pieces; no UTF-8 text holds this byte.
BETWEEN = b"\xff"


def pieces(text: str) -> bytes:
    """The UTF-8 of a text, with BETWEEN where its ids can be cut; most texts need no search for the places."""
    if UNSURE.search(text):
        return BETWEEN.join([piece.encode() for piece in CUT.split(text)])
    return (text.encode().replace(b" ", b"\xff ").replace(b"\n", b"\xff\n")
            .replace(b",", b"\xff,").replace(b".", b"\xff."))


class PieceTokenizer:
    """Encodes whole texts, remembering the ids of pieces that return."""

    def __init__(self, definition: str, most_pieces: int = CACHED_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces, self.ids = pa.array([], pa.large_binary()), pa.array([], pa.large_binary())
        self.most_pieces = most_pieces
        #: The same model for pre-tokens that are written in its alphabet already, one a line.
        self.lines = Tokenizer(self.tokenizer.model)
        self.lines.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.alphabet = np.arange(256, dtype="<u4")
        for byte, code in byte_alphabet().items():
            self.alphabet[byte] = code
        self.alphabet[:2] = ord("\n")  # bytes 0 and 1 stand between pieces and pre-tokens
        entries = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(entries.values(), default=0) + 1, dtype=np.int64)
        self.sizes[list(entries.values())] = [len(entry) for entry in entries]

    def _word_ids(self, words: list[str]) -> pa.Array:
        """Ids of pieces whose pre-tokens are known, encoded at once: the sizes of the ids' entries tell where each piece ends."""
        raw = np.frombuffer(MEETING.sub("\1", "\0".join(words)).encode() + b"\0", dtype=np.uint8)
        ends = np.cumsum(raw > 1)[raw == 0]
        lines = self.alphabet[raw].tobytes().decode("utf-32-le")
        ids = np.array(self.lines.encode_batch_fast([lines], add_special_tokens=False)[0].ids, dtype="<u4")
        reached = np.cumsum(self.sizes[ids])
        if reached[-1:] != ends[-1]:  # the vocabulary lacks a byte
            return self._any_ids(words)
        stops = np.append(0, 4 * np.searchsorted(reached, ends, side="right"))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(stops), pa.py_buffer(ids)])

    def _any_ids(self, pieces: list[str]) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return pa.array([np.array(own.ids, dtype="<u4").tobytes() for own in found], pa.large_binary())

    def _learn(self, new: pa.Array) -> None:
        """Adds the ids of new pieces, in their order."""
        texts = new.cast(pa.large_string()).to_pylist()
        known = np.array([WORD.fullmatch(piece) is not None for piece in texts], dtype=bool)
        order = np.argsort(~known, kind="stable")
        texts, n = [texts[i] for i in order.tolist()], int(known.sum())
        found = [self._word_ids(texts[i:min(i + 4096, n)]) for i in range(0, n, 4096)]
        found += [self._any_ids(texts[i:i + 4096]) for i in range(n, len(texts), 4096)]
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ids = pa.concat_arrays([self.ids, pa.concat_arrays(found).take(pa.array(np.argsort(order)))])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        cut = pc.split_pattern(pa.array([pieces(text or "") for text in texts], pa.large_binary()), BETWEEN)
        coded = cut.values.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.pieces)
        new = coded.dictionary.filter(place.is_null())
        at = place.fill_null(-1).to_numpy().copy()
        if len(self.pieces) + len(new) > self.most_pieces:
            self.pieces, self.ids = coded.dictionary.filter(place.is_valid()), self.ids.take(place.drop_null())
            at[at >= 0] = np.arange(len(self.pieces))
        at[at < 0] = len(self.pieces) + np.arange(len(new))
        if len(new):
            self._learn(new)
        _, places, packed = self.ids.take(pa.array(at[coded.indices.to_numpy()])).buffers()
        bounds = np.frombuffer(places, dtype=np.int64)[cut.offsets.to_numpy()].tolist()
        return [packed[a:b].to_pybytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> PieceTokenizer:
    return PieceTokenizer(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and the compressed ids of each whole text, ``end_id`` last; a NULL text counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [own + end for own in _tokenizer(shared.value).encode(batch.column("text").to_pylist())]
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(own) // 4 for own in ids], pa.int64()),
            pa.array([_shrink(own) for own in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(each_batch(encode, "text"), "doc_id long, n_tokens long, ids binary")


def _shrink(ids: bytes) -> bytes:
    """Two planes of 16 bits each, compressed; ids under 65,536 leave the second one empty."""
    halves = np.frombuffer(ids, dtype="<u2").reshape(-1, 2)
    return pa.compress(halves.T.tobytes(), codec="zstd", asbytes=True)


def _grow(ids: bytes, n: int) -> np.ndarray:
    halves = np.frombuffer(pa.decompress(ids, decompressed_size=4 * n, codec="zstd"), dtype="<u2").reshape(2, n)
    return halves[0].astype(np.int64) | (halves[1].astype(np.int64) << 16)


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``most`` bits, by package-merge; 0 for ids that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    packages, levels = np.zeros(0, dtype=np.int64), []
    for _ in range(most):
        weights = np.concatenate((single, packages))
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < len(single))
        merged = weights[rank]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Codebook:
    """Canonical codes and their lookup table, from code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = max(int(lengths.max(initial=1)), 1)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = np.int64(1) << (self.bits - lengths[order])
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = ((np.cumsum(room) - room) >> (self.bits - lengths[order])).astype(np.uint64)
        self.symbols = np.zeros(1 << self.bits, dtype=np.int32)
        self.symbols[:int(room.sum())] = np.repeat(order, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and where every CHECKPOINT-th one starts."""
        length = self.lengths[ids]
        start = np.cumsum(length) - length
        code, room = self.codes[ids], 64 - (start & 63) - length
        word = start >> 6
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
        fits = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        out[word[first]] = np.bitwise_or.reduceat(fits, first)
        over = np.flatnonzero(room < 0)  # the rest of a code that crosses into the next word
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[:int(start[-1] + length[-1] + 7) // 8], start[::CHECKPOINT]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ids of a block, from all checkpoints side by side."""
        raw = np.frombuffer(bits + bytes(8), dtype=np.uint8).astype(np.uint32)
        ahead = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, out = checkpoints.astype(np.int64), np.empty((CHECKPOINT, len(checkpoints)), dtype=np.int32)
        for step in range(min(CHECKPOINT, n)):
            place = np.minimum(at >> 3, len(ahead) - 1)
            out[step] = self.symbols[(ahead[place] >> (32 - self.bits - (at & 7)).astype(np.uint32)) & ((1 << self.bits) - 1)]
            at += self.lengths[out[step]]
        return out.T.ravel()[:n]


def _id_counts(encoded: DataFrame) -> np.ndarray:
    """Counts of all ids; as many numbers as the vocabulary has entries."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(0, dtype=np.int64), [], 0

        def added() -> np.ndarray:
            own = np.bincount(np.concatenate(waiting), minlength=len(total))
            own[:len(total)] += total
            return own

        for batch in batches:
            for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids").to_pylist()):
                waiting.append(_grow(ids, n))
                size += n
                if size >= BLOCK_IDS:
                    total, waiting, size = added(), [], 0
        if waiting:
            total = added()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["id"].to_numpy(int)] = rows["n"].to_numpy(int)
    return counts


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes every text and writes the ids below ``path``, in ascending doc_id order (NULL first).

    Rows that repeat a doc_id follow each other; other columns are ignored; an
    empty table gives empty files.
    """
    spark = docs.sparkSession
    encoded = written(encode_texts(docs, tokenizer_file, end_id), "token-ids")
    counts = _id_counts(encoded)
    lengths = code_lengths(counts, max(MAX_BITS, int(np.count_nonzero(counts)).bit_length()))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, length int").write.parquet(f"{path}/codebook")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, docs_in, ids_in, block = Codebook(lengths), [], [], 0
        part = None

        def close() -> pa.RecordBatch:
            bits, checkpoints = book.encode(np.concatenate(ids_in))
            sizes = [len(i) for i in ids_in]
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([docs_in], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int32())), pa.array([checkpoints.tolist()], pa.list_(pa.int32())),
                pa.array([sum(sizes)], pa.int64()), pa.array([bits], pa.binary())],
                ["part", "block", "doc_ids", "sizes", "checkpoints", "n_tokens", "bits"])

        waiting = 0
        for batch in batches:
            for doc, n, ids, part in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids", "part")]):
                docs_in.append(doc)
                ids_in.append(_grow(ids, n))
                waiting += n
                if waiting >= BLOCK_IDS:
                    yield close()
                    docs_in, ids_in, block, waiting = [], [], block + 1, 0
        if ids_in:
            yield close()

    ordered = (encoded.repartitionByRange("doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens", "ids")
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(pack, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Decodes a token file: doc_id, start (ids of all documents before), n_tokens and ids (32-bit little-endian)."""
    rows = spark.read.parquet(f"{path}/codebook").collect()  # as many rows as the vocabulary has entries at most
    lengths = np.zeros(max((r.id for r in rows), default=0) + 1, dtype=np.int64)
    for row in rows:
        lengths[row.id] = row["length"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block")
    places = (blocks.select("part", "block", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("place"))
              .join(before, "part").select("part", "block", (F.col("part_start") + F.col("place")).alias("start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = book.decode(row["bits"], np.array(row["checkpoints"]), row["n_tokens"]).astype("<u4")
                stops = np.cumsum(row["sizes"])
                starts = stops - row["sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(row["sizes"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(places, ["part", "block"]).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
