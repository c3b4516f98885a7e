"""Byte-pair encoding of long texts in overlapping chunks, and decoding to the exact bytes.

A rank file and a split pattern define the encoding: each match of the pattern is
encoded on its own.  Long texts are cut into overlapping chunks that are
pre-tokenised independently of each other.  From the first place where two
neighbours agree on a boundary, they agree on all that follow, so the text is cut
there, and the pieces are encoded one by one.  A cut never follows white space, whose
match depends on the next character.  No encoder call sees more than
about a chunk, unless a single match is longer.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import each_batch

#: Splits text as the public 50k byte-level vocabulary expects: contractions, letters, digits, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 16_384
OVERLAP = 512
ENCODED = "doc_id long, n_tokens long, ids binary"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _boundaries(text: str, start: int, end: int, split: regex.Pattern) -> list[int]:
    """Where matches start when pre-tokenising begins at ``start``; the last match may go on and is left out."""
    return [start + m.start() for m in split.finditer(text[start:end])][1:]


def cut_points(text: str, split: regex.Pattern, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Places about a chunk apart where the text can be cut without changing its ids."""
    cuts = [0]
    for border in range(chunk, len(text) - overlap, chunk):
        # a neighbour that starts at the last sure boundary, and one that starts at the border
        mine = _boundaries(text, cuts[-1], border + overlap, split)
        theirs = set(_boundaries(text, border, border + overlap, split))
        shared = next((place for place in mine if place in theirs and not text[place - 1].isspace()), None)
        if shared is not None:
            cuts.append(shared)
    return cuts


def encode_text(text: str, encoding: tiktoken.Encoding, split: regex.Pattern) -> np.ndarray:
    if len(text) <= CHUNK + OVERLAP:
        return encoding.encode_to_numpy(text, disallowed_special=())
    cuts = cut_points(text, split)
    return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=())
                           for a, b in zip(cuts, [*cuts[1:], len(text)])])


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian 32-bit) of each whole text.

    NULL and empty texts have no ids; strings of special tokens are ordinary text;
    repeated rows are encoded each; other columns are ignored.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, split = _encoding(shared.value, pattern), regex.compile(pattern)
        ids = [encode_text(text or "", encoding, split).astype("<u4") for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                                           pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(each_batch(encode, "text"), ENCODED)


def decode_ids(encoded: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """The encoded rows with ``decoded``, the bytes of their tokens joined."""
    with open(rank_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = _encoding(shared.value, pattern)
        text = [encoding.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist()) for ids in batch.column("ids").to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(each_batch(decode, "ids"), ENCODED + ", decoded binary")
