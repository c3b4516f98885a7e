"""Words and shingles of whole Arrow text columns as 64-bit keys, without a Python loop over words.

A word's key is a polynomial hash of its lower-cased bytes.  Prefix sums give the
hash of every word of a block of texts at once, so the cost is a few array
operations per byte.  Two different words share a key with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93

_bytes = np.arange(256)
#: Every byte but white space (0x20 and 0x09 to 0x0D) belongs to a word.
NOT_SPACE = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
#: Digits, letters and every byte of a non-ASCII character belong to a word (upper case is lowered first).
LETTERS_AND_DIGITS = (((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x41) & (_bytes <= 0x5A))
                      | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that their top bits can choose a bucket (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_lowered = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint64)
_CODE = mix((_lowered + np.uint64(1)) * np.uint64(_STEP))
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE^i and its inverse modulo 2^64 for i up to ``length``."""
    if not _powers or len(_powers[0]) <= length:
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(length, BLOCK_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers[0], _powers[1]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts and ends in them; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) \
        else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def _blocks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about BLOCK_BYTES together."""
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_keys(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
              stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word of every text, in order, and how many words each text has.

    With ``stem``, only a word's first so many bytes count.
    """
    raw, starts = text_buffers(texts)
    keys, counts = [], []
    for first, last in _blocks(starts):
        a, b = int(starts[first]), int(starts[last])
        bounds = starts[first:last + 1] - a
        part = raw[a:b]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = word_bytes[part]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        cuts = np.unique(bounds[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(part))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word never runs on into the next text
        opens[cuts] = True
        closes[cuts] = True
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
        counts.append(np.diff(np.searchsorted(begin, bounds)))
        if stem:
            end = np.minimum(end, begin + stem)
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODE[part] * up[:len(part)], out=sums[1:])
        keys.append(mix((sums[end] - sums[begin]) * down[begin]))
    if not keys:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(keys), np.concatenate(counts)


def run_keys(words: np.ndarray, width: int) -> np.ndarray:
    """The key of every ``width`` consecutive words (over text borders too; callers mask those)."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return mix(total + np.uint64(width))


def shingle_sets(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted, and their number.

    A text of fewer words has its whole sequence as one shingle, a text without words none.
    """
    ends = np.cumsum(counts)
    begins = ends - counts
    runs = run_keys(words, width)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    stops = np.cumsum(sizes)
    out = np.empty(int(stops[-1]) if len(stops) else 0, dtype=np.uint64)
    for b, n, stop, size in zip(begins.tolist(), counts.tolist(), stops.tolist(), sizes.tolist()):
        if n >= width:
            part = out[stop - size:stop]
            part[:] = runs[b:b + size]
            part.sort()
        elif n:
            out[stop - 1] = run_keys(words[b:b + n], n)[0]
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[(stops - sizes)[sizes > 0]] = True
    running = np.concatenate(([0], np.cumsum(fresh)))
    return out[fresh], running[stops] - running[stops - sizes]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, so that working arrays stay small."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b > a:
            yield batch.slice(a, b - a)
