"""Byte-level tokenising and hashing of Arrow text columns, shared by the corpus operators.

Words are runs of bytes of one class, found with numpy over the UTF-8 bytes of
many documents at once. A NULL text counts as empty. Hashes are 64 bits wide;
equal words always hash alike, and different words practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; a longer document is handled alone.
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
LOWER = np.where(UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but ASCII white space.
VISIBLE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, letters and all characters beyond ASCII.
WORD = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_CODES = mix64(_BYTES.astype(np.uint64) + np.uint64(1))[LOWER]
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        step = np.full(max(n, CHUNK_BYTES + 1), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = 1
        _powers[kind] = np.cumprod(step)
    return _powers[kind]


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The text column with NULL as empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, borders)`` for runs of whole texts of about ``size`` bytes.

    Text ``i`` of a run is ``bytes[borders[i]:borders[i + 1]]``.
    """
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, end, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


class Words:
    """The words of a run of texts: where each stands, and which text holds it.

    Words of text ``i`` are those numbered ``cuts[i]`` to ``cuts[i + 1]``.
    """

    def __init__(self, data: np.ndarray, borders: np.ndarray, member: np.ndarray) -> None:
        inside = member[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[borders] = True
        before = np.concatenate(([False], inside))[:-1]
        after = np.concatenate((inside, [False]))[1:]
        self.data = data
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.cuts = np.searchsorted(self.starts, borders)
        self.counts = np.diff(self.cuts)
        self._running: np.ndarray | None = None

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word with A-Z lower-cased, or of its first ``longest`` bytes."""
        n = len(self.data)
        if self._running is None:
            self._running = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * _power("up", n)[:n], out=self._running[1:])
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix64((self._running[ends] - self._running[self.starts]) * _power("down", n)[self.starts])


def shingles(words: np.ndarray, cuts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``k`` consecutive words and the cuts between texts.

    A text with fewer than ``k`` words has one shingle of all its words; one
    without words has none.
    """
    counts = np.diff(cuts)
    index = np.arange(len(words))
    end = np.repeat(cuts[1:], counts)
    padded = np.concatenate((words, np.zeros(k, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for j in range(k):
        part = padded[j : j + len(words)] * np.uint64(pow(_BASE, j + 1, 1 << 64))
        total += np.where(index + j < end, part, np.uint64(0))
    keep = (index + k <= end) | (index == np.repeat(cuts[:-1], counts))
    return mix64(total[keep]), np.searchsorted(np.flatnonzero(keep), cuts)


def sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between neighbouring cuts; 0 for an empty stretch."""
    running = np.concatenate(([0], np.cumsum(values)))
    return running[cuts[1:]] - running[cuts[:-1]]


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed values that Spark's BIGINT holds."""
    return x.view(np.int64)
