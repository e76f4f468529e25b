"""Word, line and window hashes of whole Arrow text columns, computed in numpy.

Everything here works on the UTF-8 bytes of many texts at once, so a task's
cost per word is a few vector operations and no Python object is made per word.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text, and rows, handled at a time; a longer text is handled alone.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 2_000

_BASE = 0x9E3779B97F4A7C1B
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: True for the bytes of words: everything but ASCII white space.
NOT_SPACE = ~_SPACES
#: True for the bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low : _high + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random 64-bit value per byte, and the same with A-Z read as a-z.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:n]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return sums


def _range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offset of each row in them; NULL rows are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about ``SLICE_BYTES`` of text and ``SLICE_ROWS`` rows at most; a row is never divided."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, at + 1), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class Words:
    """The words of a text column, row after row.

    ``starts`` and ``ends`` are byte offsets into ``data``, ``bounds`` the first
    word of each row, ``rows`` the row of each word, and ``hashes`` one 64-bit
    value per distinct word (with A-Z read as a-z if ``fold``).
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False):
        self.data, self.row_bytes = utf8(texts)
        inside = word_bytes[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.row_bytes] = True
        before = np.zeros(len(self.data), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(self.data), bool)
        after[:-1] = inside[1:]
        self.starts = np.flatnonzero(inside & (~before | first[:-1]))
        self.ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.bounds = np.searchsorted(self.starts, self.row_bytes)
        self.sums = _prefix_sums((_FOLDED_VALUES if fold else _BYTE_VALUES)[self.data])
        self.hashes = _range_hashes(self.sums, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges of ``data``."""
        return _range_hashes(self.sums, starts, ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` consecutive words of one row."""
        last = np.repeat(self.bounds[1:], self.counts) - size
        at = np.flatnonzero(np.arange(len(self)) <= last)
        return at, _range_hashes(_prefix_sums(self.hashes), at, at + size)
