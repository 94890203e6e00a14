"""Word, line and shingle hashes of whole Arrow text columns, without a Python
loop over words.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Every token gets a 64-bit hash that
depends only on its bytes, so equal tokens have equal hashes in every task.
Null texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_classes(*groups: bytes, rest: int) -> np.ndarray:
    """A class per byte: 0 for the first group, 1 for the next, ``rest`` else."""
    table = np.full(256, rest, dtype=np.uint8)
    for number, group in enumerate(groups):
        table[list(group)] = number
    return table


BLANKS = b" \t\n\x0b\x0c\r"
WORDS = byte_classes(BLANKS, rest=1)
LINES = byte_classes(b"\n", rest=1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Tokens(NamedTuple):
    """Tokens of a run of documents, in text order.

    ``hashes``, ``starts`` and ``ends`` have an entry for each token (byte
    positions in ``data``); ``bounds[i]:bounds[i + 1]`` are document i's.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def documents(self) -> np.ndarray:
        """The document number of each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``most`` bytes: first row, end row,
    bytes, offsets.  A longer document is a run of its own."""
    data, offsets = text_bytes(texts)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``text``, so that
    what a task makes of one batch stays small.  Freed memory goes back to the
    system at the end, as idle Python workers would hold on to it."""
    for batch in batches:
        for first, end, _, _ in slices(batch.column("text")):
            yield batch.slice(first, end - first)
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * U64(_BASE))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < count:
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, count), _powers(_BASE_INVERSE, count)
    return _POWERS["up"], _POWERS["down"]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes byte spans of ``data``, given their starts and ends."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes of one class other than 0,
    none across two documents."""
    size = len(data)
    if not size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    kind = classes[data]
    new = np.empty(size + 1, dtype=bool)
    new[0] = new[size] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:size])
    new[offsets] = True
    edges = np.flatnonzero(new)
    real = kind[edges[:-1]] != 0
    return edges[:-1][real], edges[1:][real]


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> Tokens:
    """Split documents into the runs of ``spans`` and hash them."""
    starts, ends = spans(data, offsets, classes)
    return Tokens(span_hasher(data)(starts, ends), starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive tokens of one document, with the
    position of each window's first token."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = np.zeros(count, dtype=np.uint64)
    factor = U64(_BASE_INVERSE ^ (seed * 2))
    for i in range(size):
        out *= factor
        out += hashes[i : i + count]
    room = np.zeros(len(hashes), dtype=bool)
    lengths = np.diff(bounds)
    long = lengths >= size
    # +1 where a document's windows begin, -1 after its last one
    steps = np.zeros(len(hashes) + 1, dtype=np.int8)
    np.add.at(steps, bounds[:-1][long], 1)
    np.add.at(steps, bounds[1:][long] - size + 1, -1)
    room = np.cumsum(steps[:-1], dtype=np.int8)[:count] > 0
    return mix(out[room]), np.flatnonzero(room)


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the tokens' values for each document."""
    sums = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype != np.float64 else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def list_array(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and each row's bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, type=kind))
