"""Texts of an Arrow batch as one byte array, and hashes of their words.

Spark hands string columns to Python as Arrow arrays whose UTF-8 bytes lie
side by side.  The functions here work on those bytes without making Python
strings.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A slice of a batch holds about this many bytes of text (one text at least),
# which bounds the temporary arrays of a task to a few megabytes.
SLICE_BYTES = 1 << 19

SPACE = bytes([0x20, *range(0x09, 0x0E)])
_LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its values."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of bounded text: (slice, bytes, offsets)."""
    for batch in batches:
        text, ends = string_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), text[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last


def marked(text: np.ndarray, members: bytes) -> np.ndarray:
    """Whether each byte is one of ``members``."""
    table = bytearray(256)
    for member in members:
        table[member] = 1
    return np.frombuffer(text.tobytes().translate(bytes(table)), bool)


def word_spans(text: np.ndarray, offsets: np.ndarray,
               space: bytes = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 word offsets of the texts.

    A word is a run of bytes outside ``space``; it never reaches into the next text.
    """
    inside = ~marked(text, space)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(text))]
    opens[joints] = inside[joints]
    closes[joints - 1] = inside[joints - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands; A-Z count as a-z."""
    lowered = text.tobytes().translate(_LOWER) + bytes(8)
    eights = np.ndarray((len(text) + 1,), "<u8", lowered, 0, (1,))  # the 8 bytes from each place on
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    left = ends - starts
    hashes = left.astype(np.uint64) * _ODD
    rows = np.arange(len(starts))
    at = starts
    while len(rows):
        part = eights[at] & keep[np.minimum(left, 8)]
        hashes[rows] = mix(hashes[rows] ^ part)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = 5,
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words of one text, and their text offsets.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    counts = np.diff(bounds)
    grams = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(grams)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.full(len(words), width, np.uint64)
    for k in range(width):
        total = total * _ODD + padded[k:k + len(words)]
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    total = total[place < np.repeat(grams, counts)]
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = counts[short].astype(np.uint64)
    for k in range(width - 1):
        more = counts[short] > k
        whole[more] = whole[more] * _ODD + words[bounds[short[more]] + k]
    total[out[short]] = whole
    return mix(total), out


def summed(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
           length: int, kind: type = np.int64) -> np.ndarray:
    """Add up one array of fixed ``length`` per task.

    The arrays are cut in short slices, which are added up on the executors, so
    one array reaches the driver however many tasks there are.
    """
    schema, width = "slice int, numbers binary", 512

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([part.tobytes() for part in parts.values()], pa.binary())],
            ["slice", "numbers"])

    def cut(batches):
        numbers = count(batches).astype(kind)
        parts = {i: numbers[i * width:(i + 1) * width] for i in range(-(-length // width))}
        yield rows({i: part for i, part in parts.items() if part.any()})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column("slice").to_pylist(), batch.column("numbers"), strict=True):
                part = np.frombuffer(part.as_buffer(), kind)
                sums[i] = sums[i] + part if i in sums else part.copy()
        yield rows(sums)

    total = np.zeros(length, kind)
    found = df.mapInArrow(cut, schema).repartition("slice").mapInArrow(add, schema).toArrow()
    for i, part in zip(found["slice"].to_pylist(), found["numbers"], strict=True):
        total[i * width:(i + 1) * width] = np.frombuffer(part.as_buffer(), kind)
    return total
