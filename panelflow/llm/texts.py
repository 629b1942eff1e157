"""Vectorised work on a column of texts inside an Arrow batch.

Texts are handled as the UTF-8 bytes that Arrow already holds, a slice of about a megabyte at a
time, so memory depends on the longest text and not on the batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelflow.session import job_folder

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
U = np.uint64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Byte tables that fold A-Z and turn every byte that separates words into 0.
SPACED_WORDS = LOWER.copy()
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = 0
EXACT_SPACED_WORDS = np.arange(256, dtype=np.uint8)
EXACT_SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = 0
ALPHANUMERIC_WORDS = LOWER.copy()
ALPHANUMERIC_WORDS[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = 0
ALPHANUMERIC_WORDS[65:91] = LOWER[65:91]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    Cuts the lineage: a lost executor costs a re-read, and branches share one computation.
    """
    path = job_folder(df.sparkSession, "llm", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, row after the last, their bytes, and each text's bounds in them.

    A run holds at most ``most`` bytes or one longer text.  Null counts as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, none across two texts, and each text's bounds in them."""
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    begins[bounds[full]] = inside[bounds[full]]
    closes[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> U(30))
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=U))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    return tuple(np.multiply.accumulate(np.r_[U(1), np.full(size - 1, x, U)]) for x in (BASE, pow(BASE, -1, 1 << 64)))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(21, int(size).bit_length()))
    return up[:size], down[:size]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of 64-bit codes, whatever its place."""
    up, down = powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, U)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U))


def windows(words: np.ndarray, bounds: np.ndarray, size: int, short: bool = False):
    """Hash, text and first word of every ``size`` consecutive words of each text.

    ``short``: a text with fewer words, but not none, is one window.
    """
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), count)
    first = np.flatnonzero(np.arange(len(words)) + size <= np.repeat(bounds[1:], count))
    hashes = np.zeros(len(first), U)
    for k in range(size):
        hashes = hashes * U(BASE) + words[first + k]
    hashes, texts = [mix(hashes)], [text[first]]
    firsts = [first]
    for length in range(1, size if short else 1):
        few = np.flatnonzero(count == length)
        total = np.zeros(len(few), U)
        for k in range(length):
            total = total * U(BASE) + words[bounds[few] + k]
        hashes.append(mix(total + U(length)))
        texts.append(few)
        firsts.append(bounds[few])
    return np.concatenate(hashes), np.concatenate(texts), np.concatenate(firsts)


def keyed(hashes: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.uint64]:
    """Hashes with the text's number in their top bits, so that one sort groups them by text; and the shift."""
    bits = int(n).bit_length()
    return (texts.astype(U) << U(64 - bits)) | (hashes >> U(bits)), U(64 - bits)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` for every pair."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - ends + lengths, lengths)
    at += np.arange(len(at))
    return values[at]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each text's bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])
