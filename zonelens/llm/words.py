"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  Texts are handled in
slices of bounded size, so memory does not depend on how many or how long the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n; tables of the usual slice size are kept."""
    size = SLICE_BYTES if n < SLICE_BYTES else n + 1
    if size in _POWERS:
        return _POWERS[size]
    made = []
    for factor in (BASE, INVERSE):
        steps = np.full(size + 1, factor, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    if size == SLICE_BYTES:
        _POWERS[size] = tuple(made)
    return tuple(made)


@dataclass
class Words:
    """Words of a slice of rows: their row (from 0), their hash, and where each row's words begin."""

    row: np.ndarray
    code: np.ndarray
    first: np.ndarray  # length rows + 1


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and each row's offsets in them; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``limit`` bytes of text, or a single longer row."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_buffer(batch.column(batch.schema.get_field_index(column)))[1])
    total, start = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > limit:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += size
    yield batch.slice(start)


def words_of(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """The words of every text, in order; ``separators`` marks the byte values that no word holds."""
    data, offsets = text_buffer(texts)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~separators[data]
    before, after = np.empty(n + 1, bool), np.empty(n + 1, bool)
    before[0], before[1:] = False, inside
    after[:n], after[n] = inside, False
    before[offsets], after[offsets] = False, False  # a row's end also ends its last word
    start = np.flatnonzero(inside & ~before[:n])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    power, inverse = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:n], out=sums[1:])
    code = mixed((sums[end] - sums[start]) * inverse[start])
    first = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), code, first)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each row's runs begin (rows + 1).

    A row with fewer words has one run, its whole sequence; a row without words has none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    code = length.astype(np.uint64)
    padded = np.concatenate([words.code, np.zeros(size, np.uint64)])
    for k in range(size):
        code += np.where(length > k, padded[at + k], np.uint64(0)) * weights[k]
    return mixed(code), first
