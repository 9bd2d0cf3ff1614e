"""Words of many texts at once, as arrays: positions and 64-bit hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. The functions read the UTF-8 bytes of an Arrow text column
directly, so a task spends no time on Python strings. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_NO_LETTER = np.ones(256, bool)     # every byte beyond ASCII counts as part of a letter
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {flag: _byte_codes(flag) for flag in (False, True)}
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least `size` of them."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece hold at most `limit` bytes, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each text begins (and the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """All words of some texts, in order."""

    data: np.ndarray      # bytes of the texts
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    hash: np.ndarray      # 64-bit hash of each word's bytes
    first: np.ndarray     # index of each text's first word; one more entry at the end

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: pa.Array, lower: bool = True, letters: bool = False) -> Words:
    """Find and hash the words of all texts; `lower` treats A-Z as a-z.

    With `letters`, words are runs of letters instead, so punctuation ends them.
    """
    data, offsets = text_bytes(texts)
    size = len(data)
    if size == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~(_NO_LETTER if letters else _SPACE)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = heads[1:] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, span_hash(prefix_hash(data, lower), start, end), np.searchsorted(start, offsets))


def prefix_hash(data: np.ndarray, lower: bool = True) -> np.ndarray:
    """Running polynomial hash of the bytes, from which span_hash reads any substring's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[lower][data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end; equal substrings have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, len(sums))[start])


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words, and the index of each text's first run.

    A text of fewer words, but at least one, has a single run of all its words.
    """
    counts = np.diff(found.first)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], runs)
    last = np.repeat(found.first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        here = at + k
        value = found.hash[np.minimum(here, len(found.hash) - 1)] if len(at) else out
        out = np.where(here < last, mix(out * np.uint64(_BASE) + value), out)
    return out, first


def distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, with new first indexes."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    values, text = values[order], text[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[keep], np.searchsorted(text[keep], np.arange(len(first)))
