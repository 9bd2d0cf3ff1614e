"""Elias-Fano codes of increasing numbers, searched many at a time, and files that hold them.

Each number is cut in two. The low bits are packed one after another. The high bits are
kept in unary in one bit vector, in which every zero closes the group of numbers with the
same high part; finding a group is finding a zero, by counts of bits.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyarrow import fs

U = np.uint64


class EliasFano:
    """An increasing sequence of distinct 64-bit numbers."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str = ""):
        self.size, self.width = (int(x) for x in arrays[name + "shape"])
        self.low, self.high, self.zeros = (arrays[name + part] for part in ("low", "high", "zeros"))

    @staticmethod
    def encode(values: np.ndarray, name: str = "") -> dict[str, np.ndarray]:
        """The arrays that hold the sorted values, named with a prefix."""
        size, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, ((top + 1) // max(size, 1)).bit_length() - 1)
        high = (values >> U(width)).astype(np.int64)
        bits = np.zeros(-(-(size + (top >> width) + 2) // 64) * 64, bool)
        bits[high + np.arange(size)] = True
        high_words = np.packbits(bits, bitorder="little").view(U)
        low = np.zeros(size * width // 64 + 2, U)
        if width and size:
            at = np.arange(size, dtype=np.int64) * width
            word, shift = at >> 6, (at & 63).astype(U)
            rest = values & U((1 << width) - 1)
            _merge(low, word, rest << shift)
            _merge(low, word + 1, np.where(shift > 0, rest >> (U(63) - np.maximum(shift, U(1)) + U(1)), U(0)))
        counts = np.bitwise_count(high_words).astype(np.int64)
        return {name + "shape": np.array([size, width]), name + "low": low, name + "high": high_words,
                name + "zeros": np.arange(len(counts)) * 64 - (np.cumsum(counts) - counts)}

    def _low(self, index: np.ndarray) -> np.ndarray:
        at = index * self.width
        word, shift = at >> 6, (at & 63).astype(U)
        value = self.low[word] >> shift
        value |= np.where(shift > 0, self.low[word + 1] << (U(64) - np.maximum(shift, U(1))), U(0))
        return value & U((1 << self.width) - 1)

    def _group_end(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have this high part or a smaller one."""
        word = np.searchsorted(self.zeros, high, side="right") - 1
        left, bits = high - self.zeros[word], ~self.high[word]
        place = np.zeros(len(high), U)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count((bits >> place) & U((1 << step) - 1)).astype(np.int64)
            beyond = left >= below
            left -= below * beyond
            place += U(step) * beyond
        return word * 64 + place.astype(np.int64) - high

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value in the sequence, or -1."""
        found = np.full(len(values), -1)
        if not self.size:
            return found
        high = (values >> U(self.width)).astype(np.int64)
        known = np.flatnonzero(high < self.zeros[-1] + 64 - np.bitwise_count(self.high[-1]))
        high, low = high[known], values[known] & U((1 << self.width) - 1)
        start = np.where(high > 0, self._group_end(np.maximum(high - 1, 0)), 0)
        stop = end = self._group_end(high)
        searching = np.flatnonzero(start < stop)
        start, stop = start.copy(), stop.copy()
        while len(searching):
            middle = (start[searching] + stop[searching]) >> 1
            less = self._low(middle) < low[searching]
            start[searching[less]] = middle[less] + 1
            stop[searching[~less]] = middle[~less]
            searching = searching[start[searching] < stop[searching]]
        inside = np.flatnonzero(start < end)
        inside = inside[self._low(start[inside]) == low[inside]]
        found[known[inside]] = start[inside]
        return found


def _merge(words: np.ndarray, at: np.ndarray, bits: np.ndarray) -> None:
    """Set bits in the words at sorted places, several to a word."""
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    words[at[first]] |= np.bitwise_or.reduceat(bits, first)


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one file, each at a multiple of 8 bytes."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    head = json.dumps([[k, a.dtype.str, len(a)] for k, a in arrays.items()]).encode()
    head += b" " * (-len(head) % 8)
    with store.open_output_stream(path) as out:
        out.write(np.array([len(head)], np.int64).tobytes() + head)
        for a in arrays.values():
            out.write(a.tobytes() + b"\0" * (-a.nbytes % 8))


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory if the store is mounted, else read."""
    store, path = fs.FileSystem.from_uri(uri)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    data = source.read_buffer()
    size = int(np.frombuffer(data, np.int64, 1)[0])
    at, out = 8 + size, {}
    for name, kind, length in json.loads(bytes(data[8:at])):
        out[name] = np.frombuffer(data, np.dtype(kind), length, at)
        at += -(-out[name].nbytes // 8) * 8
    return out
