"""A trie of word pairs and their successors in Elias-Fano form, read from memory-mapped files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np

_ZEROS = np.array([8 - bin(b).count("1") for b in range(256)], np.int64)
# Position of the k-th zero bit (from the lowest) of each byte.
_NTH_ZERO = np.array([([i for i in range(8) if not b >> i & 1] + [8] * 8)[:8] for b in range(256)], np.int64)


class EliasFano:
    """Rising 64-bit numbers in little more than two bits each, plus their low bits.

    The high part of number ``i`` is the number of zeros before the ``i``-th one of a bit
    string, so all numbers with the same high part lie between two zeros.
    """

    def __init__(self, numbers: np.ndarray, folder: Path, name: str):
        n = len(numbers)
        top = int(numbers[-1]) if n else 0
        self.n, self.shift = n, max((top // max(n, 1)).bit_length() - 1, 0)
        high = (numbers >> np.uint64(self.shift)).astype(np.int64)
        self.buckets = (int(high[-1]) if n else 0) + 1
        bits = np.zeros(n + self.buckets, np.uint8)
        bits[high + np.arange(n)] = 1
        packed = np.packbits(bits, bitorder="little")
        if len(bits) % 8:  # bits past the end are no zeros
            packed[-1] |= np.uint8(0xFF << len(bits) % 8 & 0xFF)
        self.high = _mapped(packed, folder / f"{name}.high")
        # Zeros and ones before each block of 8 bytes.
        blocks = np.add.reduceat(_ZEROS[packed], np.arange(0, len(packed), 8))
        zeros = np.cumsum(blocks) - blocks
        self.zeros = _mapped(zeros, folder / f"{name}.zeros")
        self.ones = _mapped(64 * np.arange(len(zeros)) - zeros, folder / f"{name}.ones")
        self.low = _mapped(self._pack(numbers), folder / f"{name}.low")

    def _pack(self, numbers: np.ndarray) -> np.ndarray:
        low = numbers & np.uint64((1 << self.shift) - 1)
        at = np.arange(self.n, dtype=np.uint64) * np.uint64(self.shift)
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        out = np.zeros(self.n * self.shift // 64 + 2, np.uint64)
        np.bitwise_or.at(out, word, low << bit)
        np.bitwise_or.at(out, word + 1, (low >> np.uint64(1)) >> (np.uint64(63) - bit))
        return out

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i.astype(np.uint64) * np.uint64(self.shift)
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        value = (self.low[word] >> bit) | ((self.low[word + 1] << np.uint64(1)) << (np.uint64(63) - bit))
        return value & np.uint64((1 << self.shift) - 1)

    def _position(self, k: np.ndarray, before: np.ndarray, flip: int) -> np.ndarray:
        """Position of the ``k``-th zero, or with all bits flipped of the ``k``-th one."""
        block = np.searchsorted(before, k, side="right") - 1
        left, at = k - before[block], block * 8
        for _ in range(7):
            zeros = _ZEROS[self.high[np.minimum(at, len(self.high) - 1)] ^ flip]
            go = left >= zeros
            left, at = np.where(go, left - zeros, left), at + go
            if not go.any():
                break
        return at * 8 + _NTH_ZERO[self.high[at] ^ flip, left]

    def _zero(self, k: np.ndarray) -> np.ndarray:
        return self._position(k, self.zeros, 0)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions ``i``."""
        high = (self._position(i, self.ones, 0xFF) - i).astype(np.uint64)
        return (high << np.uint64(self.shift)) | self._low(i)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Position of each ``x``, or -1 where it is not among the numbers."""
        found = np.full(len(x), -1, np.int64)
        high = (x >> np.uint64(self.shift)).astype(np.int64)
        open_ = np.flatnonzero(high < self.buckets) if self.n else np.zeros(0, np.int64)
        high, low = high[open_], x[open_] & np.uint64((1 << self.shift) - 1)
        at = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0)
        end = self._zero(high) - high
        while len(open_):  # along the numbers with the same high part
            more = at < end
            open_, at, end, low = open_[more], at[more], end[more], low[more]
            here = self._low(at)
            found[open_[here == low]] = at[here == low]
            more = here < low
            open_, at, end, low = open_[more], at[more] + 1, end[more], low[more]
        return found


def _mapped(array: np.ndarray, path: Path) -> np.ndarray:
    array.tofile(path)
    return np.memmap(path, array.dtype, "r") if len(array) else array


def quantised(values: np.ndarray, missing: float) -> tuple[np.ndarray, np.ndarray]:
    """A byte for each positive value, and what each byte stands for; 0 stands for ``missing``.

    Up to 255 different values are kept as they are. More share bins of equal ratio, each
    standing for the mean of its values.
    """
    distinct, at = np.unique(values.astype(np.float32), return_inverse=True)
    if len(distinct) > 255:
        place = np.log(distinct / distinct[0]) / np.log(distinct[-1] / distinct[0])
        codes = np.minimum(place * 255, 254).astype(np.int64)
        held = np.bincount(codes, minlength=255)
        distinct = np.bincount(codes, distinct, 255) / np.maximum(held, 1)
        at = codes[at]
    return (at + 1).astype(np.uint8), np.append(missing, distinct).astype(np.float32)


class ContextTrie:
    """Contexts and their successors, two levels joined by rising pointers, a byte for each node.

    ``contexts`` rise; ``sizes`` are their numbers of successors, which rise within each context.
    """

    def __init__(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray, context_codes: np.ndarray, codes: np.ndarray):
        self.folder = tempfile.TemporaryDirectory(prefix="trie-")
        folder = Path(self.folder.name)
        self.least = contexts[0] if len(contexts) else np.uint64(0)
        self.contexts = EliasFano(contexts - self.least, folder, "contexts")
        self.pointers = EliasFano(np.append(0, np.cumsum(sizes)).astype(np.uint64), folder, "pointers")
        self.successors = _mapped(successors.astype(np.uint32), folder / "successors")
        self.context_codes = _mapped(context_codes, folder / "context-codes")
        self.codes = _mapped(codes, folder / "codes")

    def find(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the contexts and of the successors asked for in each, 0 where unknown."""
        rank = np.full(len(contexts), -1, np.int64)
        above = np.flatnonzero(contexts >= self.least)
        rank[above] = self.contexts.find(contexts[above] - self.least)
        known = np.flatnonzero(rank >= 0)
        of_contexts, start, end = np.zeros(len(contexts), np.uint8), np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
        of_contexts[known] = self.context_codes[rank[known]]
        start[known], end[known] = self.pointers.get(rank[known]), self.pointers.get(rank[known] + 1)
        out = np.zeros(len(successors), np.uint8)
        low, high = np.repeat(start, sizes), np.repeat(end, sizes)
        open_ = np.flatnonzero(low < high)
        low, high, asked = low[open_], high[open_], successors[open_]
        while len(open_):  # halve each context's range until its successor is met
            middle = (low + high) >> 1
            here = self.successors[middle]
            met = here == asked
            out[open_[met]] = self.codes[middle[met]]
            less = here < asked
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            more = ~met & (low < high)
            open_, low, high, asked = open_[more], low[more], high[more], asked[more]
        return of_contexts, out

    def close(self) -> None:
        del self.contexts, self.pointers, self.successors, self.context_codes, self.codes
        self.folder.cleanup()
