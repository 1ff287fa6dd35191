"""A compact n-gram trie on Elias-Fano sequences, searched for many n-grams at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CODES = 256  # levels of a quantized probability
_ROWS = 1 << 15


class EliasFano:
    """A sequence of numbers that never fall, in about two bits a number more than its mean gap needs.

    The low bits of each number lie packed side by side.  Its high part is
    written in unary: one set bit for each number, one clear bit for each step up.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, dtype=np.uint64)
        self.count = len(values)
        top = int(values[-1]) if self.count else 0
        self.width = max(0, (top // max(1, self.count)).bit_length() - 1)
        self.low = self._pack(values & np.uint64((1 << self.width) - 1))
        high = (values >> np.uint64(self.width)).astype(np.int64)
        size = self.count + (top >> self.width) + 2
        bits = np.zeros(-(-size // 64) * 64, dtype=np.uint8)
        bits[high + np.arange(self.count)] = 1
        self.high = np.packbits(bits, bitorder="little")
        ones = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        self.ones = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _pack(self, low: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(16, dtype=np.uint8)
        bits = (low[:, None] >> np.arange(self.width, dtype=np.uint64)) & np.uint64(1)
        return np.concatenate([np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.zeros(16, np.uint8)])

    def _low(self, index: np.ndarray) -> np.ndarray:
        """The low bits of the numbers at ``index``."""
        if not self.width:
            return np.zeros(len(index), dtype=np.int64)
        bit = index * self.width
        nine = self.low[(bit >> 3)[:, None] + np.arange(8)].astype(np.uint64)
        word = (nine << (np.arange(8, dtype=np.uint64) * np.uint64(8))).sum(axis=1, dtype=np.uint64)
        return ((word >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Position of the set (or clear) bit number ``rank``."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, rank, side="right") - 1
        result = np.empty(len(rank), dtype=np.int64)
        for first in range(0, len(rank), _ROWS):
            part = slice(first, first + _ROWS)
            bits = np.unpackbits(self.high[word[part, None] * 8 + np.arange(8)], axis=1, bitorder="little")
            reached = np.cumsum(bits if bit else 1 - bits, axis=1, dtype=np.uint8)
            result[part] = word[part] * 64 + (reached <= (rank[part] - before[word[part]])[:, None]).sum(axis=1)
        return result

    def get(self, index: np.ndarray) -> np.ndarray:
        """The numbers at ``index``."""
        return ((self._select(index, 1) - index) << self.width) | self._low(index)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """For each value, the index of the first number that is not smaller, or the length."""
        if not self.count:
            return np.zeros(len(values), dtype=np.int64)
        most = int(self.zeros[-1]) - 1
        high, low = values >> self.width, values & ((1 << self.width) - 1)
        beyond = high >= most
        high = np.minimum(high, most)
        begin = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) + 1 - high, 0)
        end = np.minimum(self._select(high, 0) - high, self.count)
        end = np.maximum(begin, end)
        while (open_ := begin < end).any():
            middle = (begin + end) >> 1
            smaller = open_ & (self._low(np.minimum(middle, self.count - 1)) < low)
            begin, end = np.where(smaller, middle + 1, begin), np.where(open_ & ~smaller, middle, end)
        return np.where(beyond, self.count, begin)


def quantize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each value and the 256 numbers that the bytes stand for, equally often used."""
    if not len(values):
        return np.zeros(0, dtype=np.uint8), np.zeros(CODES)
    order = np.argsort(values, kind="stable")
    codes = np.empty(len(values), dtype=np.uint8)
    codes[order] = np.arange(len(values)) * CODES // len(values)
    sums, counts = np.bincount(codes, values, CODES), np.bincount(codes, minlength=CODES)
    return codes, sums / np.maximum(counts, 1)


@dataclass
class Level:
    """The n-grams of one length, ordered by context and word.

    ``pointers`` says where each context's words begin.  ``words`` holds the
    words as one rising sequence: each context adds to where the last ended.
    """

    pointers: EliasFano
    words: EliasFano
    probability: np.ndarray
    probabilities: np.ndarray
    backoff: np.ndarray
    backoffs: np.ndarray

    @staticmethod
    def build(context: np.ndarray, word: np.ndarray, contexts: int, probability: np.ndarray,
              backoff: np.ndarray) -> Level:
        """From n-grams sorted by context number and word; both logarithms are quantized."""
        starts = np.searchsorted(context, np.arange(contexts + 1))
        filled = np.flatnonzero(np.diff(starts))
        last = word[starts[filled + 1] - 1] + 1
        base = np.zeros(contexts, dtype=np.int64)
        base[filled] = np.cumsum(last) - last
        codes, numbers = quantize(probability)
        weights, steps = quantize(backoff)
        return Level(EliasFano(starts), EliasFano(word + base[context] if len(word) else word),
                     codes, numbers, weights, steps)

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The number of each n-gram, or -1; a context of -1 has none."""
        result = np.full(len(context), -1, dtype=np.int64)
        asked = np.flatnonzero(context >= 0)
        if not len(asked) or not self.words.count:
            return result
        begin, end = self.pointers.get(context[asked]), self.pointers.get(context[asked] + 1)
        asked, begin, end = asked[begin < end], begin[begin < end], end[begin < end]
        if not len(asked):
            return result
        base = np.where(begin > 0, self.words.get(np.maximum(begin - 1, 0)) + 1, 0)
        wanted = base + word[asked]
        found = self.words.successor(wanted)
        inside = found < end
        same = inside.copy()
        same[inside] = self.words.get(found[inside]) == wanted[inside]
        result[asked[same]] = found[same]
        return result
