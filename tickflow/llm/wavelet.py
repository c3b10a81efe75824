"""Wavelet matrix: a sequence of symbols as bit planes that answer access, counting and search."""

from __future__ import annotations

import numpy as np
import zstandard

_ONE = np.uint64(1)


class _Plane:
    """One bit per position, with the number of ones before any position."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        mask = (_ONE << (at & 63).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & _ONE).astype(bool)

    def bits(self, n: int) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=n, bitorder="little").view(bool)


class WaveletMatrix:
    """Positions are sorted stably by one bit after another, highest first; a plane holds each bit.

    Symbols are numbered by value within the sequence, so there are only as many planes as its own
    alphabet needs.
    """

    def __init__(self, n: int, alphabet: np.ndarray, planes: list[np.ndarray]):
        self.n, self.alphabet = n, alphabet
        self.planes = [_Plane(words) for words in planes]
        self.zeros = [n - int(plane.before[-1]) for plane in self.planes]
        self._starts: np.ndarray | None = None

    @classmethod
    def build(cls, symbols: np.ndarray) -> WaveletMatrix:
        """Of a sequence of small non-negative integers."""
        present = np.bincount(symbols, minlength=1) > 0
        alphabet = np.flatnonzero(present)
        dense = (np.cumsum(present) - 1).astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        codes, planes = dense[symbols], []
        for level in reversed(range(max(0, int(len(alphabet) - 1).bit_length()))):
            bits = (codes >> level & 1).astype(bool)
            packed = np.zeros(len(codes) // 64 * 8 + 8, np.uint8)
            packed[: (len(codes) + 7) // 8] = np.packbits(bits, bitorder="little")
            planes.append(packed.view(np.uint64))
            codes = np.concatenate([codes[~bits], codes[bits]])
        return cls(len(codes), alphabet, planes)

    def symbols(self) -> np.ndarray:
        """The whole sequence."""
        codes = np.zeros(self.n, np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = plane.bits(self.n)
            above = np.empty_like(codes)
            above[~bits] = codes[:zeros]
            above[bits] = codes[zeros:] | np.uint32(1 << level)
            codes = above
        return self.alphabet[codes] if self.n else codes.astype(np.int64)

    def _code(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.alphabet):
            return np.zeros(len(symbols), np.int64), np.zeros(len(symbols), bool)
        if self.alphabet[-1] == len(self.alphabet) - 1:  # Symbols without gaps are their own numbers.
            return np.minimum(symbols, len(self.alphabet) - 1), symbols < len(self.alphabet)
        code = np.minimum(np.searchsorted(self.alphabet, symbols), len(self.alphabet) - 1)
        return code, self.alphabet[code] == symbols

    def access(self, at: np.ndarray) -> np.ndarray:
        """Symbols at the given positions."""
        code = np.zeros(len(at), np.int64)
        for plane, zeros in zip(self.planes, self.zeros):
            bit, ones = plane.get(at), plane.rank(at)
            code = code << 1 | bit
            at = np.where(bit, zeros + ones, at - ones)
        return self.alphabet[code]

    def _down(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            ones = plane.rank(at)
            at = np.where(code >> (len(self.planes) - 1 - level) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        code, known = self._code(symbols)
        if self._starts is None:
            every = np.arange(len(self.alphabet))
            self._starts = self._down(every, np.zeros(len(every), np.int64))
        return np.where(known, self._down(code, at) - self._starts[code], 0) if self.n else np.zeros(len(at), np.int64)

    def count(self, symbol: int) -> int:
        """Occurrences of a symbol."""
        return int(self.rank(np.array([symbol]), np.array([self.n]))[0])

    def occurrences(self, symbol: int) -> np.ndarray:
        """Positions of a symbol, ascending."""
        code, known = self._code(np.array([symbol]))
        if not known[0]:
            return np.zeros(0, np.int64)
        first = int(self._down(code, np.zeros(1, np.int64))[0])
        at = np.arange(first, first + self.count(symbol))
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = plane.bits(self.n)
            at = np.flatnonzero(bits)[at - zeros] if code[0] >> level & 1 else np.flatnonzero(~bits)[at]
        return at

    def to_bytes(self) -> bytes:
        """The sequence as one compressed value."""
        head = np.array([self.n, len(self.alphabet), len(self.planes)], "<u4")
        parts = [head, self.alphabet.astype("<u4"), *(plane.words.astype("<u8", copy=False) for plane in self.planes)]
        return zstandard.ZstdCompressor(level=1).compress(b"".join(part.tobytes() for part in parts))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        raw = zstandard.ZstdDecompressor().decompress(data)
        n, letters, planes = np.frombuffer(raw, "<u4", 3).tolist()
        words, at = n // 64 + 1, 12 + 4 * letters
        alphabet = np.frombuffer(raw, "<u4", letters, 12).astype(np.int64)
        return cls(n, alphabet, [np.frombuffer(raw, "<u8", words, at + 8 * words * i).copy() for i in range(planes)])
