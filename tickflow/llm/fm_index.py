"""FM-index: finds every occurrence of a phrase in a sequence by searching backwards."""

from __future__ import annotations

import numpy as np

from tickflow.llm.wavelet import WaveletMatrix


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in ascending order, compared over ``depth`` symbols at least.

    Prefix doubling: suffixes sorted by their first h symbols are sorted by 2h through the ranks of
    the suffixes h further on.  Without ``depth`` the order is complete.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    step, reach = 1, n if depth is None else depth
    ranks = np.empty(n, np.int64)
    ranks[order] = np.cumsum(np.diff(symbols[order], prepend=symbols[order[:1]]) != 0)
    while step < reach and n and ranks[order[-1]] < n - 1:
        key = ranks * (n + 1)
        key[: n - step] += ranks[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        ranks[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
        step *= 2
    return order


class FMIndex:
    """Of a sequence of positive integers.

    ``depth`` limits the suffix order for phrases that are all shorter; ``locate`` needs the complete
    order and walks back to the nearest kept suffix position, one in ``sample``.
    """

    def __init__(self, symbols: np.ndarray, depth: int | None = None, sample: int = 16):
        text = np.append(symbols, 0)
        self.order = order = suffix_order(text, depth)
        self.last = WaveletMatrix.build(text[order - 1])
        counts = np.bincount(text, minlength=1)
        self.first = np.cumsum(counts) - counts
        self.size = len(text)
        self.sample = sample
        self._kept = order % sample == 0
        self._kept_before = np.cumsum(self._kept) - self._kept
        self._positions = order[self._kept]
        if depth is None:
            del self.order

    def search(self, phrases: np.ndarray, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """For each row of equally long phrases, the range of suffixes that start with it.

        With ``own`` the phrases are known to occur. One whose last symbols occur only once is not
        searched further: its range is then the suffix that starts with those last symbols.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column]
            known = symbol < len(self.first)
            high[live[~known]] = low[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            both = self.last.rank(np.concatenate([symbol, symbol]), np.concatenate([low[live], high[live]]))
            low[live] = self.first[symbol] + both[: len(live)]
            high[live] = self.first[symbol] + both[len(live) :]
            live = live[low[live] + int(own) < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes with the given places in the order."""
        found, steps = np.zeros(len(rows), np.int64), 0
        live, at = np.arange(len(rows)), rows.copy()
        while len(live):
            kept = self._kept[at]
            found[live[kept]] = self._positions[self._kept_before[at[kept]]] + steps
            live, at = live[~kept], at[~kept]
            symbol = self.last.access(at) if len(at) else at
            at = self.first[symbol] + self.last.rank(symbol, at) if len(at) else at
            steps += 1
        return found
