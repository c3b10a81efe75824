"""Words of a text as 64-bit hashes, and rows of hashes combined into one."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random number for each byte; white space adds nothing to a word's hash.
_BYTES = np.where(_SPACE, 0, np.random.default_rng(13).integers(1, 2**63, 256)).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _ODD))


_POWERS = _powers(1024)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word between ASCII white space: its bytes weighted by their places in it."""
    data = np.frombuffer(text, np.uint8)
    space = _SPACE[np.frombuffer(b" " + text, np.uint8)]
    starts = np.flatnonzero(space[:-1] > space[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.append(starts[1:], len(data)) - starts
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    return mixed(np.add.reduceat(_BYTES[data[starts[0] :]] * powers[place], starts - starts[0]))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ values >> np.uint64(32)) * _ODD
    values = (values ^ values >> np.uint64(32)) * _ODD
    return values ^ values >> np.uint64(32)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive values."""
    combined = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length if len(combined) else 0):
        combined = mixed(combined + hashes[i : i + len(combined)] + np.uint64(i + 1))
    return combined
