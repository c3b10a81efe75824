"""Token ids of whole texts: a byte-level encoder that looks up pieces of text it has met before."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tickflow.llm.common import grouped_ranges

#: The file of the default vocabulary in the folder that TOKENIZER_DIR names.
BYTE_BPE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """Path of the default vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


#: How a byte-level tokenizer splits a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def _recent_letters() -> regex.Pattern:
    """Letters and digits so new that libraries disagree about them, depending on their Unicode version."""
    every = "".join(chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000)
    new = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    starts = [c for c, before in zip(new, [-1, *new]) if c != before + 1]
    ends = [c for c, after in zip(new, [*new[1:], -1]) if c != after - 1]
    return regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends)) + "]" if new else r"(?!)")


def split_words(text: str) -> list[str]:
    """The words that are merged separately, as the tokenizers library cuts them."""
    if text.isascii() or not _recent_letters().search(text):
        return WORDS.findall(text)
    parts = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in parts]


#: Takes distinct words; returns all their ids one after the other, and the number of ids of each.
WordIds = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for, and gives the ids of each."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.ids, self.starts = array("I"), array("q", [0])

    def __missing__(self, key) -> int:
        self.new.append(key)
        number = self[key] = len(self)
        return number

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """The ids of the keys in ``new``."""
        self.starts.frombytes((np.cumsum(sizes, dtype=np.int64) + self.starts[-1]).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())
        self.new = []

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the numbered keys one after the other, and the number of ids of each key."""
        starts = np.frombuffer(self.starts, np.int64)
        first = starts[numbers]
        sizes = starts[numbers + 1] - first
        ids = np.frombuffer(self.ids, np.uint32) if len(self.ids) else np.zeros(0, np.uint32)
        return ids[grouped_ranges(first, sizes)], sizes


class _Pieces(Numbers):
    """Pieces of text between spaces.  Number 0 is for those that start with white space and join the one before."""

    def __init__(self):
        super().__init__()
        self[""] = 0
        self.starts.append(0)

    def __missing__(self, piece) -> int:
        if type(piece) is str and piece[0] in _BLANK:
            return 0
        return super().__missing__(piece)


_BLANK = frozenset(c for c in map(chr, range(0x3001)) if c.isspace())


class PieceEncoder:
    """Encodes texts as byte-level BPE does, given the ids of single words.

    Words are never merged across a space that is followed by a visible character, so the text
    between such spaces has the same ids wherever it stands.  New pieces are gathered over all texts
    of a call and their new words encoded together.  ``max_known`` bounds the memory; beyond it
    pieces and words are forgotten and encoded anew.
    """

    def __init__(self, word_ids: WordIds, max_known: int = 450_000):
        self._word_ids, self._max = word_ids, max_known
        self._pieces, self._words = _Pieces(), Numbers()

    def _numbers(self, text: str) -> list[int]:
        known = self._pieces
        first, *rest = text.split(" ")
        # A text's first piece has no space before it; a tuple keeps it apart from the same piece elsewhere.
        numbers = [known[(first,)], *map(known.__getitem__, rest)]
        if 0 not in numbers:
            return numbers
        joined = [first]
        for piece in rest:
            if not piece or piece[0] in _BLANK:
                joined[-1] += " " + piece
            else:
                joined.append(piece)
        return [known[(joined[0],)], *map(known.__getitem__, joined[1:])]

    def _learn(self) -> None:
        words, sizes = [], []
        for piece in self._pieces.new:
            if type(piece) is str and piece.isalpha():
                words.append(" " + piece)
                sizes.append(1)
            else:
                some = split_words(piece[0] if type(piece) is tuple else " " + piece)
                words.extend(some)
                sizes.append(len(some))
        numbers = np.fromiter(map(self._words.__getitem__, words), np.int64, len(words))
        if self._words.new:
            self._words.add(*self._word_ids(self._words.new))
        ids, lengths = self._words.look_up(numbers)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        self._pieces.add(ids, np.diff(ends))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text."""
        if len(self._pieces) + len(self._words) > self._max:
            self._pieces, self._words = _Pieces(), Numbers()
        numbers = [self._numbers(text) for text in texts]
        if self._pieces.new:
            self._learn()
        sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
        flat = np.empty(int(sizes.sum()), np.int64)
        at = 0
        for some in numbers:
            flat[at : at + len(some)] = some
            at += len(some)
        ids, lengths = self._pieces.look_up(flat)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(ends[np.cumsum(sizes)], prepend=0)


def byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class LibraryEncoder:
    """Encodes texts exactly as the tokenizers library does with the file at ``path``.

    The strings of special tokens inside a text become those tokens, or ordinary text if ``literal``.
    """

    def __init__(self, path: str, literal: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [] if literal else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._merge, self._letters = self._tokenizer.model.tokenize, byte_letters()
        self._pieces = PieceEncoder(self._word_ids)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        merge, letters = self._merge, self._letters
        ids = [[t.id for t in merge(word.encode().decode("latin-1").translate(letters))] for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for some in ids for i in some), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text."""
        marked = [i for special in self._special for i, text in enumerate(texts) if special in text]
        if not marked:
            return self._pieces.encode(texts)
        plain = list(texts)
        for i in marked:
            plain[i] = ""
        ids, sizes = self._pieces.encode(plain)
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for i in marked:
            parts[i] = np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(part) for part in parts])


@lru_cache(maxsize=1)
def encoder(path: str, literal: bool = False) -> LibraryEncoder:
    """This process's encoder of the tokenizer file at ``path``."""
    return LibraryEncoder(path, literal)


def text_blocks(texts: list[str], max_chars: int = 1_500_000):
    """Slices of a list of texts with about ``max_chars`` characters each, for bounded memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= max_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
