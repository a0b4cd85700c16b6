"""Words of many texts as one array of numbers, which numpy can compare and hash at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

#: Bytes of text whose words are laid out together, which bounds the memory of a task.
BLOCK_BYTES = 4 << 20


def blocks(texts: Sequence[bytes | None], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` in order; a range ends with the text that fills ``block_bytes``."""
    start = size = 0
    for n, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= block_bytes:
            yield start, n
            start, size = n, 0
    if start < len(texts):
        yield start, len(texts)


class WordCodes:
    """The words of some texts, one after another: runs of bytes without ASCII white space.

    ``words`` holds them as bytes, ``codes`` a number per word, equal for equal words, ``distinct`` the word of each
    number.  Text ``n`` has the words from ``starts[n]`` up to ``starts[n + 1]``; ``text`` and ``at`` say for every
    word which text it is from and how many words of that text come before it.
    """

    def __init__(self, texts: Sequence[bytes | None]):
        split = [(text or b"").split() for text in texts]
        self.words = list(chain.from_iterable(split))
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.distinct = list(set(self.words))
        number = dict(zip(self.distinct, range(len(self.distinct)), strict=True))
        self.codes = np.fromiter(map(number.__getitem__, self.words), np.int64, len(self.words))
        self.text = np.repeat(np.arange(len(split)), self.sizes)
        self.at = np.arange(len(self.words)) - self.starts[self.text]

    def joined(self, keep: np.ndarray) -> list[bytes]:
        """Every text as its words with ``keep``, joined by one blank."""
        words, places = self.words, np.flatnonzero(keep)
        ends = np.searchsorted(places, self.starts).tolist()
        order = places.tolist()
        return [b" ".join([words[p] for p in order[a:b]]) for a, b in zip(ends, ends[1:], strict=False)]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges from ``starts`` up to ``ends``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
