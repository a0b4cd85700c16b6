"""Splitting text into the pieces that byte-level BPE vocabularies encode one by one."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np
import regex

#: The split pattern published with the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_pieces = regex.compile(PATTERN).findall
_before_word = re.compile(r" (?=\S)").split


def pieces(text: str) -> list[str]:
    """What :data:`PATTERN` cuts ``text`` into."""
    return [text] if text.isalpha() or text[:1] == " " and text[1:].isalpha() else _pieces(text)


class Chunks:
    """Texts cut before every blank that a visible character follows, each distinct chunk kept once.

    :data:`PATTERN` always starts a piece at such a blank, so the pieces of a text are those of its chunks, and work
    on the distinct chunks serves all texts.  ``texts`` has an array of chunk numbers per text, ``chunks`` the chunk
    of each number.
    """

    def __init__(self, texts: Iterable[str | None]):
        # Only the first chunk of a text lacks the leading blank.  No other chunk goes on with white space after it,
        # so a blank in that place can mark the first one, and the others are numbered without theirs.
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.texts = []
        for text in texts:
            first, *others = _before_word(text or "")
            self.texts.append(np.fromiter(map(numbers.__getitem__, [" " + first, *others]), np.int32, len(others) + 1))
        self.chunks = [c[1:] if c[0] == " " else " " + c for c in numbers]

    def pieces(self) -> list[list[str]]:
        """The pieces of every chunk."""
        return list(map(pieces, self.chunks))
