"""Token counts at every prefix of a text, without encoding any prefix.

The encoding of a word's prefix ends in exactly one token that fits what comes before it: two encodings may stand
side by side if no merge would ever have crossed the border between their last and first token.  So one pass over a
word finds, for every prefix, its last token and its count, from the counts of shorter prefixes.  A text's count is
the sum over its words, and a budget question is answered from the sums and the table of one word.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.pretokens import Chunks, pieces

#: Characters of the longest contraction in the split pattern; a prefix of a longer word is one word.
CONTRACTION = 3


def read_tokenizer(path: str) -> str:
    """The content of a byte-level BPE tokenizer's JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _visible_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class PrefixCounter:
    """Exact token counts of texts and of their prefixes for one tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        of = _visible_bytes()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.specials = [t["content"] for t in spec.get("added_tokens", ())]
        #: Per token: the rank of the merge that makes it (-1: a single byte) and its two parts.
        self.rank = {bytes([b]): -1 for b in range(256)}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.merge: dict[tuple[bytes, bytes], int] = {}
        for rank, (a, b) in enumerate(merges):
            pair = bytes(map(of.__getitem__, a)), bytes(map(of.__getitem__, b))
            self.merge[pair] = self.rank[pair[0] + pair[1]] = rank
            self.parts[pair[0] + pair[1]] = pair
        #: Lengths of the tokens that end in each two bytes, longest first.
        self.lengths: dict[bytes, list[int]] = {}
        for token in sorted(self.rank, key=len, reverse=True):
            sizes = self.lengths.setdefault(token[-2:], [])
            if sizes[-1:] != [len(token)]:
                sizes.append(len(token))
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.table: tuple[bytes, list[int], list[bytes]] = (b"", [0], [b""])

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the border of two adjacent tokens while they are being built.

        Looks back in time: undoing the later of the two latest merges gives the pair that met at the border before.
        It would have been merged if its own merge came before the one that took either of them away; among equal
        merges the leftmost comes first.
        """
        left_gone = right_gone = len(self.merge)
        while True:
            crossing = self.merge.get((left, right))
            if crossing is not None and crossing < left_gone and crossing <= right_gone:
                return False
            made_left, made_right = self.rank[left], self.rank[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_gone, left = made_left, self.parts[left][1]
            else:
                right_gone, right = made_right, self.parts[right][0]

    def word_prefixes(self, word: bytes) -> list[int]:
        """Token counts of ``word[:0]``, ``word[:1]``, ... up to the whole word.

        The last word's table is continued from where the two words part, so sorted words cost their new ends.
        """
        before, counts, last = self.table
        same = 0
        for a, b in zip(before, word, strict=False):
            if a != b:
                break
            same += 1
        del counts[same + 1 :], last[same + 1 :]
        apart, rank, lengths = self.apart, self.rank, self.lengths
        for end in range(same + 1, len(word) + 1):
            for size in (*lengths.get(word[max(0, end - 2) : end], ()), 1):
                start = end - size
                token = word[max(0, start) : end]
                if start < 0 or token not in rank:
                    continue
                if start:
                    pair = last[start], token
                    if pair not in apart:
                        apart[pair] = self._stay_apart(*pair)
                    if not apart[pair]:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        self.table = word, counts, last
        return counts

    def _plain(self, text: str) -> list[str]:
        """The text between the tokenizer's special strings, each of which is one token."""
        parts = [text]
        for special in self.specials:
            parts = [p for part in parts for p in part.split(special)]
        return parts

    def count_chunks(self, texts: Iterable[str]) -> tuple[Chunks, np.ndarray]:
        """The chunks of ``texts`` and the tokens of each distinct one."""
        found = Chunks(texts)
        parts = found.pieces()
        words = {w: w.encode("utf-8", "surrogatepass") for w in set(chain.from_iterable(parts))}
        counts = {w: self.word_prefixes(b)[-1] for w, b in sorted(words.items(), key=itemgetter(1))}
        return found, np.array([sum([counts[p] for p in ps]) for ps in parts], np.int64)

    def measure(self, texts: Sequence[str], budget: int) -> list[tuple[int, int]]:
        """Per text its tokens, special strings counted as their one token, and how many characters fit ``budget``.

        The prefix that fits ends where the first word runs over the budget.  Inside that word the longest prefix
        that fits counts; a special string is never cut.
        """
        plain = [self._plain(text) for text in texts]
        found, counts = self.count_chunks(p for parts in plain for p in parts)
        numbers, out = iter(found.texts), []
        for text, parts in zip(texts, plain, strict=True):
            chunks = [next(numbers) for _ in parts]
            total = len(parts) - 1 + sum(int(counts[c].sum()) for c in chunks)
            fits = len(text) if total <= budget else self._fitting_chars(text, parts, chunks, found.chunks, counts, budget)
            out.append((total, fits))
        return out

    def _fitting_chars(self, text: str, parts: list[str], chunks: list[np.ndarray], words: list[str], counts: np.ndarray, budget: int) -> int:
        used = at = 0
        for n, part in enumerate(parts):
            if n:
                if used == budget:
                    return at
                used, at = used + 1, at + next(len(s) for s in self.specials if text.startswith(s, at))
            sums = used + np.cumsum(counts[chunks[n]])
            over = int(np.searchsorted(sums, budget, side="right"))
            at_word = at + sum(len(words[c]) for c in chunks[n][:over].tolist())
            if over < len(sums):
                left = budget - (int(sums[over - 1]) if over else used)
                return at_word + self.fitting_prefix(words[chunks[n][over]], left)
            used, at = int(sums[-1]), at_word
        return at

    def fitting_prefix(self, chunk: str, budget: int) -> int:
        """Characters of the longest prefix of a chunk that has at most ``budget`` tokens.

        A cut may change how its word and the two before it fall into words, but nothing ahead of these.  So only
        cuts near the word that goes over the budget are tried, and those inside a longer word are read from its table.
        """
        words = pieces(chunk)
        start = [0, *accumulate(map(len, words))]
        tables = [w.encode("utf-8", "surrogatepass") for w in words]
        before = [0, *accumulate(self.word_prefixes(b)[-1] for b in tables)]
        last = len(words) - 1
        for n in range(min(last, bisect_right(before, budget) + 2), -1, -1):
            size, ahead = len(words[n]), max(0, n - 2)
            if size > CONTRACTION:
                table = np.array(self.word_prefixes(tables[n]))
                ends = np.flatnonzero(np.append(np.frombuffer(tables[n], np.uint8) & 0xC0, 0) != 0x80)
                fits = np.flatnonzero(table[ends[2:]] <= budget - before[n])
                if len(fits):
                    return start[n] + 2 + int(fits[-1])
                size = 1
            for end in range(start[n] + size, start[n], -1):
                cut = pieces(chunk[start[ahead] : end])
                if before[ahead] + sum(self.word_prefixes(w.encode("utf-8", "surrogatepass"))[-1] for w in cut) <= budget:
                    return end
        return 0


def token_counts(text: Column, tokenizer: str, budget: int) -> Column:
    """Struct column: ``n_tokens`` of the whole text and ``fitting_chars``, how much of it ``budget`` tokens hold."""

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(tokenizer)
        for texts in batches:
            rows = counter.measure([text or "" for text in texts], budget)
            yield pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"], dtype="int64")

    return of(text)


def with_token_counts(docs: DataFrame, tokenizer: str, budget: int = 1024, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` of the whole text.

    Null and empty texts have no bytes and no tokens.  Repeated rows get the same counts, an empty table stays
    empty, and input columns named like the new ones are replaced.
    """
    text = F.col(text_col)
    counted = docs.withColumns(
        {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": token_counts(text, tokenizer, budget)}
    )
    return counted.withColumns(
        {"n_tokens": F.col("n_tokens.n_tokens"), "over_limit": F.col("n_tokens.n_tokens") > budget, "fitting_chars": F.col("n_tokens.fitting_chars")}
    )
