"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Encoding text by text repeats the same merges for the same words.  Here the distinct words of a batch of texts
are laid out in one sequence, an inverted index lists the positions of every mergeable token pair, and merges are
replayed over all words at once, lowest rank first, touching only the neighbours of what was merged.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.pretokens import Chunks, pieces

#: No token: a word's end, a place whose token was merged into the one before, or a pair that does not merge.
NONE = -1
#: Characters of text whose words are laid out together, which bounds the memory of a task.
BLOCK_CHARS = 6 << 20
#: Chunks whose tokens a task remembers from one block to the next; it forgets them all when there are more.
KNOWN_CHUNKS = 200_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line a token's bytes in base 64, a blank and its rank, which is its id."""
    with open(path, "rb") as f:
        return f.read()


class Codec:
    """Encoder and decoder for one rank file; tokens are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Packed tokens of chunks that earlier texts had.
        self.known: dict[str, bytes] = {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of adjacent tokens that merge, as ``left << 32 | right``, in order, and the ranks of what they make."""
        ranks = self.ranks
        made = sorted(
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        pairs, results = np.array(made, np.int64).reshape(-1, 2).T.copy()
        return pairs, results

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two adjacent tokens make; -1 if there is none or a word ends between them."""
        pairs, results = self.merges
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        return np.where((pairs[at] == pair) & (left >= 0) & (right >= 0), results[at], NONE)

    def _mergeable(self, rank: int, places: np.ndarray, word: np.ndarray, ids: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Which of the ``places`` of a rank merge next: in each word all up to the first that lets another pair go first.

        Of places that overlap, as in a run of one letter, every other one merges.
        """
        now = np.diff(word, prepend=-1) != 0
        several = np.flatnonzero(~now | np.append(~now[1:], False))
        if not len(several):
            return now
        at, order = places[several], np.arange(len(several))
        alone = np.append(True, after[at[:-1]] != at[1:])
        several = several[(order - np.maximum.accumulate(np.where(alone, order, 0))) % 2 == 0]
        at, first = places[several], now[several]
        follower = after[after[at]]
        touching = np.append(False, follower[:-1] == at[1:])  # the token before is one that this merge just made
        token = np.full(len(at), rank)
        made = self._pair_ranks(np.where(touching, rank, ids[before[at]]), token), self._pair_ranks(token, ids[follower])
        stops = np.cumsum(sum((m >= 0) & (m <= rank) for m in made) > 0)
        stops = np.append(0, stops[:-1])
        now[several] = stops == stops[first][np.cumsum(first) - 1]
        return now

    def replay(self, words: Sequence[bytes]) -> list[bytes]:
        """The packed tokens of every word.

        A rank is applied to all its places from the left, in all words at once.  Where a merge makes room for one of
        the same or a lower rank, the word's later places wait, because that one comes first.
        """
        if not words:
            return []
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        ids = self.bytes[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        ids[ends] = NONE
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends, prepend=-1))
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        rank_at = np.append(self._pair_ranks(ids[:-1], ids[1:]), NONE)
        order = np.argsort(rank_at, kind="stable")[np.count_nonzero(rank_at < 0) :]
        due, starts = np.unique(rank_at[order], return_index=True)
        index = dict(zip(due.tolist(), np.split(order.astype(np.int32), starts[1:]), strict=False))
        made: dict[int, list[int]] = {}  # places that merges made, by rank
        heapify(due := list(index))
        while due:
            rank = heappop(due)
            places = np.array(made.pop(rank, ()), np.int32)
            if rank in index:
                places = np.concatenate([index.pop(rank), places])
            places = np.unique(places[rank_at[places] == rank])
            now = self._mergeable(rank, places, word[places], ids, after, before)
            left, waiting = places[now], places[~now]
            right = after[left]
            follower, leader = after[right], before[left]
            ids[left], ids[right], rank_at[right] = rank, NONE, NONE
            after[left], before[follower] = follower, left
            rank_at[left] = self._pair_ranks(ids[left], ids[follower])
            rank_at[leader] = np.where(leader >= 0, self._pair_ranks(ids[leader], ids[left]), NONE)
            touched = np.concatenate([left, leader, waiting])
            touched = touched[rank_at[touched] >= 0]
            for new, at in zip(rank_at[touched].tolist(), touched.tolist(), strict=True):
                if new not in made:
                    made[new] = []
                    if new not in index:
                        heappush(due, new)
                made[new].append(at)
        packed, stops = ids[ids >= 0].astype("<u4").tobytes(), (4 * np.cumsum(ids >= 0)[ends]).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The packed tokens of every text; the distinct words of all ``texts`` are encoded together."""
        found, known = Chunks(texts), self.known
        new = [c for c in found.chunks if c not in known]
        parts = list(map(pieces, new))
        words = {w: w.encode("utf-8", "surrogatepass") for w in set(chain.from_iterable(parts))}
        packed = {w: self.ranks[b].to_bytes(4, "little") for w, b in words.items() if b in self.ranks}  # one token as a whole
        rest = [w for w in words if w not in packed]
        packed.update(zip(rest, self.replay([words[w] for w in rest]), strict=True))
        known.update((c, packed[ps[0]] if len(ps) == 1 else b"".join([packed[p] for p in ps])) for c, ps in zip(new, parts, strict=True))
        chunks = [known[c] for c in found.chunks]
        if len(known) > KNOWN_CHUNKS:
            known.clear()
        for numbers in found.texts:
            yield b"".join([chunks[n] for n in numbers.tolist()])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _blocks(texts: list[str | None], block_chars: int = BLOCK_CHARS) -> Iterator[list[str | None]]:
    """``texts`` in order, in blocks that begin when the one before has ``block_chars``."""
    start = size = 0
    for n, text in enumerate(texts):
        if size >= block_chars:
            yield texts[start:n]
            start, size = n, 0
        size += len(text or "")
    yield texts[start:]


def encoded(text: Column, rank_file: bytes, block_chars: int = BLOCK_CHARS) -> Column:
    """Struct column of ``text``: ``tokens``, packed, and ``decoded``, the bytes that these tokens stand for."""

    @F.pandas_udf("tokens binary, decoded binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(rank_file)
        for texts in batches:
            for block in _blocks(texts.tolist(), block_chars):
                tokens = list(codec.encode(block))
                yield pd.DataFrame({"tokens": tokens, "decoded": map(codec.decode, tokens)}, dtype=object)

    return of.asNondeterministic()(text)


def decoded(tokens: Column, rank_file: bytes) -> Column:
    """Binary column with the bytes that packed ``tokens`` stand for; null tokens give none."""

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(rank_file)
        for tokens in batches:
            yield pd.Series([codec.decode(t or b"") for t in tokens], dtype=object)

    return of(tokens)


def with_tokens(docs: DataFrame, rank_file: bytes, text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``tokens``, the packed tokens of the whole text, their number ``n_tokens``, and ``decoded``.

    ``decoded`` has the bytes that the tokens stand for, to check the round trip.  Null and empty texts have no tokens.
    Repeated rows are encoded alike, an empty table stays empty, and input columns named like the new ones are
    replaced.  Texts are encoded in blocks of about ``block_chars`` characters: smaller ones take less memory and more
    time, and give the same tokens.
    """
    out = docs.withColumn("_encoded", encoded(F.col(text_col), rank_file, block_chars))
    return out.withColumns({
        "tokens": F.col("_encoded.tokens"),
        "n_tokens": F.expr("octet_length(_encoded.tokens) div 4"),
        "decoded": F.col("_encoded.decoded"),
    }).drop("_encoded")
