"""Benchmark passages in documents, by Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern.  A shift table over pairs of words says
how far the search may jump: most pairs occur in no pattern, so most words are never looked at.  Where a pair ends
some pattern, the patterns with that suffix are selected and compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage

#: Bytes of benchmark text searched for in one pass.  Its tables take about 110 times as much in each Python worker, so
#: this bounds memory, and what is broadcast; more items take more passes.
PASS_BYTES = 4 << 20

#: Words are digits, a-z and characters beyond ASCII; A-Z are lower-cased and all other ASCII characters separate.
_WORD_BYTES = bytes(b if chr(b).isdigit() or b > 127 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class _SameLength:
    """Shift table and suffix buckets of patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str | None]], length: int):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str | None]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block : end]
                self.shift[part] = min(self.shift.get(part, self.jump), length - end)
            self.buckets[pattern[-self.block :]][pattern] = items

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """First word and items of every occurrence."""
        end, size, shift, jump = self.length, self.block, self.shift, self.jump
        while end <= len(text):
            suffix = tuple(text[end - size : end])
            if step := shift.get(suffix, jump):
                end += step
                continue
            items = self.buckets[suffix].get(tuple(text[end - self.length : end]))
            if items:
                yield end - self.length, items
            end += 1


class PassageSearch:
    """Finds the passages of benchmark items, given as pairs of id and text."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = 10):
        patterns: dict[int, dict[tuple[bytes, ...], set[str | None]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            found = words(text)
            size = min(window, len(found))
            for at in range(len(found) - size + 1 if size else 0):
                patterns[size][tuple(found[at : at + size])].add(item)
        self.searches = [_SameLength(p, size) for size, p in patterns.items()]

    def search(self, text: str | None) -> tuple[int, list[dict[str, int]], list[str]]:
        """Words of the text, spans of words inside an occurrence (first, last; apart from each other), items found."""
        found, items, spans = words(text), set(), []
        for same in self.searches:
            for at, hit in same.search(found):
                items |= hit
                spans.append((at, at + same.length - 1))
        joined: list[dict[str, int]] = []
        for first, last in sorted(spans):
            if joined and first <= joined[-1]["last"] + 1:
                joined[-1]["last"] = max(last, joined[-1]["last"])
            else:
                joined.append({"first": first, "last": last})
        return len(found), joined, sorted(items - {None})


def _passages(text: Column, items: list[tuple[str | None, str | None]], window: int) -> Column:
    @F.pandas_udf("n_words long, spans array<struct<first: long, last: long>>, items array<string>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = PassageSearch(items, window)
        for texts in batches:
            yield pd.DataFrame([search.search(t) for t in texts], columns=["n_words", "spans", "items"])

    return of.asNondeterministic()(text)  # so that a filter on the result does not search a second time


def with_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``passages`` and ``items``.

    ``n_hit`` counts the words inside an occurrence of ``window`` consecutive words of an item (of the whole item if
    it is shorter), ``passages`` has the spans of such words, first and last counted from 0, one list per pass joined,
    and ``items`` the ids found, as text and without repeats.  Null texts and items without words match nothing;
    words of an item without id count as hit, but no id is listed.  Repeated rows are judged alike, an empty
    benchmark hits nothing, and input columns named like the new ones are replaced.
    """
    rows = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    out, found = docs, F.col("_found")
    for n in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).distinct()
        out = out.select("*", _passages(F.col(text_col), [tuple(r) for r in part.collect()], window).alias("_found"))
        spans, items = found["spans"], found["items"]
        if n:
            spans, items = F.concat("_spans", spans), F.array_union("_items", items)
        out = out.withColumns({"_n_words": found["n_words"], "_spans": spans, "_items": items}).drop("_found")
        if n + 1 < passes:
            out = cut_lineage(out)
    hit = F.flatten(F.transform("_spans", lambda s: F.sequence(s["first"], s["last"])))
    new = {
        "n_words": F.col("_n_words"),
        "n_hit": F.size(hit if passes == 1 else F.array_distinct(hit)).cast("long"),
        "passages": F.col("_spans"),
        "items": F.col("_items"),
    }
    return out.withColumns(new).drop("_n_words", "_spans", "_items")
