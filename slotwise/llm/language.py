"""Language of texts and of the spans inside mixed ones.

The script of a word narrows the languages it can be in, hashed letter groups score those, and Viterbi over the words
of a text, with a penalty for every change of language, labels spans.  The text's language is the one with most
letters.  Scores are learned from labelled texts.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BIN_BITS = 15
BINS = 1 << BIN_BITS
GROUP = 3
#: Distinct words scored together.
WORDS = 20_000
#: Texts per language that a model learns from, chosen by a hash of their id.
SAMPLE = 2_000

#: First code point of each script range; letters outside the named ones count as the range they fall into.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"), (0x0E80, "other south-east asian"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "other"), (0x20000, "han"),
)
_STARTS = [start for start, _ in SCRIPTS]
_KINDS = sorted({kind for _, kind in SCRIPTS})
_KIND = np.array([_KINDS.index(kind) for _, kind in SCRIPTS])

_words = re.compile(r"[^\W\d_]+").findall


def coded(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter groups and scripts of words: group bins by size (rows) and letter, each word's first letter, its script.

    Words are marked with ``<`` and ``>``.  A group that would run over the end of its word is in bin ``BINS``.  The
    script is that of the first letter beyond ASCII, else Latin.
    """
    codes = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.flatnonzero(codes == ord("<"))
    bins = np.full((GROUP, len(codes)), BINS, np.int32)
    hashed, inside = np.zeros(len(codes), np.uint32), np.ones(len(codes), bool)
    for size in range(GROUP):
        hashed = hashed[: len(codes) - size] * np.uint32(0x9E3779B1) + codes[size:] + np.uint32(1)
        inside = inside[: len(codes) - size]
        bins[size, : len(hashed)][inside] = (hashed * np.uint32(0x85EBCA6B))[inside] >> np.uint32(32 - BIN_BITS)
        inside = inside & (codes[size:] != ord(">"))
    beyond = np.minimum.reduceat(np.where(codes > 0x7F, np.arange(len(codes)), len(codes)), starts)
    letters = np.append(codes, np.uint32(ord("a")))[beyond]
    return bins, starts, _KIND[np.searchsorted(_STARTS, letters, side="right") - 1]


class LanguageModel(NamedTuple):
    """Log probabilities of letter groups (rows) by language, and which scripts (rows) each language uses."""

    languages: list[str]
    groups: np.ndarray
    scripts: np.ndarray


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Learn from about ``sample`` whole texts of every language; rows without language or text teach nothing.

    The sample is drawn by a hash of the id at a rate that the language's row count gives, so it is the same in every
    run.  Letter groups are counted where the texts are; the driver gets one sum per language and bin.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BINS, 0), np.float32), np.zeros((len(_KINDS), 0), bool))
    rates = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    drawn = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(1_000_003) * rates[F.col("lang")])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                bins = found.setdefault(lang, np.zeros(BINS + len(_KINDS), np.int64))
                words = _words(text.lower())
                for at in range(0, len(words), WORDS):
                    groups, _, scripts = coded(words[at : at + WORDS])
                    bins[:BINS] += np.bincount(groups.ravel(), minlength=BINS + 1)[:BINS]
                    bins[BINS:] += np.bincount(scripts, minlength=len(_KINDS))
        for lang, bins in found.items():
            at = np.flatnonzero(bins)
            yield pd.DataFrame({"lang": lang, "bin": at, "n": bins[at]})

    sums = drawn.select("lang", "text").mapInPandas(counted, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    counts = np.zeros((BINS + len(_KINDS), len(languages)))
    counts[sums["bin"], [languages.index(x) for x in sums["lang"]]] = sums["n"]
    groups, scripts = counts[:BINS] + 0.1, counts[BINS:]
    used = scripts >= 0.01 * scripts.sum(axis=0)
    return LanguageModel(languages, np.log(groups / groups.sum(axis=0)).astype(np.float32), used & (scripts > 0))


class Labeller:
    """Labels the words of texts with languages."""

    def __init__(self, model: LanguageModel, penalty: float = 12.0):
        self.model, self.penalty = model, penalty
        self.groups = np.vstack([model.groups, np.zeros((1, len(model.languages)), np.float32)])

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in every language; languages that never use its script are out of reach."""
        out = np.zeros((len(words), len(self.model.languages)), np.float32)
        for at in range(0, len(words) if out.size else 0, WORDS):
            groups, starts, scripts = coded(words[at : at + WORDS])
            total = np.add.reduceat(sum(self.groups[bins] for bins in groups), starts, axis=0)
            allowed = self.model.scripts[scripts]
            narrowed = np.where(allowed, total, total.min(axis=1, keepdims=True) - self.penalty)
            out[at : at + WORDS] = np.where(allowed.any(axis=1, keepdims=True), narrowed, 0)
        return out

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word: its scores less a penalty per change of language."""
        best = int(scores.sum(axis=0).argmax())
        # Leaving the overall best language for a stretch of words costs at least one penalty.  Where no stretch
        # gains as much in any other language, staying is best and the recursion is not needed.
        gains = np.cumsum(scores - scores[:, [best]], axis=0)
        lowest = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gains[:-1]]), axis=0)
        if (gains - lowest).max() <= self.penalty:
            return np.full(len(scores), best)
        # Sums of a few languages are quicker as plain numbers than as small arrays.
        total, sums = [0.0] * scores.shape[1], array("d")
        for at in range(0, len(scores), WORDS):
            for row in scores[at : at + WORDS].tolist():
                least = max(total) - self.penalty
                total = [(t if t > least else least) + s for t, s in zip(total, row, strict=True)]
                sums.extend(total)
        totals = np.frombuffer(sums).reshape(scores.shape)
        tops = totals.argmax(axis=1)
        changed = totals < totals.max(axis=1, keepdims=True) - self.penalty
        entered = [np.flatnonzero(c) for c in changed.T]
        labels = np.empty(len(scores), np.int64)
        end, lang = len(scores), int(tops[-1])
        while end:  # back over one stretch of a language at a time
            known = int(np.searchsorted(entered[lang], end - 1))
            start = int(entered[lang][known - 1]) + 1 if known else 0
            labels[start:end] = lang
            end, lang = start, int(tops[start - 1])
        return labels

    def label(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict[str, object]]]]:
        """Language, share of letters in it and spans of every text; distinct words are scored once."""
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        found = [np.fromiter(map(numbers.__getitem__, _words((t or "").lower())), np.int64) for t in texts]
        known = len(self.model.languages)
        scores = self.score(list(numbers))
        letters = np.array([sum(map(str.isalpha, w)) for w in numbers], np.int64)
        for words in found:
            if not known or not letters[words].any():
                yield UNKNOWN, 0.0, []
                continue
            labels = self.path(scores[words])
            by_language = np.bincount(labels, letters[words], known)
            top = int(by_language.argmax())
            starts = np.flatnonzero(np.diff(labels, prepend=-1))
            spans = [{"lang": self.model.languages[labels[a]], "words": int(b - a)} for a, b in zip(starts, [*starts[1:], len(labels)], strict=True)]
            yield self.model.languages[top], float(by_language[top] / by_language.sum()), spans


def labelled(text: Column, model: LanguageModel) -> Column:
    """Struct column: ``lang``, ``score`` (share of letters in it) and ``spans`` of consecutive words in one language."""

    @F.pandas_udf("lang string, score double, spans array<struct<lang: string, words: long>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model)
        for texts in batches:
            yield pd.DataFrame(list(labeller.label(texts.tolist())), columns=["lang", "score", "spans"])

    return of.asNondeterministic()(text)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans`` of the whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if the model knows no
    language.  Ties go to the first language in order.  Input columns named like the new ones are replaced.
    """
    out = docs.withColumn("_found", labelled(F.col(text_col), model))
    return out.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "spans": F.col("_found.spans")}).drop("_found")
