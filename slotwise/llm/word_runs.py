"""Stretches of text that repeat themselves with a fixed period, found along same-document diagonals.

Two places of a text that hold the same words at a distance of ``lag`` lie on the diagonal of that lag, and a run of
period ``lag`` is a long enough match along it.  Lags are taken in bands.  A run of a band repeats at least so many
words that one block of half as many, starting at a multiple of its length, lies wholly inside the match.  So only
such blocks are looked up among the equal word groups of the text, and a diagonal that one block after another
covers is extended once, at both of its ends.  The work grows with the text, however often it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.word_codes import BLOCK_BYTES, WordCodes, blocks, covered

#: Words of the blocks that seed the shortest lags.
SEED = 3
#: A run has at least this many words.
MIN_LENGTH = 4 * SEED
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _groups(keys: np.ndarray) -> np.ndarray:
    """A number for each key, equal for equal keys; -1 for keys that occur once."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count[number] > 1, number, -1)


def _longer(first: np.ndarray, second: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the groups that join a group of ``first`` and the group of ``second`` ``shift`` places on."""
    out = np.full(len(first), -1)
    both = np.flatnonzero((first[:-shift] >= 0) & (second[shift:] >= 0))
    out[both] = _groups(first[both] * len(first) + second[both + shift])
    return out


def _diagonals(groups: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where blocks of ``size`` words match without a gap: first place, place after the last, and lag."""
    alive = np.flatnonzero(groups >= 0)
    places = alive[np.argsort(groups[alive], kind="stable")]
    keys = groups[places] * len(groups) + places
    seeds = alive[alive % size == 0]
    base, last = groups[seeds] * len(groups), len(groups) - 1
    begin = np.searchsorted(keys, base + np.minimum(seeds + low, last + 1))
    met = np.maximum(np.searchsorted(keys, base + np.minimum(seeds + high, last), side="right") - begin, 0)
    seed = np.repeat(seeds, met)
    lag = places[np.arange(len(seed)) + np.repeat(begin - np.cumsum(met) + met, met)] - seed
    order = np.lexsort((seed, lag))
    seed, lag = seed[order], lag[order]
    new = np.ones(len(seed) + 1, bool)
    new[1:-1] = (lag[1:] != lag[:-1]) | (seed[1:] != seed[:-1] + size)
    return seed[new[:-1]], seed[new[1:]] + size, lag[new[:-1]]


def find_runs(codes: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``codes``, by start and then period.

    A run is a stretch with smallest period ``p`` and at least ``max(min_length, 2 * p)`` elements that no neighbour
    extends with that period.  ``min_length`` is at least :data:`MIN_LENGTH`.
    """
    total, found = len(codes), []
    single = _groups(codes)
    levels = [(1, single), (1, single)]
    if total > SEED:
        groups, size = _longer(_longer(single, single, 1), single, 2), SEED
        while 2 * size < total and (groups >= 0).any():
            begin, end, lag = _diagonals(groups, size, 1 if size == SEED else 2 * size, 4 * size - 1)
            for step, known in reversed(levels):
                here, there = known[np.maximum(begin - step, 0)], known[np.maximum(begin - step, 0) + lag]
                begin = begin - step * ((begin >= step) & (here >= 0) & (here == there))
                last = total - 1
                here, there = known[np.minimum(end, last)], known[np.minimum(end + lag, last)]
                end = end + step * ((end + lag <= last) & (here >= 0) & (here == there))
            found.append(np.stack([begin, end + lag - begin, lag]))
            levels.append((size, groups))
            groups, size = _longer(groups, groups, size), 2 * size
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, length, start))
    order = order[(length >= np.maximum(min_length, 2 * period))[order]]
    start, length, period = start[order], length[order], period[order]
    # A stretch matches at multiples of its period too; the smallest comes first.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.flatnonzero(new)[np.lexsort((period[new], start[new]))]
    return start[order], length[order], period[order]


def _of_block(texts: list[bytes | None], min_length: int) -> pa.StructArray:
    """The runs of every text and its words without their repeats."""
    found = WordCodes(texts)
    # Numbers that no two texts share keep all matches inside one text.
    start, length, period = find_runs(found.text * len(found.distinct) + found.codes, min_length)
    collapsed = found.joined(~covered(start + period, start + length, len(found.words)))
    runs = pa.StructArray.from_arrays([pa.array(found.at[start]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    ends = pa.array(np.searchsorted(start, found.starts), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, runs), pa.array(collapsed, pa.binary())], names=["runs", "collapsed"])


def runs_of(text: Column, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES) -> Column:
    """Struct column of ``text``: its ``runs`` and ``collapsed``, the text with each run cut to its first period."""

    @F.arrow_udf(f"runs {RUN_TYPE}, collapsed binary")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            parts = [_of_block(texts[a:b], min_length) for a, b in blocks(texts, block_bytes)]
            yield pa.concat_arrays(parts or [_of_block([], min_length)])

    return of(text.cast("binary"))


def with_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists the start (counted in words from 0), length and period of every run of at least ``min_length``
    words, by start and then period.  ``collapsed`` has the words, joined by one blank, without those that a run
    repeats after its first period.  Words are separated by ASCII white space and compared as they are.  Null, empty
    and blank texts have no runs and an empty ``collapsed``.  Repeated rows get the same runs, an empty table stays
    empty, and input columns named like the new ones are replaced.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_LENGTH}")
    out = docs.withColumn("_found", runs_of(F.col(text_col), min_length))
    return out.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed").cast("string")}).drop("_found")
