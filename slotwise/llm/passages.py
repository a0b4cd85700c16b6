"""Passages that stand elsewhere already, found from anchors at the places of a difference cover.

A difference cover of a period holds, for any two places, a common shift after which both fall on cover places.  So
any two equal windows of ``window`` words share an equal, shorter anchor that starts at cover places in both texts,
although only 4 of 13 places are hashed.  Anchors found once in the corpus rule out all windows around them.  The
others are extended in two steps.  First to all the words that windows around the anchor can hold: where these stand
earlier too, so do all of the windows.  That settles the inside of long matches.  Then, at the ends of matches, window
by window.

Each task first meets its own repeats, so that a passage in a third of all texts reaches the shuffle once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.word_codes import WordCodes, blocks, covered
from slotwise.operators.carry import cut_lineage

#: Per period the places of a difference cover: any two places modulo the period differ by a difference of two.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Anchors have at least this many words where the window allows it, as shorter ones occur by chance.
ANCHOR_WORDS = 8
#: Bits of a place that count words; the bits above tell texts with the same id apart.
PLACE_BITS = 40
#: What is known of a place: nothing yet, an equal anchor stands elsewhere, or all around it stands earlier too.
NEW, SHARED, REPEATED = range(3)
FACTOR = 0x9E3779B97F4A7C15

Batches = Iterator[pa.RecordBatch]


def cover_period(window: int) -> int:
    """The largest period whose anchors have :data:`ANCHOR_WORDS` words inside ``window``, else 1."""
    return max((p for p in COVERS if window - p + 1 >= ANCHOR_WORDS), default=1)


def _powers(factor: int, size: int) -> np.ndarray:
    """1, ``factor``, its square and so on, modulo 2**64."""
    return np.cumprod(np.append(np.uint64(1), np.full(size, factor % (1 << 64), np.uint64)))


class _Block(WordCodes):
    """Some texts of a batch, with places counted over the words of all of them."""

    def __init__(self, batch: pa.RecordBatch, texts: list[bytes | None], start: int, end: int):
        super().__init__(texts[start:end])
        self.batch = batch.slice(start, end - start)

    def hashes(self, *ranges: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Hashes of the words in each range of places; those of a first and a second range are independent."""
        digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(w) for w in self.distinct]), "<u8").reshape(-1, 2)
        up, down = (_powers(f, len(self.codes)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
        sums = [np.append(np.uint64(0), np.cumsum(digests[self.codes, half] * up[:-1])) for half in range(len(ranges))]
        return [(s[end] - s[start]) * down[start] for s, (start, end) in zip(sums, ranges, strict=True)]

    def with_words_after(self, places: np.ndarray, size: int) -> np.ndarray:
        """Those of ``places`` from which ``size`` words of the same text follow."""
        return places[self.at[places] + size <= self.sizes[self.text[places]]]

    def around(self, places: np.ndarray, before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
        """From ``before`` words ahead of each place up to ``after`` words behind it, within its text."""
        text = self.text[places]
        return np.maximum(places - before, self.starts[text]), np.minimum(places + after, self.starts[text + 1])

    def listed(self, column: str) -> np.ndarray:
        """The places that a column lists for each text."""
        lists = self.batch.column(column)
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        return np.repeat(self.starts[:-1], sizes) + (lists.flatten().to_numpy() & (1 << PLACE_BITS) - 1)

    def first_of_equals(self, places: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
        """Which places no equal one of this block comes before, by id and then by place in the text."""
        ids = pc.rank(self.batch.column("id"), sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
        where = ids[self.text[places]].astype(np.int64) << PLACE_BITS | self.at[places]
        order = np.lexsort((where, *hashes))
        new = np.zeros(len(order), bool)
        new[:1] = True
        for h in hashes:
            new[1:] |= np.diff(h[order]) != 0
        first = np.empty(len(order), bool)
        first[order] = where[order] == where[order][new][np.cumsum(new) - 1]
        return first

    def rows(self, places: np.ndarray, state: np.ndarray, hashes: list[np.ndarray]) -> pa.RecordBatch:
        """A row per place: hashes, the text's id, the place and what is known of it.

        Repeated places have nothing more to meet.  They get small numbers for hashes, which spread them over all
        tasks and take little room.
        """
        number = np.arange(len(places), dtype=np.int64)
        tags = self.batch.column("tag").to_numpy()[self.text[places]] << PLACE_BITS
        own = [np.where(state == REPEATED, number, h.view(np.int64)) for h in hashes]
        columns = [*own, self.batch.column("id").take(pa.array(self.text[places])), self.at[places] | tags, state.astype(np.int8)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["hash", "more", "id", "at", "state"])


def _blocks(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in blocks(texts):
            yield _Block(batch, texts, start, end)


def _anchors(window: int) -> Callable[[Batches], Batches]:
    """Anchors at the cover places of every text: their hash and one of all words that windows around them can hold."""
    period = cover_period(window)
    cover, size = np.isin(np.arange(period), COVERS[period]), window - period + 1

    def of(batches: Batches) -> Batches:
        for found in _blocks(batches):
            places = found.with_words_after(np.flatnonzero(cover[found.at % period]), size)
            begin, end = found.around(places, period - 1, window)
            anchors, more = found.hashes((places, places + size), (begin, end))
            more += (places - begin).astype(np.uint64)  # tells where the anchor lies in words that a text's end cuts off
            _, number, count = np.unique(anchors, return_inverse=True, return_counts=True)
            state = np.where(count[number] > 1, SHARED, NEW)
            state[~found.first_of_equals(places, [anchors, more])] = REPEATED
            yield found.rows(places, state, [anchors, more])

    return of


def _windows(window: int) -> Callable[[Batches], Batches]:
    """Windows around ``shared`` anchors, but for those around ``repeated`` ones, which are known to be repeats."""
    period = cover_period(window)

    def of(batches: Batches) -> Batches:
        for found in _blocks(batches):
            open_, settled = (
                covered(found.around(anchors, period - 1, 1)[0], anchors + 1, len(found.words)) for anchors in map(found.listed, ("shared", "repeated"))
            )
            places = found.with_words_after(np.flatnonzero(open_ & ~settled), window)
            hashes = found.hashes((places, places + window), (places, places + window))
            hashes[1] >>= np.uint64(32)
            yield found.rows(places, np.where(found.first_of_equals(places, hashes), NEW, REPEATED), hashes)

    return of


def _kept(window: int) -> Callable[[Batches], Batches]:
    """Every text without the words of windows that start at its ``shared`` places or lie around ``repeated`` ones."""
    period = cover_period(window)

    def of(batches: Batches) -> Batches:
        for found in _blocks(batches):
            anchors, windows = found.listed("repeated"), found.listed("shared")
            begin = covered(found.around(anchors, period - 1, 1)[0], anchors + 1, len(found.words))
            begin[windows] = True
            begin = found.with_words_after(np.flatnonzero(begin), window)
            gone = covered(begin, begin + window, len(found.words))
            removed = np.bincount(found.text[gone], minlength=len(found.sizes))
            columns = [found.batch.column("id"), found.sizes, removed, pa.array(found.joined(~gone), pa.binary())]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["id", "n_words", "n_removed", "kept"])

    return of


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_removed`` and ``kept``.

    A window is ``window`` consecutive words of one text; words are separated by ASCII white space and compared as
    they are.  A word goes if a window around it stands earlier too: in a document with a smaller id, or further up in
    the same one.  ``kept`` has the other words, joined by one blank.

    Null, empty and blank texts have no words.  A null id is smaller than all others.  Rows that share an id count
    as one document: what they have at the same place is no repeat, so repeated rows stay alike.  An empty table
    gives no rows.  Other columns of ``docs`` are not read.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("text"), F.expr(f"xxhash64(`{text_col}`) & 65535").alias("tag"))
    id_type = rows.schema["id"].dataType.simpleString()
    place = F.col("at").bitwiseAND((1 << PLACE_BITS) - 1)
    earlier = F.rank().over(Window.partitionBy("hash", "more").orderBy("id", place)) > 1
    hashed = f"hash long, more long, id {id_type}, at long, state byte"

    def with_places(found: DataFrame, how: str) -> DataFrame:
        """``rows`` with the places that ``found`` has of each text, by their state."""
        lists = found.groupBy(F.col("id").alias("found_id"), F.shiftright("at", PLACE_BITS).alias("found_tag")).agg(
            *(F.collect_list(F.when(F.col("state") == state, F.col("at"))).alias(name) for name, state in (("shared", SHARED), ("repeated", REPEATED)))
        )
        same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("tag") == F.col("found_tag"))
        return rows.join(lists, same, how).select("id", "text", "tag", "shared", "repeated")

    anchors = rows.mapInArrow(_anchors(window), hashed).withColumn("earlier", earlier).withColumn("n", F.count("*").over(Window.partitionBy("hash")))
    state = F.when(F.col("earlier"), REPEATED).when((F.col("state") == NEW) & (F.col("n") > 1), SHARED).otherwise(F.col("state"))
    shared = cut_lineage(anchors.select("id", "at", state.alias("state")).where(F.col("state") != NEW))
    windows = with_places(shared, "inner").mapInArrow(_windows(window), hashed)
    repeats = cut_lineage(windows.withColumn("earlier", earlier).where(F.col("earlier") | (F.col("state") == REPEATED)).select("id", "at"))
    repeated = shared.where(F.col("state") == REPEATED).unionByName(repeats.withColumn("state", F.lit(SHARED)))
    done = with_places(repeated, "left").mapInArrow(_kept(window), f"id {id_type}, n_words long, n_removed long, kept binary")
    return done.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))
