"""Repeated passages across documents and runs within them, against plain searches over made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.llm import passages, word_codes, word_runs


def plain_runs(words, min_length=12):
    """Start, length and smallest period of every maximal repetition, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, 2 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic(random, letters):
    """Made-up words with many repetitions of several periods."""
    words = []
    for _ in range(random.randint(0, 6)):
        unit = [random.choice(letters) for _ in range(random.randint(1, 30))]
        words += (unit * random.randint(1, 5))[: random.randint(1, 90)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rnd = random.Random(1)
    for _ in range(400):
        words = periodic(rnd, range(rnd.randint(1, 4)))
        found = word_runs.find_runs(np.array(words, np.int64))
        assert list(zip(*(f.tolist() for f in found), strict=True)) == plain_runs(words)


def test_runs_of_one_word_a_million_times():
    start, length, period = word_runs.find_runs(np.zeros(1_000_000, np.int64))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [1_000_000], [1])


def test_runs_and_collapsed_texts(spark):
    rnd = random.Random(2)
    texts = [None, "", " \t\n", "one", "x y " * 20, "a b\tc\n" * 5 + "end"] + [" ".join(periodic(rnd, "abé漢")) for _ in range(60)]
    rows = [(n, t, "own", "own") for n, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "id long, text string, runs string, Kept string").repartition(3)
    got = word_runs.with_runs(docs).collect()
    assert len(got) == len(rows) and {r.Kept for r in got} == {"own"}
    for row in got:
        words = (row.text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words)
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert word_runs.with_runs(docs.limit(0)).count() == 0


def test_blocks_do_not_change_runs(spark):
    docs = spark.createDataFrame([(n, f"{n} " * n) for n in range(40)], "id long, text string").coalesce(1)
    one, many = (docs.select("id", word_runs.runs_of(F.col("text"), block_bytes=size).alias("found")).collect() for size in (1 << 20, 1))
    assert one == many and sum(len(r.found.runs) for r in one) == 28


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_hold_a_common_shift_for_any_two_places(period):
    cover = passages.COVERS[period]
    assert all(any((a + s) % period in cover and (b + s) % period in cover for s in range(period)) for a in range(period) for b in range(period))


def without_repeats(docs, window):
    """Word counts and kept text per document, by comparing every window with all earlier ones."""
    first = {}
    split = [(key, [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]) for key, text in docs]
    for key, words in split:
        for at in range(len(words) - window + 1):
            place = (-1 if key is None else key, at)
            seen = tuple(words[at : at + window])
            first[seen] = min(first.get(seen, place), place)
    out = []
    for key, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < (-1 if key is None else key, at):
                gone.update(range(at, at + window))
        out.append((key, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("window", "parts"), [(20, 7), (20, 1), (9, 3), (3, 2), (33, 4)])
def test_passages_equal_a_comparison_of_all_windows(spark, monkeypatch, window, parts):
    rnd = random.Random(window)
    shared = [[rnd.choice("abcdefg") + str(rnd.randrange(9)) for _ in range(rnd.randint(window - 2, 3 * window))] for _ in range(8)]
    docs = [(None, " ".join(shared[0])), (900, None), (901, ""), (902, " \t\n"), (903, "w " * 5 * window), (0, "\t".join(shared[0] * 2))]
    for key in range(1, 80):
        words = []
        for _ in range(rnd.randint(0, 5)):
            words += rnd.choice(shared) if rnd.random() < 0.6 else [str(rnd.randrange(10_000)) for _ in range(rnd.randint(1, 40))]
        docs.append((key, rnd.choice(" \n").join(words)))
    docs += docs[10:14]  # repeated rows
    docs.append((20, "another text " * 4 * window))  # an id that another text has
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, at string").repartition(parts)
    got = passages.without_repeated_passages(table, window=window)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert sorted(map(tuple, got.collect()), key=repr) == without_repeats(docs, window)
    assert passages.without_repeated_passages(table.limit(0), window=window).count() == 0


def test_blocks_hold_all_texts_in_order():
    texts = [b"ab", None, b"", b"abcdef", b"a"]
    assert list(word_codes.blocks(texts, 3)) == [(0, 4), (4, 5)]
    assert list(word_codes.blocks(texts, 1)) == [(0, 1), (1, 4), (4, 5)]
    assert list(word_codes.blocks([], 3)) == []
