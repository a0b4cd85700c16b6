"""Carries over tiny shards against plain loops over the same made-up rows."""

from __future__ import annotations

import random

from slotwise.operators.apply import carry_unchanged
from slotwise.operators.carry import last_marker_before, running_total
from slotwise.operators.metrics import distinct_frames

DRAW = random.Random(5)
ROWS = [(key, at, DRAW.choice([None, None, DRAW.randrange(-9, 9)])) for key in "ab" for at in sorted(DRAW.sample(range(90), 40))]


def frame(spark):
    return spark.createDataFrame(ROWS, "key string, at long, value int").repartition(5)


def before(key, at, inclusive):
    """Values of the rows of ``key`` before ``at`` that have one, in order."""
    return [v for k, a, v in ROWS if k == key and v is not None and (a < at or inclusive and a == at)]


def test_last_marker_crosses_shards(spark):
    for inclusive in (False, True):
        found = last_marker_before(frame(spark), ["key"], ["at"], "value", "last", shard_width=3, inclusive=inclusive).collect()
        assert {(r.key, r["at"]): r["last"] for r in found} == {(k, a): (before(k, a, inclusive) or [None])[-1] for k, a, _ in ROWS}


def test_running_totals_cross_shards(spark):
    for how, plain in (("sum", sum), ("max", max)):
        found = running_total(frame(spark), ["key"], ["at"], "value", "total", how=how, shard_width=3).collect()
        expected = {(k, a): plain(values) if (values := before(k, a, True)) else None for k, a, _ in ROWS}
        assert {(r.key, r["at"]): r["total"] for r in found} == expected


def test_images_that_were_sent_whole_are_not_moved(spark):
    schema = (
        "source_id STRING, schema STRING, table STRING, operation STRING, before MAP<STRING,STRING>, before_kind STRING, "
        "after MAP<STRING,STRING>, unchanged_columns ARRAY<STRING>, event_index BIGINT, lsn BIGINT, commit_lsn BIGINT"
    )
    rows = [
        ("a", "s", "t", "insert", None, None, {"id": "1", "note": "long"}, [], 0, 10, 11),
        ("a", "s", "t", "update", None, None, {"id": "1"}, ["note"], 0, 20, 21),
        ("a", "s", "t", "insert", None, None, {"id": "2", "note": "x"}, None, 0, 30, 31),
        ("a", "s", "t", "truncate", None, None, None, [], 0, 40, 41),
        ("a", "s", "t", "update", None, None, {"id": "1"}, ["note"], 0, 50, 51),
    ]
    filled = carry_unchanged(spark.createDataFrame(rows, schema))
    assert {(r.lsn, r.filled_after.get("note"), *r.carried_missing) for r in filled.collect()} == {
        (10, "long"), (20, "long"), (30, "x"), (50, None, "note"),
    }
    whole = filled._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "Join" not in whole and "Aggregate" not in whole and "Window" not in whole


def test_frames_are_counted_once_without_their_payloads(spark):
    frame = ("a", 1, 1, None, 5, 9, bytearray(b"abc"))
    frames = spark.createDataFrame([frame, frame], "source_id STRING, session_id BIGINT, seq BIGINT, recv_ts TIMESTAMP, wal_start BIGINT, wal_end BIGINT, payload BINARY")
    counted = distinct_frames(frames)
    assert "payload" not in counted.columns and [r.bytes for r in counted.collect()] == [3]
