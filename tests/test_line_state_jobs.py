"""Dump handover, erasure of deleted rows, key-move chains and the busy-slot watch."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from slotwise.operators import apply
from slotwise.operators.changes import dedup_events
from slotwise.operators.handover import rows_after_dump
from slotwise.sources.change_lines import ingest_change_lines
from slotwise.streaming.busy_watch import BusyWatch
from slotwise.streaming.line_stream import run_incremental_load
from test_follow_files import EVENT, rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    events = ingest_change_lines(spark.read.parquet(f"{root}/landed_lines.parquet")).cache()
    return root, events, {tuple(r[:4]): r for r in apply.current_state(dedup_events(events)).collect()}


def test_transactions_count_where_they_committed(spark):
    """One event lies below the dump's position and commits above it, another one the other way round."""
    dump = spark.createDataFrame([("s", "p", "a", "1", {"id": "1", "x": "dump", "y": None})], "source_id string, schema string, table string, row_id string, row map<string,string>")
    events = [
        ("s", "p", "a", "update", None, None, {"id": "1", "x": "applied"}, ["y"], 0, 40, 120),
        ("s", "p", "a", "update", None, None, {"id": "1", "x": "old", "y": "old"}, [], 0, 130, 90),
        ("t", "p", "a", "insert", None, None, {"id": "1"}, [], 0, 5, 5),
    ]
    found = rows_after_dump(dump, spark.createDataFrame([("s", 100)], "source_id string, position long"), spark.createDataFrame(events, EVENT))
    assert rows(found) == [("s", "p", "a", "1", (("id", "1"), ("x", "applied"), ("y", None)), 120, 0), ("t", "p", "a", "1", (("id", "1"),), 5, 0)]


def test_key_moves_are_followed_whatever_their_order(spark):
    """Row 5 came from 1, and 1 was later taken over from 3; rows 7 and 8 swap their ids."""
    moves = [("5", "1", 10), ("1", "3", 20), ("8", "7", 30), ("7", "8", 40), ("9", "2", 50), ("9", "4", 60)]
    edges = spark.createDataFrame([("s", "a", *m, 0) for m in moves], "source_id string, table string, row_id string, moved_from string, commit_lsn long, event_index long")
    current = spark.createDataFrame([("s", "a", r) for r in "5789x"], "source_id string, table string, row_id string")
    found = {r.row_id: (r.origin_id, r.hops) for r in apply.key_move_chains(edges, current).collect()}
    assert found == {"5": ("3", 2), "7": ("7", 2), "8": ("8", 2), "9": ("4", 1), "x": ("x", 0)}
