"""Strict event building and as-of joins against plain models that walk every message and event."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import payloads as p
from model import apply_events, build_changes, first_faults
from slotwise.operators.decode import decode_frames
from slotwise.operators.strict import delivered_changes
from slotwise.plans import frame_jobs

AT = dt.datetime(2026, 3, 5, 12)
FRAMES = "source_id string, session_id long, seq long, recv_ts timestamp, wal_start long, wal_end long, payload binary"
KEYED = [("id", 20, 1), ("account_id", 20, 0), ("note", 25, 0)]
ACCOUNTS, INVOICES = p.relation(1, "public", "accounts", "d", KEYED), p.relation(2, "billing", "invoices", "d", KEYED)


def frames(spark, sessions):
    """``sessions``: payloads of each, numbered by their place."""
    rows = [("s", n, seq, AT, 100 * n + seq, 100 * n + seq, bytearray(load)) for n, session in enumerate(sessions) for seq, load in enumerate(session)]
    return spark.createDataFrame([*rows, rows[0]], FRAMES)


def transaction(lsn, *messages):
    return [p.begin(lsn, AT, lsn), *messages, p.commit(lsn, lsn + 5, AT)]


ROW = p.insert(1, ["1", "2", "x"])
FAULTS = {
    "none": [],
    "open at the end": [p.begin(90, AT, 9), ROW],
    "empty payload": [b""],
    "unknown kind": [b"Y123"],
    "row outside": [ROW],
    "commit outside": [p.commit(90, 95, AT)],
    "exactly the limit": transaction(90, *[ROW] * 4),
    "over the limit": transaction(90, *[ROW] * 5),
    "over the limit, never committed": [p.begin(90, AT, 9), *[ROW] * 5],
    "over the limit before the unknown relation": [p.begin(90, AT, 9), *[ROW] * 4, p.insert(7, ["1"])],
    "unknown relation": [p.begin(90, AT, 9), p.insert(7, ["1"])],
    "second relation of a truncate unknown": [p.begin(90, AT, 9), p.truncate(1, 7, 2)],
    "truncate reaches the limit": [p.begin(90, AT, 9), ROW, ROW, ROW, p.truncate(1, 2)],
    "too few columns": [p.begin(90, AT, 9), p.insert(1, ["1"])],
    "unsent in an insert": [p.begin(90, AT, 9), p.insert(1, ["1", p.UNSENT, "x"])],
    "unsent in a full old row": [p.begin(90, AT, 9), p.update(1, ["1", "2", "x"], ["1", p.UNSENT, "x"])],
    "unsent in an update": transaction(90, p.update(1, ["1", p.UNSENT, "x"])),
    "begin discards an open transaction": [p.begin(90, AT, 9), ROW, *transaction(91, ROW)],
    "relation known too late": [p.begin(90, AT, 9), p.insert(2, ["1", "2", "x"]), INVOICES],
}


@pytest.mark.parametrize("shard_width", [3, 1 << 20])
def test_sessions_stop_at_their_first_fault(spark, shard_width):
    """Each session begins and goes on well; only the part between has the fault."""
    known = {"second relation of a truncate unknown", "truncate reaches the limit"}
    sessions = [[ACCOUNTS, *([INVOICES] if name in known else []), *transaction(50, ROW, ROW), *fault, *transaction(99, ROW)] for name, fault in FAULTS.items()]
    table = frames(spark, sessions)
    found, changes = delivered_changes(decode_frames(table), spark.createDataFrame([("s", 4), ("t", None)], "source_id string, max_events long"), shard_width)
    want = first_faults([r.asDict() for r in table.collect()], {"s": 4})
    assert {(r.source_id, r.session_id): tuple(r)[2:] for r in found.collect()} == want
    delivered = {(r.source_id, r.session_id): r["count"] for r in changes.groupBy("source_id", "session_id").count().collect()}
    assert delivered == {key: row[3] for key, row in want.items()}
    assert len({row[1] for row in want.values()}) == 5


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_whole_tables_stop_where_the_model_does(spark, data_dir, tmp_path, sf):
    root = f"{data_dir}/{sf}"
    limits = {r.source_id: r.max_events for r in spark.read.parquet(f"{root}/capture_sources.parquet").collect()}
    want = first_faults([r.asDict() for r in spark.read.parquet(f"{root}/frames.parquet").collect()], limits)
    found = frame_jobs.halt_on_error(spark, root, f"{tmp_path}/delivered").collect()
    assert {(r.source_id, r.session_id): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    assert spark.read.parquet(f"{tmp_path}/delivered").count() == sum(r[3] for r in want.values())


def plain_references(changes):
    """{event: (invoice, account id, account)} by walking all events in order."""
    out = {}

    def look(event, state, row):
        if (event["schema"], event["table"]) == ("billing", "invoices"):
            account = state.get((event["source_id"], "public", "accounts", row.get("account_id")))
            out[event["source_id"], event["lsn"], event["event_index"]] = (row["id"], row.get("account_id"), account and account[0])

    apply_events(list({(e["source_id"], e["lsn"], e["event_index"]): e for e in changes}.values()), look)
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_whole_tables_have_the_models_accounts(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    want = plain_references(build_changes([r.asDict() for r in spark.read.parquet(f"{root}/frames.parquet").collect()])["changes"])
    found = frame_jobs.account_at_invoice(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want)
    assert any(w[2] for w in want.values())
