"""The Spark frame jobs against a plain sequential model, over whole tables."""

from __future__ import annotations

import pytest

from model import apply_events, build_changes
from slotwise.plans import frame_jobs

DATASETS = ["sf0.01", "odd"]


def _frames(spark, root):
    return [r.asDict() for r in spark.read.parquet(f"{root}/frames.parquet").collect()]


@pytest.fixture(scope="module", params=DATASETS)
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, build_changes(_frames(spark, root))


def _norm_map(m):
    return None if m is None else tuple(sorted(m.items()))


def _change_key(r):
    return (r["source_id"], r["session_id"], r["lsn"], r["event_index"])


def _change_val(r):
    ts = r["commit_timestamp"]
    return (
        r["schema"], r["table"], r["operation"], _norm_map(r["before"]), r["before_kind"], _norm_map(r["after"]),
        tuple(r["unchanged_columns"] or ()), r["transaction_id"], r["commit_lsn"], r["end_lsn"],
        ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(tz=None).timestamp(),
    )


def test_build_changes_matches_model(spark, case):
    root, model = case
    got = frame_jobs.build_changes(spark, root).collect()
    got_map = {_change_key(r.asDict()): r.asDict() for r in got}
    want_map = {_change_key(e): e for e in model["changes"]}
    assert len(got) == len(got_map)
    assert set(got_map) == set(want_map)
    for k, e in want_map.items():
        g = got_map[k]
        assert _norm_map(g["after"]) == _norm_map(e["after"]), k
        assert _norm_map(g["before"]) == _norm_map(e["before"]), k
        assert (g["operation"], g["before_kind"], g["schema"], g["table"]) == (
            e["operation"], e["before_kind"], e["schema"], e["table"]), k
        assert list(g["unchanged_columns"]) == e["unchanged_columns"], k
        assert (g["transaction_id"], g["commit_lsn"], g["end_lsn"]) == (
            e["transaction_id"], e["commit_lsn"], e["end_lsn"]), k
        assert g["commit_timestamp"].timestamp() == pytest.approx(e["commit_timestamp"].timestamp(), abs=1e-6)


def test_open_transactions_match_model(spark, case):
    root, model = case
    got = {
        (r.source_id, r.session_id, r.begin_seq, r.xid, r.final_lsn, r.buffered)
        for r in frame_jobs.open_transactions(spark, root).collect()
    }
    assert got == set(model["open"])


def test_protocol_order_errors_match_model(spark, case):
    root, model = case
    got = {tuple(r) for r in frame_jobs.protocol_order_errors(spark, root).collect()}
    assert got == set(model["order_errors"])


def _dedup(changes):
    seen = {}
    for e in changes:
        seen.setdefault((e["source_id"], e["lsn"], e["event_index"]), e)
    return list(seen.values())


def test_replicate_current_state_matches_model(spark, case):
    root, model = case
    want = apply_events(_dedup(model["changes"]))["state"]
    got = frame_jobs.replicate_current_state(spark, root).collect()
    got_map = {(r.source_id, r.schema, r.table, r.row_id): (_norm_map(r.row), r.commit_lsn, r.event_index)
               for r in got}
    assert len(got) == len(got_map)
    want_map = {k: (_norm_map(v[0]), v[1], v[2]) for k, v in want.items()}
    assert got_map == want_map


def test_carry_unchanged_matches_model(spark, case):
    root, model = case
    want = apply_events(_dedup(model["changes"]))["filled"]
    got = frame_jobs.carry_unchanged(spark, root).collect()
    got_map = {(r.source_id, r.lsn, r.event_index): (_norm_map(r.filled_after), sorted(r.carried_missing))
               for r in got}
    want_map = {k: (_norm_map(v[0]), sorted(v[1])) for k, v in want.items()}
    assert got_map == want_map


def test_transaction_summary_counts_redeliveries_once(spark, case):
    root, model = case
    events = _dedup(model["changes"])
    per_tx = {}
    for e in events:
        per_tx.setdefault((e["source_id"], e["commit_lsn"]), []).append(e)
    got = {(r.source_id, r.commit_lsn): r for r in frame_jobs.transaction_summary(spark, root).collect()}
    assert set(got) == set(per_tx)
    for k, evs in per_tx.items():
        r = got[k]
        assert r.n_events == len(evs)
        assert r.n_insert == sum(e["operation"] == "insert" for e in evs)
        assert r.n_truncate == sum(e["operation"] == "truncate" for e in evs)
        assert r.tables == sorted({f"{e['schema']}.{e['table']}" for e in evs})
