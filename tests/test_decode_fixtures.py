"""The decoder on every kind of protocol payload and on malformed ones."""

from __future__ import annotations

import datetime as dt

import payloads
import pytest

from slotwise.operators.decode import decode_frames
from slotwise.sources.tables import FRAMES_SCHEMA

AT = dt.datetime(2031, 4, 5, 6, 7, 8, 91011)
HARBOURS, BOATS = 501, 502

# Made-up tables and rows.
GOOD = {
    "begin": payloads.begin(7_000_100, AT, 4242),
    "commit": payloads.commit(7_000_100, 7_000_180, AT),
    "rel_harbours": payloads.relation(HARBOURS, "sea", "harbours", "f", [("code", 25, True), ("name", 25, True), ("depth", 701, True)]),
    "rel_boats": payloads.relation(BOATS, "sea", "boats", "d", [("no", 20, True), ("name", 25, False)]),
    "insert": payloads.insert(HARBOURS, ["OSL", "Øst", None]),
    "update_full": payloads.update(HARBOURS, ["OSL", "Vest", payloads.UNSENT], old=["OSL", "Øst", None]),
    "update_key": payloads.update(BOATS, ["8", "Gull"], old=["3", None], old_kind="K"),
    "delete_key": payloads.delete(BOATS, ["8", None]),
    "truncate_two": payloads.truncate(HARBOURS, BOATS),
    "insert_large": payloads.insert(BOATS, ["9", "w" * 12_000]),
}
BAD = {
    "empty": (b"", "decode"),
    "short_begin": (GOOD["begin"][:9], "decode"),
    "begin_plus_one": (GOOD["begin"] + b"\xff", "decode"),
    "kind_y": (b"Y\0\0\0\0", "unsupported_message"),
    "kind_m": (b"M\0\0\0\0", "unsupported_message"),
    "delete_tag_n": (payloads.delete(BOATS, [], old_kind="N"), "decode"),
    "truncate_huge_count": (b"T\x7f\xff\xff\xff\0", "decode"),
    "truncate_negative": (b"T\xff\xff\xff\xff", "decode"),
    "binary_tag": (b"I\0\0\0\x01N\0\x01b", "decode"),
    "bad_utf8": (payloads.delete(BOATS, ["ab"]).replace(b"ab", b"\x80\xff"), "decode"),
}


@pytest.fixture(scope="module")
def decoded(spark):
    frames = list(GOOD.items()) + [(k, v[0]) for k, v in BAD.items()]
    rows = [("src", 1, i + 1, dt.datetime(2026, 1, 1), 100 + i, 200 + i, payload) for i, (_, payload) in enumerate(frames)]
    names = spark.createDataFrame([(i + 1, k) for i, (k, _) in enumerate(frames)], "seq BIGINT, name STRING")
    sent = spark.createDataFrame(rows, FRAMES_SCHEMA)
    return {r["name"]: r.asDict() for r in decode_frames(sent).join(names, "seq").collect()}


def test_begin_and_commit(decoded):
    b, c = decoded["begin"], decoded["commit"]
    assert (b["kind"], b["xid"], b["final_lsn"], b["msg_ts"]) == ("begin", 4242, 7_000_100, AT)
    assert (c["kind"], c["commit_lsn"], c["end_lsn"], c["commit_flags"], c["msg_ts"]) == ("commit", 7_000_100, 7_000_180, 0, AT)


def test_relations(decoded):
    h, b = decoded["rel_harbours"], decoded["rel_boats"]
    assert (h["relation_id"], h["rel_schema"], h["rel_table"], h["replica_identity"]) == (HARBOURS, "sea", "harbours", "f")
    assert [c["name"] for c in h["rel_columns"]] == ["code", "name", "depth"] and all(c["is_key"] for c in h["rel_columns"])
    assert [(c["name"], c["is_key"], c["type_oid"], c["atttypmod"]) for c in b["rel_columns"]] == [("no", True, 20, -1), ("name", False, 25, -1)]


def test_row_messages(decoded):
    def entries(values):
        return [(t["tag"], t["val"]) for t in values]

    assert entries(decoded["insert"]["new_tuple"]) == [("t", "OSL"), ("t", "Øst"), ("n", None)]
    full = decoded["update_full"]
    assert full["old_kind"] == "O" and entries(full["old_tuple"]) == entries(decoded["insert"]["new_tuple"])
    assert entries(full["new_tuple"]) == [("t", "OSL"), ("t", "Vest"), ("u", None)]
    key = decoded["update_key"]
    assert key["old_kind"] == "K" and entries(key["old_tuple"]) == [("t", "3"), ("n", None)]
    assert entries(key["new_tuple"]) == [("t", "8"), ("t", "Gull")]
    d = decoded["delete_key"]
    assert (d["kind"], d["old_kind"], d["new_tuple"]) == ("delete", "K", None)
    assert decoded["truncate_two"]["truncate_ids"] == [HARBOURS, BOATS]
    assert decoded["insert_large"]["error_kind"] is None and decoded["insert_large"]["new_tuple"][1]["val"] == "w" * 12_000


@pytest.mark.parametrize("name", sorted(BAD))
def test_malformed_frames_are_reported(decoded, name):
    row = decoded[name]
    assert row["error_kind"] == BAD[name][1]
    assert row["kind"] is None and row["error"]


def test_every_good_frame_decodes(decoded):
    assert all(decoded[k]["error_kind"] is None for k in GOOD)
