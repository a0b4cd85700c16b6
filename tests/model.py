"""A plain, sequential model of decoding, transaction assembly and change application.

It walks every frame of a (small) table one by one in Python, the way a
single consumer would, and serves as the brute-force reference the Spark
jobs are compared with.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections import defaultdict

PG_EPOCH = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


class Bad(Exception):
    pass


def _take(b: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(b):
        raise Bad("short")
    return b[pos:pos + n], pos + n


def _cstr(b: bytes, pos: int) -> tuple[str, int]:
    end = b.find(b"\x00", pos)
    if end < 0:
        raise Bad("unterminated")
    try:
        return b[pos:end].decode("utf-8"), end + 1
    except UnicodeDecodeError as e:
        raise Bad("utf8") from e


def _tuple(b: bytes, pos: int):
    raw, pos = _take(b, pos, 2)
    (n,) = struct.unpack(">h", raw)
    if n < 0:
        raise Bad("negative count")
    out = []
    for _ in range(n):
        tag, pos = _take(b, pos, 1)
        if tag in (b"n", b"u"):
            out.append((tag.decode(), None))
        elif tag == b"t":
            raw, pos = _take(b, pos, 4)
            (ln,) = struct.unpack(">i", raw)
            if ln < 0:
                raise Bad("negative length")
            val, pos = _take(b, pos, ln)
            try:
                out.append(("t", val.decode("utf-8")))
            except UnicodeDecodeError as e:
                raise Bad("utf8") from e
        else:
            raise Bad("tag")
    return out, pos


def decode(b: bytes) -> dict:
    """One payload -> message dict, or {'error_kind': ...}."""
    if len(b) == 0:
        return {"error_kind": "decode"}
    k = chr(b[0])
    if k not in "BCRIUDT":
        return {"error_kind": "unsupported_message"}
    try:
        m = _decode(k, b)
    except (Bad, struct.error):
        return {"error_kind": "decode"}
    m["error_kind"] = None
    return m


def _u64(raw: bytes) -> int | None:
    v = struct.unpack(">Q", raw)[0]
    return v if v < 2**63 else None


def _decode(k: str, b: bytes) -> dict:
    pos = 1
    if k == "B":
        if len(b) != 21:
            raise Bad("len")
        return {"kind": "begin", "final_lsn": _u64(b[1:9]), "ts": struct.unpack(">q", b[9:17])[0],
                "xid": struct.unpack(">I", b[17:21])[0]}
    if k == "C":
        if len(b) != 26:
            raise Bad("len")
        return {"kind": "commit", "commit_lsn": _u64(b[2:10]), "end_lsn": _u64(b[10:18]),
                "ts": struct.unpack(">q", b[18:26])[0]}
    if k == "T":
        raw, pos = _take(b, pos, 4)
        (n,) = struct.unpack(">i", raw)
        if n < 0:
            raise Bad("neg")
        _, pos = _take(b, pos, 1)
        ids = []
        for _ in range(n):
            raw, pos = _take(b, pos, 4)
            ids.append(struct.unpack(">I", raw)[0])
        if pos != len(b):
            raise Bad("trailing")
        return {"kind": "truncate", "ids": ids}
    raw, pos = _take(b, pos, 4)
    rel = struct.unpack(">I", raw)[0]
    if k == "R":
        ns, pos = _cstr(b, pos)
        name, pos = _cstr(b, pos)
        ident, pos = _take(b, pos, 1)
        raw, pos = _take(b, pos, 2)
        (n,) = struct.unpack(">h", raw)
        if n < 0:
            raise Bad("neg")
        cols = []
        for _ in range(n):
            fl, pos = _take(b, pos, 1)
            cn, pos = _cstr(b, pos)
            raw, pos = _take(b, pos, 8)
            oid, typmod = struct.unpack(">Ii", raw)
            cols.append((cn, fl[0] == 1, oid, typmod))
        if pos != len(b):
            raise Bad("trailing")
        return {"kind": "relation", "rel": rel, "schema": ns, "table": name, "identity": ident.decode("latin-1"),
                "columns": cols}
    tag, pos = _take(b, pos, 1)
    old_kind, old, new = None, None, None
    if k == "I":
        if tag != b"N":
            raise Bad("marker")
        new, pos = _tuple(b, pos)
    elif k == "D":
        if tag not in (b"K", b"O"):
            raise Bad("marker")
        old_kind = tag.decode()
        old, pos = _tuple(b, pos)
    else:
        if tag in (b"K", b"O"):
            old_kind = tag.decode()
            old, pos = _tuple(b, pos)
            tag, pos = _take(b, pos, 1)
        if tag != b"N":
            raise Bad("marker")
        new, pos = _tuple(b, pos)
    if pos != len(b):
        raise Bad("trailing")
    kind = {"I": "insert", "U": "update", "D": "delete"}[k]
    return {"kind": kind, "rel": rel, "old_kind": old_kind, "old": old, "new": new}


def _full(cols, tup):
    return {c[0]: v for c, (t, v) in zip(cols, tup) if t != "u"}


def _key(cols, tup):
    return {c[0]: v for c, (t, v) in zip(cols, tup) if t == "t"}


def build_changes(frames: list[dict]) -> dict:
    """Frames (dicts with the frame columns) -> changes, open transactions and framing errors."""
    sessions = defaultdict(dict)
    for f in frames:
        sessions[(f["source_id"], f["session_id"])][f["seq"]] = f
    changes, opens, order_errors = [], [], []
    for (src, sess), by_seq in sessions.items():
        rels = {}
        cur = None  # open transaction: dict(begin, events)
        for seq in sorted(by_seq):
            f = by_seq[seq]
            m = decode(bytes(f["payload"]))
            if m["error_kind"]:
                continue
            k = m["kind"]
            if k == "relation":
                rels[m["rel"]] = m
            elif k == "begin":
                if cur is not None:
                    order_errors.append((src, sess, seq, k, "begin_while_open"))
                    opens.append((src, sess, cur["seq"], cur["xid"], cur["final_lsn"], len(cur["events"])))
                cur = {"seq": seq, "xid": m["xid"], "final_lsn": m["final_lsn"], "events": []}
            elif k == "commit":
                if cur is None:
                    order_errors.append((src, sess, seq, k, "commit_without_begin"))
                    continue
                ts = PG_EPOCH + dt.timedelta(microseconds=m["ts"])
                for i, ev in enumerate(cur["events"]):
                    if ev is None:
                        continue
                    ev.update(event_index=i, transaction_id=cur["xid"], commit_lsn=m["commit_lsn"],
                              end_lsn=m["end_lsn"], commit_timestamp=ts, source_id=src, session_id=sess)
                    changes.append(ev)
                cur = None
            else:
                if cur is None:
                    order_errors.append((src, sess, seq, k, "row_outside_transaction"))
                    continue
                ids = m["ids"] if k == "truncate" else [m["rel"]]
                for rid in ids:
                    r = rels.get(rid)
                    if k == "truncate":
                        cur["events"].append(None if r is None else {
                            "schema": r["schema"], "table": r["table"], "operation": "truncate", "before": None,
                            "before_kind": None, "after": None, "unchanged_columns": [], "lsn": f["wal_start"]})
                        continue
                    cols = r["columns"] if r else None
                    if cols is None or (m["new"] is not None and len(m["new"]) != len(cols)) or (
                            m["old"] is not None and len(m["old"]) != len(cols)):
                        cur["events"].append(None)
                        continue
                    after = _full(cols, m["new"]) if m["new"] is not None else None
                    unchanged = [c[0] for c, (t, _) in zip(cols, m["new"]) if t == "u"] if m["new"] else []
                    before, bk = None, None
                    if m["old_kind"] == "O":
                        before, bk = _full(cols, m["old"]), "full"
                    elif m["old_kind"] == "K":
                        before, bk = _key(cols, m["old"]), "key"
                    cur["events"].append({"schema": r["schema"], "table": r["table"], "operation": k,
                                          "before": before, "before_kind": bk, "after": after,
                                          "unchanged_columns": unchanged, "lsn": f["wal_start"]})
        if cur is not None:
            opens.append((src, sess, cur["seq"], cur["xid"], cur["final_lsn"], len(cur["events"])))
    return {"changes": changes, "open": opens, "order_errors": order_errors}


def first_faults(frames: list[dict], limits: dict) -> dict:
    """{(source, session): (fatal seq, error kind, committed transactions, their events, highest end position)}."""
    sessions = defaultdict(dict)
    for f in frames:
        sessions[(f["source_id"], f["session_id"])][f["seq"]] = f
    out = {}
    for key, by_seq in sessions.items():
        most, rels, count, done, fault = limits.get(key[0]) or 100_000, {}, None, [], (None, None)
        for seq in sorted(by_seq):
            m = decode(bytes(by_seq[seq]["payload"]))
            kind = m["error_kind"] or None
            if kind:
                pass
            elif m["kind"] == "relation":
                rels[m["rel"]] = m
            elif m["kind"] == "begin":
                count = 0
            elif count is None:
                kind = "decode"
            elif m["kind"] == "commit":
                done.append((count, m["end_lsn"]))
                count = None
            else:
                for rel in m["ids"] if m["kind"] == "truncate" else [m["rel"]]:
                    images = [] if m["kind"] == "truncate" else [i for i in (m["old"], m["new"]) if i is not None]
                    whole = [m["new"]] if m["kind"] == "insert" else [m["old"]] if m.get("old_kind") == "O" else []
                    if count >= most:
                        kind = "transaction_too_large"
                    elif rel not in rels:
                        kind = "unknown_relation"
                    elif any(len(i) != len(rels[rel]["columns"]) for i in images) or any(tag == "u" for i in whole for tag, _ in i):
                        kind = "decode"
                    if kind:
                        break
                    count += 1
            if kind:
                fault = (seq, kind)
                break
        out[key] = (*fault, len(done), sum(n for n, _ in done), max((e for _, e in done), default=None))
    return out


def apply_events(events: list[dict], after_each=lambda event, state, row: None) -> dict:
    """Replay deduplicated events in (commit_lsn, event_index) order per source.

    ``after_each`` is called with each insert or update, the state after it and the row's whole image.
    Returns the current state {(source, schema, table, id): (row, commit_lsn, event_index)}
    and the filled images {(source, lsn, event_index): (filled_after, carried_missing)}.
    """
    state: dict = {}
    filled: dict = {}
    for ev in sorted(events, key=lambda e: (e["source_id"], e["commit_lsn"], e["event_index"])):
        src, sch, tab = ev["source_id"], ev["schema"], ev["table"]
        op = ev["operation"]
        order = (ev["commit_lsn"], ev["event_index"])
        if op == "truncate":
            for key in [k for k in state if k[:3] == (src, sch, tab)]:
                del state[key]
            continue
        b_id = (ev["before"] or {}).get("id")
        a_id = (ev["after"] or {}).get("id")
        if op == "delete":
            state.pop((src, sch, tab, b_id), None)
            continue
        if op == "update" and b_id is not None and b_id != a_id:
            state.pop((src, sch, tab, b_id), None)
        if a_id is None:
            continue
        key = (src, sch, tab, a_id)
        prev = state[key][0] if (op == "update" and key in state) else None
        row = dict(ev["after"])
        missing = []
        for c in ev["unchanged_columns"] or []:
            if prev is not None and c in prev:
                row[c] = prev[c]
            else:
                missing.append(c)
        state[key] = (row, *order)
        filled[(src, ev["lsn"], ev["event_index"])] = (row, missing)
        after_each(ev, state, row)
    return {"state": state, "filled": filled}
