"""Builds payloads of the server's text-mode logical-decoding protocol for tests."""

import datetime as dt
import struct

SERVER_EPOCH = dt.datetime(2000, 1, 1)
UNSENT = object()


def _micros(at):
    return (at - SERVER_EPOCH) // dt.timedelta(microseconds=1)


def _values(values):
    out = struct.pack(">h", len(values))
    for v in values:
        out += b"n" if v is None else b"u" if v is UNSENT else b"t" + struct.pack(">i", len(v.encode())) + v.encode()
    return out


def begin(final_lsn, at, xid):
    return b"B" + struct.pack(">QqI", final_lsn, _micros(at), xid)


def commit(commit_lsn, end_lsn, at):
    return b"C" + struct.pack(">BQQq", 0, commit_lsn, end_lsn, _micros(at))


def relation(relation_id, schema, table, identity, columns):
    """``columns``: name, type oid, whether it is part of the key."""
    out = b"R" + struct.pack(">I", relation_id) + schema.encode() + b"\0" + table.encode() + b"\0" + identity.encode()
    out += struct.pack(">h", len(columns))
    return out + b"".join(struct.pack(">B", key) + name.encode() + b"\0" + struct.pack(">Ii", oid, -1) for name, oid, key in columns)


def insert(relation_id, values):
    return b"I" + struct.pack(">I", relation_id) + b"N" + _values(values)


def update(relation_id, values, old=None, old_kind="O"):
    return b"U" + struct.pack(">I", relation_id) + (old_kind.encode() + _values(old) if old else b"") + b"N" + _values(values)


def delete(relation_id, old, old_kind="K"):
    return b"D" + struct.pack(">I", relation_id) + old_kind.encode() + _values(old)


def truncate(*relation_ids):
    return b"T" + struct.pack(">IB", len(relation_ids), 0) + b"".join(struct.pack(">I", r) for r in relation_ids)
