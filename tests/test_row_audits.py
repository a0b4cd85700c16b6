"""Audits of rows that no relation fits, and of transactions over their limit, on made-up frames."""

from __future__ import annotations

import datetime as dt

import payloads
import pytest

from slotwise.operators.changes import arity_errors, unknown_relations
from slotwise.operators.decode import decode_frames
from slotwise.operators.relations import relation_history
from slotwise.operators.transactions import sequence_messages, transaction_too_large
from slotwise.sources.tables import FRAMES_SCHEMA

AT = dt.datetime(2031, 4, 5)
REL = payloads.relation(502, "sea", "boats", "f", [("id", 20, True), ("name", 25, False)])
GULL = payloads.insert(502, ["1", "Gull"])
SENT = [
    REL, payloads.begin(900, AT, 12), GULL, payloads.insert(502, ["2"]), payloads.insert(77, ["1"]),
    payloads.update(502, ["1", "Tern"], ["1", "Gull", "x"]), payloads.truncate(502, 78), payloads.commit(900, 940, AT),
    payloads.begin(980, AT, 13), GULL, GULL,
]


@pytest.fixture(scope="module")
def messages(spark):
    return decode_frames(spark.createDataFrame([("src", 7, n, AT, n, n, payload) for n, payload in enumerate(SENT, 1)], FRAMES_SCHEMA))


def test_rows_without_a_relation(messages):
    found = unknown_relations(sequence_messages(messages), relation_history(messages)).collect()
    assert sorted((r.seq, r.kind, r.relation_id) for r in found) == [(5, "insert", 77), (7, "truncate", 78)]


def test_rows_with_another_column_count(messages):
    found = arity_errors(sequence_messages(messages), relation_history(messages)).collect()
    assert sorted((r.seq, r["tuple"], r.expected, r.actual) for r in found) == [(4, "new", 2, 1), (6, "old", 2, 3)]


def test_transactions_over_their_limit(spark, messages):
    def found(limit):
        limits = spark.createDataFrame([("src", limit)], "source_id string, max_events long")
        return sorted((r.xid, r.n_events, r.committed) for r in transaction_too_large(sequence_messages(messages), limits).collect())

    assert found(1) == [(12, 6, True), (13, 2, False)]
    assert found(2) == [(12, 6, True)]
    assert found(6) == found(None) == []
