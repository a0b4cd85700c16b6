"""Malformed frames: fail the job, or set them aside and cap the durable position before them."""

from __future__ import annotations

import datetime as dt

import payloads
import pytest
from pyspark.errors import AnalysisException

from slotwise.operators.decode import decode_frames
from slotwise.operators.quarantine import quarantine_cap, split_or_fail
from slotwise.operators.transactions import sequence_messages
from slotwise.sources.tables import FRAMES_SCHEMA
from slotwise.streaming.frame_stream import FrameStreamJob, rejected_frames, written_changes

# Made-up transactions of one table; a frame of an unknown kind lies between them.
AT = dt.datetime(2031, 4, 5)
BEGIN = payloads.begin(900, AT, 12)
REL = payloads.relation(502, "sea", "boats", "d", [("no", 20, True), ("name", 25, False)])
INSERT = payloads.insert(502, ["1", "Gull"])
COMMIT_1 = payloads.commit(900, 940, AT)
COMMIT_2 = payloads.commit(980, 1020, AT)
BAD = b"Y\0\0"


@pytest.fixture(scope="module")
def messages(spark):
    sent = [BEGIN, REL, INSERT, COMMIT_1, BAD, BEGIN, INSERT, COMMIT_2]
    rows = [("src", 7, i + 1, dt.datetime(2026, 1, 1), 0, 0, h) for i, h in enumerate(sent)]
    clean = [("other", 1, i + 1, dt.datetime(2026, 1, 1), 0, 0, h)
             for i, h in enumerate([BEGIN, REL, INSERT, COMMIT_1])]
    return decode_frames(spark.createDataFrame(rows + clean, FRAMES_SCHEMA))


def test_quarantine_caps_before_first_bad_frame(messages):
    good, bad = split_or_fail(messages, on_error="quarantine")
    assert bad.count() == 1 and good.count() == 11
    cap = quarantine_cap(sequence_messages(good), bad).collect()
    assert [(r.source_id, r.first_bad_seq, r.error_kind, r.durable_cap) for r in cap] == [
        ("src", 5, "unsupported_message", 940)
    ]


def test_fail_mode_raises_on_read(messages):
    good, _ = split_or_fail(messages, on_error="fail")
    with pytest.raises(Exception, match="malformed frame src/7/5"):
        good.select("seq").count()


def test_fail_mode_passes_clean_input(messages):
    good, _ = split_or_fail(messages.where("source_id = 'other'"), on_error="fail")
    assert good.count() == 4


def test_stream_lists_late_and_unnamed_frames(spark, tmp_path):
    """Made-up arrivals: one insert comes after its COMMIT, one names a table that was never described."""
    job = FrameStreamJob(str(tmp_path))

    def batch(*sent):
        return spark.createDataFrame([("src", 7, seq, AT, 0, 0, payload) for seq, payload in sent], FRAMES_SCHEMA)

    unknown = payloads.insert(999, ["1"])
    job(batch((1, REL), (2, BEGIN), (3, INSERT), (5, unknown), (6, COMMIT_1)), 0)
    job(batch((3, INSERT), (4, INSERT), (7, BEGIN), (8, INSERT), (9, COMMIT_2)), 1)
    found = sorted((r.batch_id, r.seq, r.reason) for r in rejected_frames(spark, job.out).collect())
    assert found == [(0, 5, "unknown_relation"), (1, 4, "late")]
    assert written_changes(spark, job.out).count() == 2


def test_stream_stops_without_its_context(spark, tmp_path):
    job = FrameStreamJob(str(tmp_path))
    with pytest.raises(AnalysisException):
        job(spark.createDataFrame([], FRAMES_SCHEMA), 3)
