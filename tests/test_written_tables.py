"""Tables that jobs write beside their results, and event building that stops at the first fault."""

from __future__ import annotations

import datetime as dt

import payloads
import pytest

from slotwise.operators.changes import build_changes
from slotwise.plans import frame_jobs
from slotwise.sources.tables import FRAMES_SCHEMA

# Made-up traffic: two sources with one table each, a malformed frame and a torn line.
AT = dt.datetime(2031, 4, 5)
REL = payloads.relation(502, "sea", "boats", "d", [("id", 20, True), ("name", 25, False)])
BEGIN, COMMIT = payloads.begin(900, AT, 12), payloads.commit(900, 940, AT)
GULL, TERN = payloads.insert(502, ["1", "Gull"]), payloads.insert(502, ["2", None])


def frames(spark, sent, source="src"):
    return spark.createDataFrame([(source, 7, n, AT, n, n, payload) for n, payload in enumerate(sent, 1)], FRAMES_SCHEMA)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    sent = frames(spark, [REL, BEGIN, GULL, b"Y\0\0", TERN, COMMIT]).union(frames(spark, [REL, BEGIN, GULL, COMMIT], ""))
    sent.write.parquet(f"{root}/frames.parquet")
    lines = [("src", "a.jsonl", 1, '{"schema": "se'), ("src", "b.jsonl", 1, "{}"), ("src", "b.jsonl", 2, "")]
    spark.createDataFrame(lines, "source_id string, file_name string, line_no long, line string").write.parquet(f"{root}/change_lines.parquet")
    return root


def test_changes_and_malformed_frames_are_written(spark, root, tmp_path):
    events = frame_jobs.build_changes(spark, root, f"{tmp_path}/out")
    assert sorted((r.source_id, r.event_index, r.after["name"]) for r in events.collect()) == [("", 0, "Gull"), ("src", 0, "Gull"), ("src", 1, None)]
    errors = spark.read.parquet(f"{tmp_path}/out/errors").collect()
    assert [(r.source_id, r.session_id, r.seq, r.error_kind) for r in errors] == [("src", 7, 4, "unsupported_message")]
    assert spark.read.parquet(f"{tmp_path}/out/changes/part_source_id=src").count() == 2


def test_state_is_written_by_table(spark, root, tmp_path):
    state = frame_jobs.replicate_current_state(spark, root, f"{tmp_path}/out")
    assert sorted((r.source_id, r.row_id) for r in state.collect()) == [("", "1"), ("src", "1"), ("src", "2")]
    assert spark.read.parquet(f"{tmp_path}/out/part_source_id=src/part_schema=sea/part_table=boats").count() == 2


@pytest.mark.parametrize(
    ("sent", "message"),
    [
        ([REL, BEGIN, GULL, b"Y\0\0", COMMIT], "malformed frame src/7/4"),
        ([REL, BEGIN, payloads.insert(999, ["1"]), COMMIT], "frame src/7/3"),
        ([REL, BEGIN, payloads.insert(502, ["1"]), COMMIT], "frame src/7/3"),
        ([REL, BEGIN, payloads.insert(502, ["1", payloads.UNSENT]), COMMIT], "frame src/7/3"),
        ([REL, BEGIN, payloads.update(502, ["1", "Tern"], ["1", payloads.UNSENT]), COMMIT], "frame src/7/3"),
        ([REL, BEGIN, GULL, TERN, GULL], "3 events, over the limit of 2"),
    ],
)
def test_event_building_can_stop_at_faults(spark, sent, message):
    limits = spark.createDataFrame([("src", 2)], "source_id string, max_events long")
    with pytest.raises(Exception, match=message):
        build_changes(frames(spark, sent), on_error="fail", limits=limits).collect()


def test_event_building_passes_a_transaction_of_exactly_the_limit(spark):
    limits = spark.createDataFrame([("src", 2)], "source_id string, max_events long")
    assert build_changes(frames(spark, [REL, BEGIN, GULL, payloads.update(502, ["1", payloads.UNSENT]), COMMIT]), on_error="fail", limits=limits).count() == 2
