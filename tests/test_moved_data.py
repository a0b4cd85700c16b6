"""Row images are the bulk of a log: they are not sorted, and jobs that need only keys leave them where they are."""

from __future__ import annotations

import datetime as dt

import payloads
from pyspark.sql import functions as F

from slotwise.operators import apply
from slotwise.operators.changes import build_changes
from slotwise.operators.decode import decode_frames
from slotwise.operators.metrics import report_of_counts
from slotwise.operators.transactions import sequence_messages, without_images
from slotwise.sources.change_lines import read_change_files
from slotwise.sources.tables import FRAMES_SCHEMA
from slotwise.streaming import frame_stream, line_stream
from slotwise.streaming.frame_stream import FrameStreamJob, row_origins, written_changes

# A made-up transaction of one table, sent in two sessions; only the second one describes the table.
AT = dt.datetime(2031, 4, 5)
BEGIN, COMMIT = payloads.begin(900, AT, 12), payloads.commit(900, 940, AT)
TABLE = payloads.relation(502, "sea", "boats", "d", [("id", 20, True), ("name", 25, False)])
BOAT = payloads.insert(502, ["1", "Gull"])


def frames(spark, sessions):
    rows = [("src", session, seq, AT, 10 * seq, 0, payload) for session, sent in sessions.items() for seq, payload in sent]
    return spark.createDataFrame(rows, FRAMES_SCHEMA)


def test_row_images_are_not_sorted_to_drop_copies(spark):
    sent = [(1, TABLE), (2, BEGIN), (3, BOAT), (3, BOAT), (4, COMMIT)]
    changes = build_changes(frames(spark, {7: sent}))
    assert [r.after for r in changes.collect()] == [{"id": "1", "name": "Gull"}]
    assert "first(new_tuple" not in changes._jdf.queryExecution().executedPlan().toString()


def test_redelivered_event_comes_once_from_a_session_that_describes_its_table(spark):
    sent = [(2, BEGIN), (3, BOAT), (4, COMMIT)]
    changes = build_changes(frames(spark, {7: sent, 8: [(1, TABLE), *sent], 9: [(1, TABLE), *sent]}), unique=True)
    assert [(r.lsn, r.event_index, r.after) for r in changes.collect()] == [(30, 0, {"id": "1", "name": "Gull"})]


def test_origins_are_found_without_reading_values(spark, tmp_path, monkeypatch):
    job = FrameStreamJob(str(tmp_path), origins=True)
    job(frames(spark, {7: [(1, TABLE), (2, BEGIN), (3, BOAT), (4, COMMIT)]}), 0)
    read, kinds = type(job.applied)._read, []
    monkeypatch.setattr(type(job.applied), "_read", lambda self, spark, kind, blocks: kinds.append(kind) or read(self, spark, kind, blocks))
    assert [tuple(r) for r in row_origins(spark, job.out).collect()] == [("src", "boats", "1", "1", 0)]
    assert "values" not in kinds


def test_change_files_of_the_stream_are_packed(spark, tmp_path):
    job = FrameStreamJob(str(tmp_path))
    job(frames(spark, {7: [(1, TABLE), (2, BEGIN), (3, BOAT), (4, COMMIT)]}), 0)
    assert [p.suffix for p in tmp_path.glob("changes/*/*/part-*")] == [".gz"]
    assert written_changes(spark, job.out).select(F.get_json_object("value", "$.after.name")).first()[0] == "Gull"


def test_rejected_lines_are_found_by_a_table_of_their_own(spark, tmp_path, monkeypatch):
    """A made-up torn line; the size of the table of rejected places is known, so other lines need not move."""
    folder = tmp_path / "in" / "source_id=src" / "file_name=a"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text('{"schema": "sea", "ta\n')
    cut, tables = line_stream.cut_lineage, []
    monkeypatch.setattr(line_stream, "cut_lineage", lambda df: tables.append(df.columns) or cut(df))
    job = line_stream.FollowFiles(str(tmp_path / "out"))
    job(read_change_files(spark, str(tmp_path / "in")), 0)
    assert [(r.source_id, r.file_name, r.line_no) for r in job.rejected(spark).collect()] == [("src", "a", 1)]
    assert ["source_id", "file_name", "line_no"] in tables


def test_stream_writes_row_images_only_once_before_its_change_files(spark, tmp_path, monkeypatch):
    """Decoded messages hold them; frames and events are not written as tables with images or payloads again."""
    cut, tables = frame_stream.cut_lineage, []
    monkeypatch.setattr(frame_stream, "cut_lineage", lambda df: tables.append(set(df.columns)) or cut(df))
    job = FrameStreamJob(str(tmp_path), summary=True, stats=True, report=True)
    job(frames(spark, {7: [(1, TABLE), (2, BEGIN), (3, BOAT)]}), 0)
    job(frames(spark, {7: [(3, BOAT), (4, COMMIT)]}), 1)
    assert tables and not any(columns & {"payload", "before", "after", "new_tuple"} for columns in tables)
    assert written_changes(spark, job.out).count() == 1
    assert [(r.n_events, r.tables) for r in frame_stream.stream_summary(spark, job.out).collect()] == [(1, ["sea.boats"])]


def test_silent_ticks_of_the_report_are_laid_out_after_all_moves(spark):
    tick = 10_000_000
    counts = spark.createDataFrame(
        [("a", 3 * tick, 5, 2, 1, 90, 2 * tick, 2 * tick + 1), ("a", 6 * tick, 7, 1, 1, 80, 5 * tick + 1, 6 * tick - 1)],
        frame_stream.TICKS_SCHEMA,
    )
    report = report_of_counts(counts)
    rows = [(r.cum_events, r.cum_transactions, r.cum_bytes, r.last_received) for r in report.orderBy("tick").collect()]
    assert rows == [(0, 0, 0, None), (2, 1, 5, 90), (2, 1, 5, 90), (2, 1, 5, 90), (3, 2, 12, 90)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.find("Generate") < plan.find("Exchange")


def test_copies_are_dropped_in_the_order_that_framing_sorts_by(spark):
    sent = [(1, TABLE), (2, BEGIN), (3, BOAT), (3, BOAT), (4, COMMIT), (4, COMMIT)]
    placed = sequence_messages(without_images(decode_frames(frames(spark, {7: sent}))))
    assert sorted((r.seq, r.tx_events) for r in placed.collect() if r.kind != "relation") == [(2, 0), (3, 0), (4, 1)]
    assert "first(recv_ts" not in placed._jdf.queryExecution().executedPlan().toString()


def test_previewed_events_are_packed(spark, tmp_path):
    job = line_stream.PreviewJob(str(tmp_path))
    job(frames(spark, {7: [(1, TABLE), (2, BEGIN), (3, BOAT), (4, COMMIT)]}), 0)
    assert {p.name.split(".", 1)[1] for p in tmp_path.glob("preview/*/part-*")} == {"zstd.parquet"}
    assert [r.after["name"] for r in line_stream.previewed_events(spark, job.out).collect()] == ["Gull"]
