"""Streaming jobs end with the same tables as their batch forms, across restarts and re-runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from model import decode
from slotwise.operators import apply, profile
from slotwise.operators.changes import build_changes, dedup_events
from slotwise.operators.metrics import counters, metrics_report
from slotwise.operators.decode import decode_frames
from slotwise.operators.transactions import sequence_messages, transaction_spans
from slotwise.sources.tables import FRAMES_SCHEMA
from slotwise.streaming import frame_stream, line_stream
from slotwise.streaming.commit_intervals import CommitIntervals

ARRIVALS = 2


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def frames(spark, data_dir, request):
    return spark.read.parquet(os.path.join(data_dir, request.param, "frames.parquet"))


@pytest.fixture(scope="module")
def streamed(spark, frames):
    """Frames split into arrivals (seq order per session, copies together), one restart per arrival."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    w = Window.partitionBy("source_id", "session_id").orderBy("seq")
    staged = (
        frames.withColumn("_r", F.dense_rank().over(w))
        .withColumn("_n", F.max("_r").over(Window.partitionBy("source_id", "session_id")))
        .withColumn("arrival", F.floor((F.col("_r") - 1) * ARRIVALS / F.col("_n")))
    )
    job = frame_stream.FrameStreamJob(f"{root}/out", summary=True, stats=True, report=True, origins=True)
    cols = [f.name for f in FRAMES_SCHEMA.fields]
    for k in range(ARRIVALS):
        staged.where(F.col("arrival") == k).select(*cols).write.mode("append").parquet(f"{root}/inbox")
        stream = spark.readStream.schema(FRAMES_SCHEMA).parquet(f"{root}/inbox")
        frame_stream.run_frame_stream(stream, job, f"{root}/ckpt").awaitTermination()
    return root, job, staged


@pytest.fixture(scope="module")
def batch_changes(frames):
    return dedup_events(build_changes(frames))


def test_durable_positions_equal_batch(spark, streamed, batch_changes):
    root, _, _ = streamed
    expected = batch_changes.groupBy("source_id").agg(F.max("end_lsn").alias("durable_lsn"))
    assert rows(frame_stream.durable_positions(spark, f"{root}/out")) == rows(expected)


def test_written_lines_cover_every_change(spark, streamed, batch_changes):
    root, _, _ = streamed
    written = frame_stream.written_changes(spark, f"{root}/out").select(
        "source_id",
        F.get_json_object("value", "$.lsn").alias("lsn"),
        F.get_json_object("value", "$.event_index").cast("bigint").alias("event_index"),
    ).distinct()
    assert written.count() == batch_changes.count()


def plain_report(frames):
    """{(source, tick in seconds): counters before it}, from distinct frames walked session by session."""
    facts, open_events = defaultdict(list), {}
    distinct = {(f.source_id, f.session_id, f.seq): f for f in frames}
    for (source, session, _), f in sorted(distinct.items()):
        message, at = decode(bytes(f.payload)), f.recv_ts.replace(tzinfo=dt.timezone.utc).timestamp()
        kind, done = message.get("kind"), None
        if kind == "begin":
            open_events[source, session] = 0
        elif kind == "commit":
            done = open_events.pop((source, session), None)
        elif (source, session) in open_events:
            open_events[source, session] += {"truncate": len(message.get("ids", ())), "relation": 0, None: 0}.get(kind, 1)
        facts[source].append((at, done or 0, done is not None, len(f.payload), f.wal_end))
    out = {}
    for source, seen in facts.items():
        seen.sort()
        total, last, n = [0, 0, 0], None, 0
        for tick in range(-int(-seen[0][0] // 10) * 10, -int(-seen[-1][0] // 10) * 10 + 1, 10):
            while n < len(seen) and seen[n][0] < tick:
                total = [a + b for a, b in zip(total, seen[n][1:4], strict=True)]
                last, n = max(last or 0, seen[n][4]), n + 1
            out[source, tick] = (*total, last)
    return out


def reported(frame):
    """The report at every tenth minute; its counters add up all ticks before."""
    frame = frame.where("unix_seconds(tick) % 600 = 0")
    return {(r.source_id, int(r.tick.replace(tzinfo=dt.timezone.utc).timestamp())): (r.cum_events, r.cum_transactions, r.cum_bytes, r.last_received) for r in frame.collect()}


def test_reports_equal_a_plain_count_and_go_on_while_a_source_is_silent(spark, streamed, frames):
    root, _, _ = streamed
    every = plain_report(frames.collect())
    want = {key: row for key, row in every.items() if key[1] % 600 == 0}
    assert frame_stream.stream_report(spark, f"{root}/out").count() == len(every)
    assert reported(metrics_report(frames, transaction_spans(sequence_messages(decode_frames(frames))))) == want
    assert reported(frame_stream.stream_report(spark, f"{root}/out")) == want
    written = spark.read.parquet(f"{root}/out/report")
    newest = written.groupBy("source_id", "tick").agg(F.max_by(F.struct("cum_events", "cum_transactions", "cum_bytes", "last_received"), "batch_id").alias("r"))
    told = reported(newest.select("source_id", "tick", "r.*"))
    assert {key: told[key] for key in want} == want
    end = max(tick for _, tick in want)
    assert {source for source, tick in told if tick == end} == {source for source, _ in want}


def test_summary_and_counters_equal_batch(spark, streamed, frames, batch_changes):
    root, _, _ = streamed
    cols = ["source_id", "commit_lsn", "transaction_id", "end_lsn", "n_events", "n_insert", "n_update",
            "n_delete", "n_truncate", "tables"]
    assert rows(frame_stream.stream_summary(spark, f"{root}/out").select(*cols)) == rows(
        profile.transaction_summary(batch_changes).select(*cols)
    )
    msgs = decode_frames(frames)
    every = build_changes(frames)
    empty = frames.sparkSession.createDataFrame([], "slot_name STRING, message STRING")
    expected = counters(
        frames, every, sequence_messages(msgs), empty, frames.sparkSession.createDataFrame([], "source_id STRING, kind STRING, lsn BIGINT"),
        frames.sparkSession.createDataFrame([], "source_id STRING, slot_name STRING"),
    ).select("source_id", "events", "transactions", "bytes", "last_received")
    assert rows(frame_stream.stream_counters(spark, f"{root}/out")) == rows(expected)


def test_applied_state_equals_batch_and_rerun_is_harmless(spark, streamed, batch_changes):
    root, job, staged = streamed
    last = ARRIVALS - 1

    def state():
        return frame_stream.applied_state(spark, f"{root}/out").select(
            "source_id", "schema", "table", "row_id", F.array_sort(F.map_entries("row")).alias("row"), "commit_lsn", "event_index"
        )

    expected = apply.current_state(batch_changes).select(
        "source_id", "schema", "table", "row_id", F.array_sort(F.map_entries("row")).alias("row"), "commit_lsn", "event_index"
    )
    before = rows(state())
    assert before == rows(expected)
    # Spark re-runs an uncommitted batch after a failure with the same input.
    cols = [f.name for f in FRAMES_SCHEMA.fields]
    job(staged.where(F.col("arrival") == last).select(*cols), last)
    assert rows(state()) == before
    # An empty micro-batch records no position and keeps the state and the open transactions.
    positions = rows(frame_stream.durable_positions(spark, f"{root}/out"))
    job(spark.createDataFrame([], FRAMES_SCHEMA), last + 1)
    assert spark.read.parquet(f"{root}/out/positions/batch_id={last + 1}").count() == 0
    assert rows(frame_stream.durable_positions(spark, f"{root}/out")) == positions
    carried = spark.read.parquet(f"{root}/out/context/pending/v={last}")
    assert rows(spark.read.parquet(f"{root}/out/context/pending/v={last + 1}")) == rows(carried)


def test_origins_of_rows_equal_the_batch_form(spark, streamed, batch_changes):
    root, *_ = streamed
    moves = apply.split_key_change(batch_changes).where("moved_from is not null")
    want = apply.key_move_chains(moves, apply.current_state(batch_changes))
    assert rows(frame_stream.row_origins(spark, f"{root}/out")) == rows(want)


def test_chain_of_moves_that_arrives_backwards(spark, tmp_path):
    """Made-up events: 1 moves to 2, then 3, then 4, but the last move arrives first and one of them twice."""
    steps = [("insert", None, "1")] + [("update", str(n), str(n + 1)) for n in (1, 2, 3)]
    events = [("s", "p", "t", op, old and {"id": old}, old and "key", {"id": new}, [], 1, 0, 10 * n, 10 * n, 10 * n, None) for n, (op, old, new) in enumerate(steps, 1)]
    schema = (
        "source_id string, schema string, table string, operation string, before map<string,string>, before_kind string, after map<string,string>, "
        "unchanged_columns array<string>, transaction_id long, event_index long, lsn long, commit_lsn long, end_lsn long, commit_timestamp timestamp"
    )
    job = frame_stream.FrameStreamJob(str(tmp_path), origins=True)
    for batch_id, event in enumerate([*reversed(events), events[2]]):
        job.apply_changes(spark.createDataFrame([event], schema), batch_id)
        if batch_id == 1:
            assert [tuple(r) for r in frame_stream.row_origins(spark, str(tmp_path)).collect()] == [("s", "t", "4", "2", 2)]
    assert [tuple(r) for r in frame_stream.row_origins(spark, str(tmp_path)).collect()] == [("s", "t", "4", "1", 3)]


def test_late_frames_count_in_their_interval(spark, frames, tmp_path):
    """Frames arrive shuffled; the plain count walks over every frame."""
    names = [r.source_id for r in frames.select("source_id").distinct().orderBy("source_id").collect()]
    sources = spark.createDataFrame([(name, [None, 0, 700, 60_000][n % 4]) for n, name in enumerate(names[:-1])], "source_id string, ack_interval_ms long")
    length = {r.source_id: 200 if r.ack_interval_ms is None else max(r.ack_interval_ms, 1) for r in sources.collect()}
    plain = defaultdict(dict)
    for frame in frames.select("source_id", F.unix_micros("recv_ts").alias("at"), "payload").collect():
        message = decode(bytes(frame.payload))
        if message.get("kind") == "commit":
            width = 1000 * length.get(frame.source_id, 200)
            interval = plain[frame.source_id, frame.at // width * width]
            interval[message["commit_lsn"]] = max(message["end_lsn"], interval.get(message["commit_lsn"], 0))
    job = CommitIntervals(f"{tmp_path}/out", sources)
    for part in range(2):
        some = frames.where(F.pmod(F.xxhash64("session_id", "seq"), F.lit(2)) == part)
        some.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = spark.readStream.schema(FRAMES_SCHEMA).parquet(f"{tmp_path}/inbox")
        line_stream.run_incremental_load(stream, job, f"{tmp_path}/checkpoint").awaitTermination()
    job(some, 1)  # runs again after a failure
    job(frames.limit(0), 2)
    found = {(r.source_id, r.at): (r.n_transactions, r.max_end_lsn) for r in job.totals(spark).withColumn("at", F.unix_micros("window_start")).collect()}
    assert found == {key: (len(ends), max(ends.values())) for key, ends in plain.items()} and found


def test_preview_shows_committed_events_with_values_and_no_positions(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "frames.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(path).write.parquet(f"{root}/inbox")
    stream = spark.readStream.schema(FRAMES_SCHEMA).parquet(f"{root}/inbox")
    frame_stream.run_frame_stream(stream, line_stream.PreviewJob(f"{root}/out"), f"{root}/ckpt").awaitTermination()
    shown = line_stream.previewed_events(spark, f"{root}/out")
    columns = ["source_id", "lsn", "event_index", "operation", F.to_json("before"), F.to_json("after")]
    assert rows(shown.select(*columns)) == rows(build_changes(spark.read.parquet(path)).select(*columns))
    assert shown.where("not best_effort").count() == 0
    assert frame_stream.durable_positions(spark, f"{root}/out").count() == 0
    events = line_stream.previewed_events(spark, f"{root}/out", streaming=True)
    line_stream.best_effort_preview(events, "preview_shown").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("preview_shown").count() == shown.count()
