"""Frames read as a stream -> committed change files, durable positions and running outputs.

A Structured Streaming query over captured frames (files arriving in a
folder) calls :class:`FrameStreamJob` once per micro-batch through
``foreachBatch``.  Each call runs the batch change builder over the new
frames plus what the previous micro-batch left open, so a transaction whose
COMMIT arrives later is assembled whole once it does.  Between micro-batches
two small tables carry the context forward, one version per batch id:

* ``pending``: per (source_id, session_id) the frames after the last COMMIT
  (an open transaction) and the RELATION frames still in force;
* ``seen``: per (source_id, session_id) the highest seq processed, so a copy
  of an already processed frame arriving later is not processed again.

A frame that arrives for the first time after later ones of its session
cannot join its transaction any more; it is listed in ``rejected``, as are
rows whose table is not described or described with other columns.

Per micro-batch, in this order: change files (JSON Lines, contract format, gzip),
the optional outputs (transaction summary, counter partials, applied state),
then the durable positions, then the carried context.  Every output lives in
a folder named by the batch id and is overwritten when Spark re-runs that
batch after a failure, so a re-run is harmless; the query's own checkpoint
makes a stopped query resume at the first batch it had not committed.  A
position is recorded only after the rows it covers are written, and an empty
micro-batch records none.

Frames of one (source_id, session_id) must arrive in seq order across
micro-batches (any order inside one).  Parallelism inside a micro-batch is
that of the batch builder: decoding is per frame and assembly is keyed by
transaction, with the sharded carry spreading a long session over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from slotwise.operators.apply import key_move_chains, split_key_change
from slotwise.operators.carry import cut_lineage
from slotwise.operators.changes import changes_without_images, fitted_events, message_table, shape_changes, with_row_images
from slotwise.operators.decode import decode_frames, frame_errors
from slotwise.operators.metrics import distinct_frames, report_of_counts, tick_counts
from slotwise.operators.profile import transaction_summary
from slotwise.operators.relations import relation_history
from slotwise.operators.transactions import committed_transactions, sequence_messages, without_images
from slotwise.sinks.jsonl import contract_json
from slotwise.sources.tables import FRAMES_SCHEMA
from slotwise.streaming.mergeable_state import MergeableState

SESSION_KEY = ["source_id", "session_id"]
FRAME_COLUMNS = [f.name for f in FRAMES_SCHEMA.fields]
EVENT_COLUMNS = [
    "source_id", "session_id", "seq", "frame_no", "kind", "old_kind", "described", "arity_ok",
    "xid", "event_index", "wal_start", "commit_lsn", "end_lsn", "commit_ts",
]
SEEN_SCHEMA = "source_id STRING, session_id BIGINT, max_seq BIGINT"
PROCESSED_SCHEMA = "source_id STRING, session_id BIGINT, seq BIGINT"
POSITIONS_SCHEMA = "source_id STRING, durable_lsn BIGINT, events BIGINT"
STATS_SCHEMA = "source_id STRING, events BIGINT, transactions BIGINT, bytes BIGINT, last_received BIGINT"
TICKS_SCHEMA = "source_id STRING, tick_us BIGINT, bytes BIGINT, events BIGINT, transactions BIGINT, wal_end BIGINT, first_us BIGINT, last_us BIGINT"
MOVE_COLUMNS = ["source_id", "table", "row_id", "moved_from", "commit_lsn", "event_index"]
MOVE_SCHEMA = "source_id STRING, table STRING, row_id STRING, moved_from STRING, commit_lsn BIGINT, event_index BIGINT"
SUMMARY_SCHEMA = (
    "source_id STRING, commit_lsn BIGINT, transaction_id BIGINT, end_lsn BIGINT, commit_timestamp TIMESTAMP, "
    "n_events BIGINT, n_insert BIGINT, n_update BIGINT, n_delete BIGINT, n_truncate BIGINT, tables ARRAY<STRING>"
)


def _no_rows(spark: SparkSession, schema) -> DataFrame:
    """An empty table that is known to be empty when a query is planned, so that joins with it move nothing."""
    return spark.createDataFrame([], schema).limit(0)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return _no_rows(spark, schema)


def _batch_dirs(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All per-batch parts under ``root`` (folders ``batch_id=N``), optionally only batches below ``before``."""
    df = _read_or_empty(spark, root, f"{schema}, batch_id BIGINT" if isinstance(schema, str) else schema)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df


class FrameStreamJob:
    """``foreachBatch`` handler that assembles frames into whole committed transactions.

    ``out_root`` is a folder every executor can reach (under the cluster's
    checkpoint folder).  Outputs below it: ``changes`` (JSON Lines per batch
    and source, packed with gzip), ``positions``, ``errors``, ``rejected`` and, when enabled, ``summary``,
    ``stats``, ``ticks`` with ``report``, ``state`` (facts of the touched rows, which give the current ones) and
    ``moves``, the key moves that tell the ``origins`` of these rows.
    """

    def __init__(self, out_root: str, summary: bool = False, stats: bool = False, state: bool = False, report: bool = False, origins: bool = False):
        self.out = out_root.rstrip("/")
        self.summary = summary
        self.stats = stats
        self.state = state or origins
        self.origins = origins
        self.applied = MergeableState(self.path("state"))
        self.report = report

    # Paths -----------------------------------------------------------------
    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.out}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def carried(self, spark: SparkSession, name: str, schema, batch_id: int) -> DataFrame:
        if batch_id <= 0:
            return _no_rows(spark, schema)
        # Never read as empty: open transactions would be lost without a trace.
        return spark.read.schema(schema).parquet(f"{self.out}/context/{name}/v={batch_id - 1}")

    # One micro-batch -------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending_prev = self.carried(spark, "pending", FRAMES_SCHEMA, batch_id)
        seen_prev = self.carried(spark, "seen", SEEN_SCHEMA, batch_id)

        # Copies inside the batch stay: every step below counts a frame once, and so payloads need not be moved here.
        arrived = batch.select(*FRAME_COLUMNS).join(seen_prev, SESSION_KEY, "left")
        behind = F.coalesce(F.col("seq") <= F.col("max_seq"), F.lit(False))
        frames = pending_prev.unionByName(arrived.where(~behind).drop("max_seq"))

        msgs = message_table(decode_frames(frames))
        # Frames that an earlier micro-batch left open are not above the highest seq seen then.
        fresh = msgs.join(seen_prev, SESSION_KEY, "left").where(~behind).drop("max_seq")
        fresh.select(*SESSION_KEY, "seq").write.mode("overwrite").parquet(self.path("processed", batch_id))
        late = self._late(arrived.where(behind).select(*SESSION_KEY, "seq"), batch_id)
        seq_msgs = cut_lineage(sequence_messages(without_images(msgs)))
        events, descriptions = fitted_events(seq_msgs, relation_history(msgs))
        events = cut_lineage(events.select(*EVENT_COLUMNS))
        changes = shape_changes(with_row_images(events, descriptions, msgs))
        if self.state:
            changes = cut_lineage(changes)
        # All that is only counted or placed is known without reading row images again.
        placed = changes_without_images(events, descriptions)
        commits = committed_transactions(seq_msgs)

        # 1. change files, whole transactions per file, then the quarantine of bad frames
        self._write_changes(changes, batch_id)
        frame_errors(fresh).write.mode("overwrite").parquet(self.path("errors", batch_id))
        why = F.when(F.col("described").isNull(), "unknown_relation").otherwise("column_count")
        unnamed = events.where("not arity_ok").select(*SESSION_KEY, "seq", why.alias("reason"))
        unnamed.unionByName(late).distinct().write.mode("overwrite").parquet(self.path("rejected", batch_id))

        # 2. optional running outputs
        if self.summary:
            earlier = _batch_dirs(spark, self.path("summary"), SUMMARY_SCHEMA, before=batch_id)
            new_tx = transaction_summary(placed).join(
                earlier.select("source_id", "commit_lsn"), ["source_id", "commit_lsn"], "left_anti"
            )
            new_tx.write.mode("overwrite").parquet(self.path("summary", batch_id))
        if self.stats:
            self._stats(fresh, placed, commits).write.mode("overwrite").parquet(self.path("stats", batch_id))
        if self.report:
            self._report(fresh, seq_msgs, batch_id)
        self.apply_changes(changes, batch_id)

        # 3. durable positions: only what step 1 wrote, nothing for an empty batch
        self._write_positions(placed, batch_id)

        # 4. context for the next micro-batch
        self._pending(frames, msgs).write.mode("overwrite").parquet(f"{self.out}/context/pending/v={batch_id}")
        seen_prev.unionByName(
            fresh.groupBy(*SESSION_KEY).agg(F.max("seq").alias("max_seq"))
        ).groupBy(*SESSION_KEY).agg(F.max("max_seq").alias("max_seq")).write.mode("overwrite").parquet(
            f"{self.out}/context/seen/v={batch_id}"
        )

    def apply_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the applied state; late, repeated and reordered events do no harm."""
        if self.state:
            self.applied.add(changes, batch_id)
        if self.origins:
            moves = split_key_change(changes).where("moved_from is not null").select(*MOVE_COLUMNS)
            moves.distinct().write.mode("overwrite").parquet(self.path("moves", batch_id))

    def _late(self, behind: DataFrame, batch_id: int) -> DataFrame:
        """Frames that arrive for the first time after later ones of their session.

        Frames at or below the highest seq of their session are copies if an earlier micro-batch processed them.
        Those keys are read from the lowest seq in question on, so a batch without such frames reads none.
        """
        lowest = behind.agg(F.min("seq")).first()[0]
        keys = _batch_dirs(behind.sparkSession, self.path("processed"), PROCESSED_SCHEMA, before=batch_id)
        known = keys.where(F.col("seq") >= F.lit(lowest)) if lowest is not None else keys.limit(0)
        return behind.join(known, SESSION_KEY + ["seq"], "left_anti").withColumn("reason", F.lit("late"))

    def _report(self, fresh: DataFrame, seq_msgs: DataFrame, batch_id: int) -> None:
        """Count the batch by tick, then report every tick that it changes or reaches, for silent sources too.

        Frames received earlier than others that were counted already correct the ticks after them.
        """
        spark = fresh.sparkSession
        closed = seq_msgs.where((F.col("kind") == "commit") & (F.col("prev_bound.kind") == "begin"))
        commits = closed.select("source_id", F.col("recv_ts").alias("commit_recv_ts"), F.col("tx_events").alias("n_events"))
        counts = cut_lineage(tick_counts(distinct_frames(fresh), commits))
        counts.write.mode("overwrite").parquet(self.path("ticks", batch_id))
        earlier = _batch_dirs(spark, self.path("ticks"), TICKS_SCHEMA, before=batch_id).drop("batch_id")
        reported, now = (c.agg(F.timestamp_micros(F.max("last_us"))).first()[0] for c in (earlier, counts))
        newest = max((t for t in (reported, now) if t), default=None)
        report = report_of_counts(earlier.unionByName(counts), F.lit(newest).cast("timestamp"))
        touched = counts.groupBy("source_id").agg(F.timestamp_micros(F.min(F.least("tick_us", "first_us"))).alias("_from"))
        changed = F.col("tick") >= F.coalesce(F.col("_from"), F.lit(reported).cast("timestamp"), F.col("tick"))
        report.join(F.broadcast(touched), "source_id", "left").where(changed).drop("_from").write.mode("overwrite").parquet(self.path("report", batch_id))

    def _write_positions(self, changes: DataFrame, batch_id: int) -> None:
        changes.groupBy("source_id").agg(
            F.max("end_lsn").alias("durable_lsn"), F.count(F.lit(1)).alias("events")
        ).write.mode("overwrite").parquet(self.path("positions", batch_id))

    def _write_changes(self, changes: DataFrame, batch_id: int) -> None:
        lines = contract_json(changes).select("source_id", "commit_lsn", "event_index", "value")
        (
            lines.repartition("source_id", "commit_lsn")
            .sortWithinPartitions("source_id", "commit_lsn", "event_index")
            .select("source_id", "value")
            .write.mode("overwrite")
            .partitionBy("source_id")
            .option("compression", "gzip")
            .text(self.path("changes", batch_id))
        )

    @staticmethod
    def _stats(fresh: DataFrame, changes: DataFrame, commits: DataFrame) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        fr = distinct_frames(fresh).groupBy("source_id").agg(
            F.sum("bytes").cast("bigint").alias("bytes"), F.max("wal_end").alias("last_received")
        )
        ev = changes.groupBy("source_id").agg(F.count(F.lit(1)).alias("events"))
        tx = commits.groupBy("source_id").agg(F.count(F.lit(1)).alias("transactions"))
        keys = fr.select("source_id").unionByName(ev.select("source_id")).unionByName(tx.select("source_id")).distinct()
        return keys.join(fr, "source_id", "left").join(ev, "source_id", "left").join(tx, "source_id", "left").select(
            "source_id",
            F.coalesce("events", zero).alias("events"),
            F.coalesce("transactions", zero).alias("transactions"),
            F.coalesce("bytes", zero).alias("bytes"),
            "last_received",
        )

    @staticmethod
    def _pending(frames: DataFrame, msgs: DataFrame) -> DataFrame:
        """Frames the next micro-batch needs: after the session's last COMMIT, and RELATIONs in force.

        Malformed frames are left out (assembly skips them and they were
        reported when they arrived).  A RELATION is kept when it lies after
        the first kept frame, or is the latest of its relation id before it.
        """
        valid = msgs.where(F.col("error_kind").isNull())
        # A grouped maximum (partial aggregation), not a window: a busy session stays spread over tasks.
        last_commit = valid.where(F.col("kind") == "commit").groupBy(*SESSION_KEY).agg(
            F.max("seq").alias("_last_commit")
        )
        tail = valid.join(last_commit, SESSION_KEY, "left").where(
            (F.col("kind") != "relation") & (F.col("_last_commit").isNull() | (F.col("seq") > F.col("_last_commit")))
        )
        first_open = tail.groupBy(*SESSION_KEY).agg(F.min("seq").alias("_first"))
        rels = valid.where(F.col("kind") == "relation").join(first_open, SESSION_KEY, "left")
        rels = rels.withColumn("_before", F.col("_first").isNull() | (F.col("seq") < F.col("_first")))
        wr = Window.partitionBy(*SESSION_KEY, "relation_id", "_before")
        rels = rels.withColumn("_latest", F.col("seq") == F.max("seq").over(wr))
        kept_rels = rels.where(~F.col("_before") | F.col("_latest"))
        # As a table of its own its size is known, so that few keys do not move all frames.
        keys = cut_lineage(tail.select(*SESSION_KEY, "seq").unionByName(kept_rels.select(*SESSION_KEY, "seq")))
        return frames.join(keys, SESSION_KEY + ["seq"], "left_semi")


def run_frame_stream(
    frames_stream: DataFrame,
    job: FrameStreamJob,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the streaming query feeding ``job``; returns the StreamingQuery.

    ``available_now`` processes what is present and stops (a scheduled
    incremental run); otherwise ``processing_time`` sets the trigger.
    """
    writer = frames_stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def durable_positions(spark: SparkSession, out_root: str) -> DataFrame:
    """(source_id, durable_lsn): the highest end position whose rows were written."""
    parts = _batch_dirs(spark, f"{out_root.rstrip('/')}/positions", POSITIONS_SCHEMA)
    return parts.groupBy("source_id").agg(F.max("durable_lsn").alias("durable_lsn"))


def written_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """Change lines written by the stream: (source_id, batch_id, value)."""
    path = f"{out_root.rstrip('/')}/changes"
    return spark.read.option("basePath", path).text(path).select(
        "source_id", F.col("batch_id").cast("bigint").alias("batch_id"), "value"
    )


def stream_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per committed transaction seen by the stream, redeliveries once."""
    return _batch_dirs(spark, f"{out_root.rstrip('/')}/summary", SUMMARY_SCHEMA).drop("batch_id")


def stream_counters(spark: SparkSession, out_root: str) -> DataFrame:
    """Per source: events, transactions, bytes and last received position over all micro-batches."""
    parts = _batch_dirs(spark, f"{out_root.rstrip('/')}/stats", STATS_SCHEMA)
    return parts.groupBy("source_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("last_received").alias("last_received"),
    )


def stream_report(spark: SparkSession, out_root: str, until: Column | None = None) -> DataFrame:
    """The report over all micro-batches, every tick as last corrected.

    It ends at each source's last frame.  With ``until``, such as ``current_timestamp()``, sources that have been
    silent since are reported up to that moment; this needs no new frames.
    """
    return report_of_counts(_batch_dirs(spark, f"{out_root.rstrip('/')}/ticks", TICKS_SCHEMA), until)


def stream_errors(spark: SparkSession, out_root: str) -> DataFrame:
    """Malformed frames quarantined by the stream."""
    path = f"{out_root.rstrip('/')}/errors"
    return spark.read.option("basePath", path).parquet(path)


def rejected_frames(spark: SparkSession, out_root: str) -> DataFrame:
    """Well-formed frames without a change row, and why.

    ``late``: first delivered after later frames of its session; ``unknown_relation``: its table was not described
    before; ``column_count``: its row does not fit the description.
    """
    path = f"{out_root.rstrip('/')}/rejected"
    return spark.read.option("basePath", path).parquet(path)


def applied_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The current rows after every micro-batch so far."""
    return MergeableState(f"{out_root.rstrip('/')}/state").rows(spark)


def row_origins(spark: SparkSession, out_root: str) -> DataFrame:
    """For every current row the key it was first inserted under and the number of moves since, whatever their order."""
    moves = _batch_dirs(spark, f"{out_root.rstrip('/')}/moves", MOVE_SCHEMA).drop("batch_id").distinct()
    return key_move_chains(moves, MergeableState(f"{out_root.rstrip('/')}/state").keys(spark))
