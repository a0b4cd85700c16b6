"""Streaming and incremental jobs over JSON-line change events.

* :func:`dedup_stream` removes redelivered events from a stream with bounded
  state.  The watermark is on *arrival* time, never on commit time: a source
  that lags by hours still has its first delivery kept, and a redelivery
  arriving later than the delay passes through as a duplicate (allowed;
  loss is not).
* :class:`IncrementalLoad` is the ``foreachBatch`` handler of an incremental
  load: the file source's checkpoint remembers which files were loaded, each
  micro-batch appends only keys the target lacks and writes one load-log row
  per change file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage
from slotwise.operators.changes import EVENT_KEY
from slotwise.sinks.jsonl import keys_in_range
from slotwise.sources.change_lines import EVENT_COLUMNS, number_lines, parse_change_lines
from slotwise.streaming.frame_stream import FrameStreamJob, _batch_dirs
from slotwise.streaming.mergeable_state import MergeableState

EVENT_SCHEMA = (
    "source_id STRING, schema STRING, table STRING, operation STRING, before MAP<STRING,STRING>, "
    "before_kind STRING, after MAP<STRING,STRING>, unchanged_columns ARRAY<STRING>, transaction_id BIGINT, "
    "event_index BIGINT, lsn BIGINT, commit_lsn BIGINT, commit_timestamp TIMESTAMP"
)
LOG_SCHEMA = "file_name STRING, source_id STRING, n_lines BIGINT, n_rejected BIGINT, n_new BIGINT"


def dedup_stream(lines: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Parsed events of a change-line stream, redeliveries within ``delay`` of arrival removed."""
    events = parse_change_lines(lines).where("parsed").select(*EVENT_COLUMNS)
    return (
        events.withColumn("arrived_at", F.current_timestamp())
        .withWatermark("arrived_at", delay)
        .dropDuplicatesWithinWatermark(EVENT_KEY)
    )


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One parsed event per key: the delivery with the smallest (file_name, line_no)."""
    w = Window.partitionBy(*EVENT_KEY).orderBy("file_name", "line_no")
    return parsed.where("parsed").withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


class IncrementalLoad:
    """Append new change events to a target table and log every loaded file.

    Target rows are the event columns plus ``batch_id``; the load log has
    file_name, source_id, n_lines, n_rejected and n_new (events whose key was
    not in the target before that file).  Inside one micro-batch files count
    in file-name order, so a key in two new files is new for the first.
    """

    def __init__(self, target: str, log: str):
        self.target = target.rstrip("/")
        self.log = log.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_change_lines(batch).cache()
        earlier = _batch_dirs(spark, self.target, EVENT_SCHEMA, before=batch_id)
        candidates = first_deliveries(parsed)
        fresh = candidates.join(keys_in_range(earlier.select(*EVENT_KEY), candidates), EVENT_KEY, "left_anti")
        fresh = fresh.select(*EVENT_COLUMNS).cache()
        fresh.drop("file_name", "line_no").write.mode("overwrite").parquet(f"{self.target}/batch_id={batch_id}")

        per_file = parsed.groupBy("file_name", "source_id").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(~F.col("parsed"), 1).otherwise(0)).cast("bigint").alias("n_rejected"),
        )
        new_per_file = fresh.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_new"))
        per_file.join(new_per_file, "file_name", "left").select(
            "file_name", "source_id", "n_lines", "n_rejected",
            F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        ).write.mode("overwrite").parquet(f"{self.log}/batch_id={batch_id}")
        fresh.unpersist()
        parsed.unpersist()


def run_incremental_load(lines_stream: DataFrame, load: IncrementalLoad, checkpoint: str):
    """One incremental run: load every file not loaded before, then stop."""
    return (
        lines_stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def loaded_events(spark: SparkSession, target: str) -> DataFrame:
    """The target table of an incremental load (without its batch column)."""
    return _batch_dirs(spark, target, EVENT_SCHEMA).drop("batch_id")


def load_log(spark: SparkSession, log: str) -> DataFrame:
    """The load log: one row per loaded change file."""
    return _batch_dirs(spark, log, LOG_SCHEMA).drop("batch_id")


class FollowFiles:
    """Micro-batch hook that turns change files, as they land, into the current rows of every captured table.

    Below ``out``: ``rejected`` lists lines that are no change events, with file and line number, ``state`` holds the
    facts from which :meth:`publish` makes the current rows.  Files may land in any order, late, or more than once.
    """

    def __init__(self, out: str):
        self.out = out.rstrip("/")
        self.state = MergeableState(f"{self.out}/state")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = cut_lineage(number_lines(batch))
        parsed = cut_lineage(parse_change_lines(lines))
        place = ["source_id", "file_name", "line_no"]
        # As a table of its own its size is known, so that few rejected lines do not move all others.
        bad = cut_lineage(parsed.where("not parsed").select(*place))
        lines.join(bad, place).write.mode("overwrite").parquet(f"{self.out}/rejected/batch_id={batch_id}")
        self.state.add(parsed.where("parsed"), batch_id)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Lines left out so far: source_id, file_name, line_no and line."""
        return _batch_dirs(spark, f"{self.out}/rejected", "source_id STRING, file_name STRING, line_no BIGINT, line STRING").drop("batch_id")

    def publish(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the current rows as a table at ``path`` and read it back."""
        rows = self.state.rows(spark)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)


class PreviewJob(FrameStreamJob):
    """Committed change events of a frame stream in a table of their own, marked ``best_effort``.

    Pass it to :func:`~slotwise.streaming.frame_stream.run_frame_stream`.  It records no positions, so its folder can
    never tell a source what is durable.
    """

    def _write_changes(self, changes: DataFrame, batch_id: int) -> None:
        columns = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
        rows = changes.select(*columns, F.lit(True).alias("best_effort"))
        rows.write.mode("overwrite").option("compression", "zstd").parquet(self.path("preview", batch_id))

    def _write_positions(self, changes: DataFrame, batch_id: int) -> None:
        pass


def previewed_events(spark: SparkSession, out_root: str, streaming: bool = False) -> DataFrame:
    """The events that a :class:`PreviewJob` wrote under ``out_root``, as a table or as a stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(f"{EVENT_SCHEMA}, best_effort BOOLEAN, batch_id BIGINT").parquet(f"{out_root.rstrip('/')}/preview").drop("batch_id")


def best_effort_preview(events_stream: DataFrame, query_name: str, sink: str = "memory"):
    """Show a stream of :func:`previewed_events` in a memory table or on the console.

    This is for interactive use: the driver holds every row of a memory table.  The writer returned here has no batch
    hook, so it can never record a durable position.
    """
    if sink not in ("memory", "console"):
        raise ValueError("a best-effort preview writes to 'memory' or 'console' only")
    writer = events_stream.writeStream.outputMode("append").format(sink)
    if sink == "memory":
        writer = writer.queryName(query_name)
    return writer
