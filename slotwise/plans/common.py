"""Loading the captured tables and the shared intermediate steps of the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage, scratch_folder
from slotwise.operators.changes import build_changes, message_table
from slotwise.operators.decode import decode_frames
from slotwise.operators.relations import relation_history
from slotwise.operators.transactions import sequence_messages, without_images
from slotwise.sources.change_lines import ingest_change_lines
from slotwise.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages of every captured frame."""
    return message_table(decode_frames(table(spark, root, "frames")))


def sequenced(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages without row images, copies counted once, with transaction framing attached."""
    return cut_lineage(sequence_messages(without_images(messages(spark, root))))


def history(spark: SparkSession, root: str) -> DataFrame:
    return relation_history(messages(spark, root))


def frame_changes(spark: SparkSession, root: str, extended: bool = False, cut: bool = True) -> DataFrame:
    """Change events built from frames (each delivery kept).

    ``cut`` writes them as a table first, for jobs that read them more than
    once; a job reading them in one pass leaves it off.
    """
    msgs = messages(spark, root)
    changes = build_changes(None, messages=msgs, extended=extended)
    return cut_lineage(changes) if cut else changes


def frame_changes_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Change events built from frames, each once, as a table."""
    return cut_lineage(build_changes(None, messages=messages(spark, root), unique=True))


def line_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed JSON-line change events (each delivered line kept)."""
    return ingest_change_lines(table(spark, root, "change_lines"))


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs under the session's shared scratch folder."""
    return f"{scratch_folder(spark)}/slotwise-{name}-{uuid.uuid4().hex}"


def written_by(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` with a folder per value of the columns ``by``, and read it back.

    Rows are brought together by those columns, so that few files result; adaptive execution splits large folders over
    several tasks.  Folders are named by copies of the columns, as an empty text in a folder's name is read as null.
    """
    folders = [f"part_{c}" for c in by]
    rows = df.hint("rebalance", *by).withColumns({f: F.col(c) for f, c in zip(folders, by, strict=True)})
    rows.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
