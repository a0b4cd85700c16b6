"""Readers for the captured tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Frames can also be
read as a stream: every new Parquet file under a folder is a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("recv_ts", T.TimestampType()),
        T.StructField("wal_start", T.LongType()),
        T.StructField("wal_end", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

CHANGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = (
    "frames", "change_lines", "commit_manifest", "capture_sources",
    "session_attempts", "slot_status", "position_marks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one captured table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_frames(spark: SparkSession, path: str, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured frames from a Parquet path; as a stream when ``streaming``."""
    if not streaming:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(FRAMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
