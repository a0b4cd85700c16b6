"""Serialise change events to the JSON line contract and append them as files.

The JSON line of an event has exactly the twelve contract keys in contract
order, nulls written out, row images in relation column order, positions as
``X/Y`` text and the commit time as RFC 3339 with six digits and ``Z``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.scalars import lsn_format, rfc3339_micros

CONTRACT_FIELDS = [
    "schema", "table", "operation", "before", "before_kind", "after", "unchanged_columns",
    "transaction_id", "event_index", "lsn", "commit_lsn", "commit_timestamp",
]


def contract_json(changes: DataFrame) -> DataFrame:
    """Add ``value``: the event as one JSON object in contract field order."""
    obj = F.struct(
        F.col("schema").alias("schema"),
        F.col("table").alias("table"),
        F.col("operation").alias("operation"),
        F.col("before").alias("before"),
        F.col("before_kind").alias("before_kind"),
        F.col("after").alias("after"),
        F.coalesce(F.col("unchanged_columns"), F.array().cast("array<string>")).alias("unchanged_columns"),
        F.col("transaction_id").alias("transaction_id"),
        F.col("event_index").alias("event_index"),
        lsn_format("lsn").alias("lsn"),
        lsn_format("commit_lsn").alias("commit_lsn"),
        rfc3339_micros("commit_timestamp").alias("commit_timestamp"),
    )
    return changes.withColumn("value", F.to_json(obj, {"ignoreNullFields": "false"}))


def to_contract_json(changes: DataFrame) -> DataFrame:
    """(source_id, lsn, event_index, value) per change event."""
    return contract_json(changes).select("source_id", "lsn", "event_index", "value")


def write_changes(changes: DataFrame, path: str, batch_id: str | None = None) -> DataFrame:
    """Append events as JSON Lines under ``path``; return one row per written line.

    Each call writes a new folder ``batch=<id>`` (old files are never
    touched), one sub-folder per source.  Rows are hash-partitioned by
    transaction, so a transaction never spans two files, and each file is
    sorted by (source_id, commit_lsn, event_index).  The returned rows are
    read back from the written files: (source_id, file, line_no, commit_lsn,
    event_index).
    """
    bid = batch_id or uuid.uuid4().hex
    out = f"{path.rstrip('/')}/batch={bid}"
    lines = contract_json(changes).select("source_id", "commit_lsn", "event_index", "value")
    (
        lines.repartition("source_id", "commit_lsn")
        .sortWithinPartitions("source_id", "commit_lsn", "event_index")
        .select("source_id", "value")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("source_id")
        .text(out)
    )
    return read_written(changes.sparkSession, out)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON files written by :func:`write_changes`, numbered per file from 1.

    A file split into several read splits keeps its line order through
    (split start, position inside the split).
    """
    raw = spark.read.option("basePath", path).text(path).select(
        "source_id", "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    w = Window.partitionBy("file").orderBy("_block", "_pos")
    parsed = raw.select(
        "source_id", "file", F.row_number().over(w).cast("bigint").alias("line_no"),
        F.get_json_object("value", "$.commit_lsn").alias("_c"),
        F.get_json_object("value", "$.event_index").cast("bigint").alias("event_index"),
    )
    from slotwise.functions.scalars import lsn_parse

    return parsed.select("source_id", "file", "line_no", lsn_parse("_c").alias("commit_lsn"), "event_index")


def keys_in_range(target_keys: DataFrame, batch: DataFrame) -> DataFrame:
    """Target keys that can equal a batch key: same source, position at or above the batch's lowest.

    Keys contain the position, so older target rows cannot match; dropping
    them before the anti join keeps its work proportional to the overlap (a
    replay covers the last few transactions), not to the whole target.
    """
    bounds = batch.groupBy("source_id").agg(F.min("lsn").alias("_lo"))
    return target_keys.join(bounds, "source_id").where(F.col("lsn") >= F.col("_lo")).drop("_lo")


def append_new_keys(batch: DataFrame, target_path: str, key: list[str] | None = None) -> DataFrame:
    """Append to the Parquet table at ``target_path`` the batch rows whose key it lacks.

    Returns the rows appended.  The anti join reads only the key columns of
    the target; running the same batch again appends nothing.
    """
    key = key or ["source_id", "lsn", "event_index"]
    spark = batch.sparkSession
    try:
        existing = keys_in_range(spark.read.parquet(target_path).select(*key), batch)
        fresh = batch.dropDuplicates(key).join(existing, key, "left_anti")
    except Exception as exc:  # the target does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        fresh = batch.dropDuplicates(key)
    # Materialise before writing into the table the plan reads from.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(target_path)
    return fresh
