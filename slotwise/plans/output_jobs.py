"""Jobs that serialise and write change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.plans.common import frame_changes, shared_work_dir
from slotwise.sinks import jsonl


def to_contract_json(spark: SparkSession, root: str) -> DataFrame:
    return jsonl.to_contract_json(frame_changes(spark, root, cut=False))


def write_changes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the frame-built events as JSON Lines under ``path`` (a fresh shared folder by default)."""
    target = path or shared_work_dir(spark, "changes")
    return jsonl.write_changes(frame_changes(spark, root), target)
