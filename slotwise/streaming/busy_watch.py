"""A watch on busy replication slots that follows connection attempts as they arrive, late ones too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage
from slotwise.operators.sessions import busy_patience, outcome
from slotwise.streaming.frame_stream import _batch_dirs

ATTEMPT_SCHEMA = "attempt_id BIGINT, slot_name STRING, attempt_ts TIMESTAMP, message STRING"
TOTAL_SCHEMA = "attempt_id BIGINT, slot_name STRING, busy_total_ms BIGINT, budget_ms BIGINT, exhausted BOOLEAN, attempt_ts TIMESTAMP"


class BusyWatch:
    """Micro-batch hook that keeps how long each slot was refused since its last start.

    Below ``out``: ``attempts`` as they arrived, ``totals`` with a row per attempt, and ``alerts``, the attempts at
    which a slot's budget was used up.  An attempt that arrives late takes its place in the slot's order, and the
    totals after it are written anew; the latest version of a total counts.  Only attempts since the last successful
    start before the earliest new one are looked at again, as that start set the total to zero.  A batch that runs
    again overwrites its own output.
    """

    def __init__(self, out: str, sources: DataFrame):
        self.out = out.rstrip("/")
        self.sources = sources

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        place = F.struct("attempt_ts", "attempt_id")
        earlier = _batch_dirs(spark, f"{self.out}/attempts", ATTEMPT_SCHEMA, before=batch_id).drop("batch_id")
        new = cut_lineage(batch.select("attempt_id", "slot_name", "attempt_ts", "message").join(earlier.select("attempt_id"), "attempt_id", "left_anti").dropDuplicates(["attempt_id"]))
        first = new.groupBy("slot_name").agg(F.min(place).alias("first_new"))
        known = earlier.join(first, "slot_name")
        started = known.where((outcome("message") == "started") & (place < F.col("first_new"))).groupBy("slot_name").agg(F.max(place).alias("last_start"))
        since = known.join(started, "slot_name", "left").where(F.col("last_start").isNull() | (place >= F.col("last_start")))
        attempts = cut_lineage(new.unionByName(since.select(new.columns)))
        totals = busy_patience(attempts, self.sources).join(attempts.select("attempt_id", "attempt_ts"), "attempt_id")
        before = F.lag("exhausted", 1, False).over(Window.partitionBy("slot_name").orderBy("attempt_ts", "attempt_id"))
        totals = totals.withColumn("used_up", F.col("exhausted") & ~before).join(first, "slot_name").where(place >= F.col("first_new"))
        totals = cut_lineage(totals.drop("first_new"))
        totals.drop("used_up").write.mode("overwrite").parquet(f"{self.out}/totals/batch_id={batch_id}")
        told = _batch_dirs(spark, f"{self.out}/alerts", TOTAL_SCHEMA, before=batch_id)
        alerts = totals.where("used_up").drop("used_up").join(told.select("attempt_id"), "attempt_id", "left_anti")
        alerts.write.mode("overwrite").parquet(f"{self.out}/alerts/batch_id={batch_id}")
        new.write.mode("overwrite").parquet(f"{self.out}/attempts/batch_id={batch_id}")

    def totals(self, spark: SparkSession) -> DataFrame:
        """One row per attempt, as :func:`slotwise.operators.sessions.busy_patience` gives them."""
        versions = _batch_dirs(spark, f"{self.out}/totals", TOTAL_SCHEMA)
        columns = ["slot_name", "busy_total_ms", "budget_ms", "exhausted"]
        return versions.groupBy("attempt_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("last")).select("attempt_id", "last.*")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Attempts at which a slot's budget was used up, as they were found."""
        return _batch_dirs(spark, f"{self.out}/alerts", TOTAL_SCHEMA).drop("batch_id")
