"""Committed transactions per acknowledgement interval, followed as frames arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage
from slotwise.operators.decode import decode_frames
from slotwise.operators.positions import commits_by_interval
from slotwise.streaming.frame_stream import _batch_dirs

INTERVAL = ["source_id", "window_start"]
COMMIT_SCHEMA = "source_id STRING, window_start TIMESTAMP, commit_lsn BIGINT, end_lsn BIGINT"
TOTAL_SCHEMA = "source_id STRING, window_start TIMESTAMP, n_transactions BIGINT, max_end_lsn BIGINT"


class CommitIntervals:
    """Micro-batch hook that keeps, per source and interval, the transactions committed and the position they reach.

    Intervals stay open: a frame that arrives late counts in the interval in which it was received, whose total is
    written anew.  Below ``out``: ``commits``, one row per transaction and interval, and ``totals``, of which the
    latest version counts.  A batch reads only earlier commits between its own first and last interval, and one that
    runs again overwrites its own output.
    """

    def __init__(self, out: str, sources: DataFrame):
        self.out = out.rstrip("/")
        self.sources = sources

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = cut_lineage(commits_by_interval(decode_frames(batch), self.sources))
        first, last = commits.agg(F.min("window_start"), F.max("window_start")).first()
        earlier = _batch_dirs(spark, f"{self.out}/commits", COMMIT_SCHEMA, before=batch_id).drop("batch_id")
        earlier = earlier.where(F.col("window_start").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")))
        known = earlier.join(commits.select(*INTERVAL).distinct(), INTERVAL, "left_semi")
        # Each transaction once, so that a busy interval is counted by many tasks.
        distinct = known.unionByName(commits).groupBy(*INTERVAL, "commit_lsn").agg(F.max("end_lsn").alias("end_lsn"))
        totals = distinct.groupBy(*INTERVAL).agg(F.count("*").alias("n_transactions"), F.max("end_lsn").alias("max_end_lsn"))
        totals.write.mode("overwrite").parquet(f"{self.out}/totals/batch_id={batch_id}")
        commits.write.mode("overwrite").parquet(f"{self.out}/commits/batch_id={batch_id}")

    def totals(self, spark: SparkSession) -> DataFrame:
        """One row per source and interval with a commit."""
        latest = F.max_by(F.struct("n_transactions", "max_end_lsn"), "batch_id").alias("latest")
        return _batch_dirs(spark, f"{self.out}/totals", TOTAL_SCHEMA).groupBy(*INTERVAL).agg(latest).select(*INTERVAL, "latest.*")
