"""From a dump of the captured tables to their change log, at the position where the dump was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.apply import IDENTITY
from slotwise.streaming.mergeable_state import current_rows, facts_of


def rows_after_dump(dump: DataFrame, taken_at: DataFrame, events: DataFrame) -> DataFrame:
    """Current rows from a ``dump`` (row identity and ``row``) and the changes committed after it.

    ``taken_at`` has the ``position`` of the dump per source; a source that it lacks was empty.  What counts is where
    a transaction committed: events of one that committed later apply, even where their own position lies below the
    dump's, and no others do.  ``commit_lsn`` and ``event_index`` are null for rows that no change has touched since.
    Columns that were not sent since keep the dump's values.
    """
    later = events.join(taken_at, "source_id", "left").where("position is null or commit_lsn > position").drop("position")
    # A dumped row is an insert at the dump's position, ahead of all that follows.
    inserts = dump.select(*IDENTITY[:3], F.lit("insert").alias("operation"), F.col("row").alias("after")).join(taken_at, "source_id")
    inserts = inserts.withColumn("event_index", F.lit(-1).cast("long")).withColumnRenamed("position", "commit_lsn")
    rows = current_rows(facts_of(later.unionByName(inserts, allowMissingColumns=True)))
    changed = F.col("event_index") >= 0
    return rows.select(*IDENTITY, "row", *(F.when(changed, F.col(c)).alias(c) for c in ("commit_lsn", "event_index")))
