"""What to do with malformed frames: stop, or set them aside without skipping silently.

``on_error='fail'`` makes any malformed frame fail the job (every decode error
is fatal by default).  ``on_error='quarantine'`` lets the valid messages
through, lists the bad frames in a side table and caps each source's durable
position before its first bad frame: positions past it would claim that the
bad frame's content was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.transactions import committed_transactions

ON_ERROR = ("fail", "quarantine")


def split_or_fail(messages: DataFrame, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """(valid messages, bad frames).  In ``fail`` mode a bad frame raises when the data is read."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    bad_cond = F.col("error_kind").isNotNull()
    if on_error == "fail":
        failure = F.raise_error(F.concat(
            F.lit("malformed frame "), F.col("source_id"), F.lit("/"), F.col("session_id").cast("string"),
            F.lit("/"), F.col("seq").cast("string"), F.lit(": "), F.coalesce(F.col("error"), F.lit("?")),
        ))
        # A filter, so the check runs whatever columns a later step keeps.
        checked = messages.where(F.when(bad_cond, failure).isNull())
        return checked, messages.where(F.lit(False))
    return messages.where(~bad_cond), messages.where(bad_cond)


def quarantine_cap(seq_msgs: DataFrame, bad: DataFrame) -> DataFrame:
    """Per source with a bad frame: the first one and the highest position that may become durable.

    The cap is the highest ``end_lsn`` of a transaction committed before the
    first bad frame in (session_id, seq) order; null when none was.
    """
    first_bad = bad.groupBy("source_id").agg(
        F.min(F.struct("session_id", "seq", "error_kind", "error")).alias("_b")
    )
    commits = committed_transactions(seq_msgs).select("source_id", "session_id", "commit_seq", "end_lsn")
    before = commits.join(first_bad, "source_id").where(
        F.struct(F.col("session_id"), F.col("commit_seq")) < F.struct(F.col("_b.session_id"), F.col("_b.seq"))
    ).groupBy("source_id").agg(F.max("end_lsn").alias("durable_cap"))
    return first_bad.join(before, "source_id", "left").select(
        "source_id",
        F.col("_b.session_id").alias("first_bad_session"),
        F.col("_b.seq").alias("first_bad_seq"),
        F.col("_b.error_kind").alias("error_kind"),
        F.col("_b.error").alias("error"),
        "durable_cap",
    )
