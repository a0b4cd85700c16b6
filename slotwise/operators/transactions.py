"""Transaction framing and assembly over the message table.

Messages of one replication session are ordered by ``seq``.  A transaction
runs from a BEGIN to the COMMIT that follows it; a row message belongs to the
BEGIN in force before it.  Everything here is keyed by
``(source_id, session_id)`` so nothing crosses sessions: a transaction cut off
by the end of a session stays open there, and its redelivery in the next
session is a transaction of its own.

Scale: sessions are cut into shards of ``seq``.  Each shard looks for the
BEGIN and COMMIT around its messages and counts its events; a small table of
shards supplies what lies beyond its ends.  So one long session, or one bulk
load, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.carry import DEFAULT_SHARD_WIDTH, last_marker_before

SESSION_KEY = ["source_id", "session_id"]
ROW_KINDS = ["insert", "update", "delete"]
DEFAULT_MAX_EVENTS = 100_000


# Columns holding row images: the bulk of a message's bytes, needed only when events are shaped.
IMAGE_COLUMNS = ["old_tuple", "new_tuple", "rel_columns"]


def without_images(messages: DataFrame) -> DataFrame:
    """Messages without their row images, for framing work that never reads them."""
    return messages.drop(*IMAGE_COLUMNS)


def _shard_bounds(shards: DataFrame) -> DataFrame:
    """What the other shards of a session give to each one: events before it, and the nearest BEGIN or COMMIT around it."""
    earlier = Window.partitionBy(*SESSION_KEY).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*SESSION_KEY).orderBy(F.desc("_shard")).rowsBetween(Window.unboundedPreceding, -1)
    counted = shards.withColumn("_events", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    last = F.col("_last").withField("events_before", F.col("_last.events_before") + F.col("_events"))
    return counted.withColumn("_last", last).select(
        *SESSION_KEY, "_shard", "_events",
        F.last("_last", ignorenulls=True).over(earlier).alias("_carry_prev"),
        F.last("_first", ignorenulls=True).over(later).alias("_carry_next"),
    )


def sequence_messages(messages: DataFrame, shard_width: int = DEFAULT_SHARD_WIDTH) -> DataFrame:
    """Valid messages, copies counted once, each placed between the BEGIN and COMMIT around it.

    ``prev_bound`` is the last BEGIN or COMMIT before the message in its session, ``next_bound`` the first one after
    it; both are structs of the message's kind, seq, positions, times and ``events_before``.  Adds ``tx_seq``, the seq
    of the BEGIN whose transaction the message falls in (the BEGIN itself included, the COMMIT excluded), ``n_ev``, the
    number of change events the message yields (one per row message, one per relation of a TRUNCATE), and
    ``tx_events``, how many events its transaction has before it.

    All of it comes from shards of ``seq``, so that neither a long session nor a big transaction is one task.
    """
    n_ev = (
        F.when(F.col("kind").isin(*ROW_KINDS), F.lit(1))
        .when(F.col("kind") == "truncate", F.size("truncate_ids"))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    part = [*SESSION_KEY, "_shard"]
    valid = messages.where(F.col("error_kind").isNull()).withColumns({"_shard": F.floor(F.col("seq") / shard_width), "n_ev": n_ev})
    # Copies lie side by side in the order that the windows below need anyway.
    place = F.struct("seq")
    copied = F.lag(place).over(Window.partitionBy(*part).orderBy("seq")).eqNullSafe(place)
    valid = valid.repartition(*part).withColumn("_copied", copied).where(~F.col("_copied")).drop("_copied")
    before = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*part).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    counted = valid.withColumn("_before", F.coalesce(F.sum("n_ev").over(before), F.lit(0)))
    bound = F.when(
        F.col("kind").isin("begin", "commit"),
        F.struct("kind", "seq", "xid", "final_lsn", "commit_lsn", "end_lsn", "msg_ts", "recv_ts", F.col("_before").alias("events_before")),
    )
    counted = counted.withColumn("_bound", bound)
    shards = counted.groupBy(*part).agg(
        F.sum("n_ev").alias("_n"),
        F.max_by("_bound", F.when(F.col("_bound").isNotNull(), F.col("seq"))).alias("_last"),
        F.min_by("_bound", F.when(F.col("_bound").isNotNull(), F.col("seq"))).alias("_first"),
    )
    local = counted.withColumns({"_prev": F.last("_bound", ignorenulls=True).over(before), "_next": F.last("_bound", ignorenulls=True).over(after)})
    placed = local.join(_shard_bounds(shards), part)
    prev = F.col("_prev").withField("events_before", F.col("_prev.events_before") + F.col("_events"))
    placed = placed.withColumns({"prev_bound": F.coalesce(prev, "_carry_prev"), "next_bound": F.coalesce("_next", "_carry_next")})
    in_open = (F.col("kind") != "commit") & (F.col("prev_bound.kind") == "begin")
    tx_seq = F.when(F.col("kind") == "begin", F.col("seq")).when(in_open, F.col("prev_bound.seq"))
    tx_events = F.when(F.col("kind") == "begin", F.lit(0)).when(
        F.col("prev_bound.kind") == "begin", F.col("_before") + F.col("_events") - F.col("prev_bound.events_before")
    )
    return placed.withColumns({"tx_seq": tx_seq, "tx_events": tx_events.cast("bigint")}).drop(
        "_shard", "_before", "_bound", "_prev", "_next", "_events", "_carry_prev", "_carry_next"
    )


def committed_transactions(seq_msgs: DataFrame) -> DataFrame:
    """One row per COMMIT that closes an open BEGIN in the same session, with the number of events between them."""
    return seq_msgs.where(
        (F.col("kind") == "commit") & (F.col("prev_bound.kind") == "begin")
    ).select(
        "source_id", "session_id",
        F.col("prev_bound.seq").alias("begin_seq"),
        F.col("seq").alias("commit_seq"),
        F.col("prev_bound.xid").alias("xid"),
        F.col("prev_bound.final_lsn").alias("final_lsn"),
        F.col("prev_bound.msg_ts").alias("begin_ts"),
        "commit_lsn", "end_lsn",
        F.col("msg_ts").alias("commit_ts"),
        F.col("recv_ts").alias("commit_recv_ts"),
        F.col("tx_events").alias("n_events"),
    )


def transaction_spans(seq_msgs: DataFrame) -> DataFrame:
    """Every BEGIN with its event count and, when it was closed, its COMMIT.

    Open transactions (no COMMIT before the next BEGIN or the session end)
    have null commit columns; a BEGIN alone has ``n_events`` 0.
    """
    counts = (
        seq_msgs.where(F.col("tx_seq").isNotNull())
        .groupBy("source_id", "session_id", F.col("tx_seq").alias("begin_seq"))
        .agg(
            F.sum("n_ev").alias("n_events"),
            F.max_by(F.struct("xid", "final_lsn"), F.when(F.col("kind") == "begin", F.col("seq"))).alias("_b"),
        )
        .select("source_id", "session_id", "begin_seq", "n_events",
                F.col("_b.xid").alias("xid"), F.col("_b.final_lsn").alias("final_lsn"))
    )
    commits = committed_transactions(seq_msgs).drop("xid", "final_lsn", "n_events")
    return counts.join(commits, on=SESSION_KEY + ["begin_seq"], how="left")


def committed_events(seq_msgs: DataFrame) -> DataFrame:
    """Row and truncate messages of committed transactions, one row per change event.

    A TRUNCATE yields one event per relation it names, in message order, all
    at the frame's position.  ``event_index`` numbers the events of a
    transaction from 0 in message order across kinds.
    """
    commit = F.col("next_bound")
    rows = seq_msgs.where(
        F.col("kind").isin(*ROW_KINDS, "truncate") & F.col("tx_seq").isNotNull() & (commit["kind"] == "commit")
    ).withColumns({
        "xid": F.col("prev_bound.xid"), "final_lsn": F.col("prev_bound.final_lsn"), "commit_seq": commit["seq"],
        "commit_lsn": commit["commit_lsn"], "end_lsn": commit["end_lsn"], "commit_ts": commit["msg_ts"], "commit_recv_ts": commit["recv_ts"],
    })
    relations = F.when(F.col("kind") == "truncate", F.col("truncate_ids")).otherwise(F.array("relation_id"))
    events = rows.select("*", F.posexplode(relations).alias("rel_pos", "event_relation_id"))
    return events.withColumn("event_index", F.col("tx_events") + F.col("rel_pos")).drop("prev_bound", "next_bound", "tx_events", "msg_ts", "commit_flags")


def open_transactions(seq_msgs: DataFrame) -> DataFrame:
    """Transactions begun but not committed in their session, with buffered events.

    ``redelivered``: a transaction with the same final position commits in a
    later session of the same source (the server resent it after a restart).
    """
    spans = transaction_spans(seq_msgs)
    open_ = spans.where(F.col("commit_seq").isNull())
    later = (
        spans.where(F.col("commit_seq").isNotNull())
        .select(F.col("source_id").alias("_ls"), F.col("session_id").alias("_later_session"),
                F.col("final_lsn").alias("_fl"))
    )
    flagged = open_.join(
        later,
        (F.col("source_id") == F.col("_ls"))
        & (F.col("final_lsn") == F.col("_fl"))
        & (F.col("_later_session") > F.col("session_id")),
        "left_semi",
    ).select("source_id", "session_id", "begin_seq").withColumn("redelivered", F.lit(True))
    return open_.join(flagged, on=SESSION_KEY + ["begin_seq"], how="left").select(
        "source_id", "session_id", "begin_seq", "xid", "final_lsn",
        F.col("n_events").alias("buffered"),
        F.coalesce(F.col("redelivered"), F.lit(False)).alias("redelivered"),
    )


def transaction_too_large(seq_msgs: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Transactions with more events than their source's limit, open ones included.

    ``limits`` has (source_id, max_events); a null or missing limit is the
    default of 100000.  Exactly the limit passes.
    """
    spans = transaction_spans(seq_msgs)
    if limits is not None:
        spans = spans.join(
            limits.select("source_id", F.col("max_events").alias("_lim")), "source_id", "left"
        )
    else:
        spans = spans.withColumn("_lim", F.lit(None).cast("bigint"))
    lim = F.coalesce(F.col("_lim"), F.lit(DEFAULT_MAX_EVENTS)).cast("bigint")
    return spans.withColumn("limit", lim).where(F.col("n_events") > F.col("limit")).select(
        "source_id", "session_id", "begin_seq", "xid", "n_events", "limit",
        F.col("commit_seq").isNotNull().alias("committed"),
    )


def protocol_order_errors(seq_msgs: DataFrame) -> DataFrame:
    """Messages that break transaction framing, first fault in list order.

    ``row_outside_transaction``, ``commit_without_begin``, ``begin_while_open``.
    """
    in_open = F.coalesce(F.col("prev_bound.kind") == F.lit("begin"), F.lit(False))
    err = (
        F.when(F.col("kind").isin("insert", "update", "delete", "truncate") & ~in_open,
               F.lit("row_outside_transaction"))
        .when((F.col("kind") == "commit") & ~in_open, F.lit("commit_without_begin"))
        .when((F.col("kind") == "begin") & in_open, F.lit("begin_while_open"))
    )
    return seq_msgs.withColumn("error", err).where(F.col("error").isNotNull()).select(
        "source_id", "session_id", "seq", "kind", "error"
    )


def buffer_gauge(seq_msgs: DataFrame) -> DataFrame:
    """Changes buffered for the open transaction after each message.

    0 after BEGIN and COMMIT and outside transactions; a row message adds 1
    and a TRUNCATE one per relation while a transaction is open.
    """
    open_row = F.col("tx_seq").isNotNull() & (F.col("kind") != "begin")
    buffered = F.when(open_row, F.col("tx_events") + F.col("n_ev")).otherwise(F.lit(0)).cast("bigint")
    return seq_msgs.select("source_id", "session_id", "seq", "recv_ts", buffered.alias("buffered"))


def transaction_invariants(seq_msgs: DataFrame, shard_width: int = DEFAULT_SHARD_WIDTH) -> DataFrame:
    """BEGIN/COMMIT pairs violating an invariant of the protocol.

    ``lsn_mismatch``: BEGIN final_lsn differs from COMMIT commit_lsn;
    ``ts_mismatch``: their timestamps differ; ``end_not_after``: end_lsn is
    not above commit_lsn.  ``xid_decrease`` (xid below the previous pair's in
    the session) is only reported alongside: concurrent transactions commit
    out of xid order legitimately.
    """
    tx = committed_transactions(seq_msgs).withColumn("_x", F.struct(F.col("xid").alias("xid")))
    tx = last_marker_before(tx, SESSION_KEY, ["begin_seq"], "_x", "_prev_x", shard_width=shard_width)
    checked = tx.select(
        "source_id", "session_id", "begin_seq", "commit_seq",
        (~F.col("final_lsn").eqNullSafe(F.col("commit_lsn"))).alias("lsn_mismatch"),
        (~F.col("begin_ts").eqNullSafe(F.col("commit_ts"))).alias("ts_mismatch"),
        F.coalesce(F.col("end_lsn") <= F.col("commit_lsn"), F.lit(True)).alias("end_not_after"),
        F.coalesce(F.col("xid") < F.col("_prev_x.xid"), F.lit(False)).alias("xid_decrease"),
    )
    return checked.where(F.col("lsn_mismatch") | F.col("ts_mismatch") | F.col("end_not_after"))
