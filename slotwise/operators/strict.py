"""Event building as a strict consumer does it: a session stops at its first fatal message.

What makes a message fatal depends on the messages before it only while none of those was fatal.  So every message
is judged on its own, over all tasks at once, as if all before it were fine; the lowest faulty ``seq`` of a session is
then right, and what was said of later ones does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.carry import DEFAULT_SHARD_WIDTH, cut_lineage
from slotwise.operators.changes import lacks_values, message_table, named_events, shape_changes
from slotwise.operators.relations import relation_asof, relation_history
from slotwise.operators.transactions import DEFAULT_MAX_EVENTS, ROW_KINDS, SESSION_KEY, sequence_messages, without_images


def _fits(image: str) -> Column:
    """Whether a row image is absent or has an entry per column of the relation in force."""
    return F.col(image).isNull() | (F.col(image) == F.size("columns"))


def fatal_messages(messages: DataFrame, seq_msgs: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """The first fatal message of every session that has one: ``error_seq`` and ``error_kind``.

    The first check that a message fails names the kind: a payload that cannot be decoded (its own error kind); a row,
    a truncate or a COMMIT outside a transaction (``decode``); a change event beyond the source's ``max_events`` in its
    transaction (``transaction_too_large``); a relation not announced before (``unknown_relation``); a row image that
    does not fit the relation, or leaves values out where none may be (``decode``).  A truncate is checked relation by
    relation.  ``seq_msgs`` are the sequenced ``messages`` with ``old_size``, ``new_size`` and ``unsent`` from
    :func:`image_sizes`; ``limits`` has (source_id, max_events), 100000 where it says nothing.
    """
    malformed = messages.where(F.col("error_kind").isNotNull()).select(*SESSION_KEY, "seq", F.lit(-1).alias("pos"), "error_kind")
    is_row = F.col("kind").isin(*ROW_KINDS, "truncate")
    is_open = F.coalesce(F.col("prev_bound.kind") == "begin", F.lit(False))
    unframed = seq_msgs.where((is_row | (F.col("kind") == "commit")) & ~is_open).select(*SESSION_KEY, "seq", F.lit(-1).alias("pos"), F.lit("decode").alias("error_kind"))

    relations = F.when(F.col("kind") == "truncate", F.col("truncate_ids")).otherwise(F.array("relation_id"))
    events = seq_msgs.where(is_row & is_open).select(
        *SESSION_KEY, "seq", "tx_events", "old_size", "new_size", "unsent", F.posexplode(relations).alias("pos", "relation_id")
    )
    named = relation_asof(events, relation_history(messages))
    if limits is None:
        named = named.withColumn("max_events", F.lit(None))
    else:
        named = named.join(limits.groupBy("source_id").agg(F.max("max_events").alias("max_events")), "source_id", "left")
    kind = (
        F.when(F.col("tx_events") + F.col("pos") >= F.coalesce("max_events", F.lit(DEFAULT_MAX_EVENTS)), F.lit("transaction_too_large"))
        .when(F.col("columns").isNull(), F.lit("unknown_relation"))
        .when(~_fits("old_size") | ~_fits("new_size") | F.col("unsent"), F.lit("decode"))
    )
    wrong = named.select(*SESSION_KEY, "seq", "pos", kind.alias("error_kind")).where("error_kind is not null")
    first = malformed.unionByName(unframed).unionByName(wrong).groupBy(*SESSION_KEY).agg(F.min(F.struct("seq", "pos", "error_kind")).alias("_first"))
    return first.select(*SESSION_KEY, F.col("_first.seq").alias("error_seq"), F.col("_first.error_kind").alias("error_kind"))


def image_sizes(messages: DataFrame) -> DataFrame:
    """Messages of a :func:`message_table` without their row images, but with what the checks need of them."""
    return without_images(messages.withColumn("unsent", lacks_values()))


def delivered_changes(messages: DataFrame, limits: DataFrame | None = None, shard_width: int = DEFAULT_SHARD_WIDTH) -> tuple[DataFrame, DataFrame]:
    """What a consumer that stops each session at its first fatal message delivers.

    Returns the sessions and the change events.  Sessions have ``error_seq`` and ``error_kind`` (see
    :func:`fatal_messages`; null if nothing stopped them), ``n_transactions`` and ``n_events`` committed before that,
    and the highest ``last_end_lsn`` of these.  Repeated messages count once; a BEGIN discards a transaction still open.
    """
    messages = message_table(messages)
    seq_msgs = cut_lineage(sequence_messages(image_sizes(messages), shard_width))
    fatal = cut_lineage(fatal_messages(messages, seq_msgs, limits))
    judged = seq_msgs.join(fatal.select(*SESSION_KEY, "error_seq"), SESSION_KEY, "left")
    commits = judged.where((F.col("kind") == "commit") & (F.col("prev_bound.kind") == "begin") & F.expr("error_seq is null or seq < error_seq"))
    totals = commits.groupBy(*SESSION_KEY).agg(F.count("*").alias("n_transactions"), F.sum("tx_events").alias("n_events"), F.max("end_lsn").alias("last_end_lsn"))
    sessions = messages.select(*SESSION_KEY).distinct().join(fatal, SESSION_KEY, "left").join(totals, SESSION_KEY, "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_transactions", "n_events")]
    whole = judged.where("error_seq is null or next_bound.seq < error_seq").drop("error_seq")
    changes = shape_changes(named_events(whole, relation_history(messages), images=messages))
    return sessions.select(*SESSION_KEY, "error_seq", "error_kind", *counts, "last_end_lsn"), changes
