"""From raw frames to the change-event contract.

``build_changes`` chains decode, transaction framing, relation naming and
contract shaping: one row per committed row change, and one per relation
named by a TRUNCATE, whole transactions only.  Malformed frames, rows naming
an unknown relation and rows whose tuple does not fit the relation are left
out here and listed by their own audits, so nothing vanishes unreported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.carry import DEFAULT_SHARD_WIDTH, cut_lineage
from slotwise.operators.decode import decode_frames
from slotwise.operators.relations import (
    name_full_row,
    name_key_row,
    numbered_descriptions,
    relation_asof,
    relation_history,
    unchanged_names,
)
from slotwise.operators.quarantine import split_or_fail
from slotwise.operators.transactions import SESSION_KEY, committed_events, sequence_messages, transaction_too_large, without_images

# The twelve fields of a change event, in their serialized order.
CONTRACT_FIELDS = [
    "schema", "table", "operation", "before", "before_kind", "after", "unchanged_columns",
    "transaction_id", "event_index", "lsn", "commit_lsn", "commit_timestamp",
]

CHANGE_COLUMNS = [
    "source_id", "session_id", "schema", "table", "operation", "before", "before_kind",
    "after", "unchanged_columns", "transaction_id", "event_index", "lsn", "commit_lsn",
    "end_lsn", "commit_timestamp",
]

EVENT_KEY = ["source_id", "lsn", "event_index"]


def message_table(messages: DataFrame) -> DataFrame:
    """Decoded messages as a table, each with a number of its own and the sizes of its row images.

    By ``frame_no`` an event finds its row images again; by ``old_size`` and ``new_size`` it is checked without them.
    """
    if "frame_no" not in messages.columns:
        sizes = {f"{image}_size": F.when(F.col(f"{image}_tuple").isNotNull(), F.size(f"{image}_tuple")) for image in ("old", "new")}
        messages = messages.withColumns({"frame_no": F.monotonically_increasing_id(), **sizes})
    return cut_lineage(messages)


def fitted_events(seq_msgs: DataFrame, history: DataFrame, unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """Committed events without row images, and the different table descriptions by their number ``described``.

    Events name the description in force and say with ``arity_ok`` whether every tuple has as many entries as it has
    columns.  With ``unique`` only events that fit remain, redelivered ones once.
    """
    versions, descriptions = numbered_descriptions(history)
    events = committed_events(seq_msgs).withColumn("relation_id", F.col("event_relation_id"))
    events = relation_asof(events, versions, ["described", "n_columns"]).drop("valid_from_seq", "valid_to_seq")
    fits = [F.col(size).isNull() | (F.col(size) == F.col("n_columns")) for size in ("old_size", "new_size")]
    events = events.withColumn("arity_ok", F.col("described").isNotNull() & fits[0] & fits[1])
    if unique:
        events = events.where("arity_ok").dropDuplicates(["source_id", "wal_start", "event_index"])
    return events, descriptions


def with_row_images(events: DataFrame, descriptions: DataFrame, images: DataFrame) -> DataFrame:
    """Events of :func:`fitted_events` with their table's description and their row images from the :func:`message_table`.

    Row images are the bulk of a log.  They are moved once, to the events that need them, and never sorted.
    """
    found = events.hint("shuffle_hash").join(images.select("frame_no", "old_tuple", "new_tuple"), "frame_no")
    return found.join(descriptions, "described", "left")


def named_events(seq_msgs: DataFrame, history: DataFrame, images: DataFrame, unique: bool = False) -> DataFrame:
    """Committed events with the relation version in force and their row images attached.

    Adds ``schema``, ``table``, ``replica_identity``, ``columns`` and ``arity_ok`` (see :func:`fitted_events`).
    ``images`` is the :func:`message_table` that ``seq_msgs`` were made from.
    """
    return with_row_images(*fitted_events(seq_msgs, history, unique), images)


def _places() -> list[Column]:
    """Where a change event stands in the log, as the contract names it."""
    return [
        F.col("xid").alias("transaction_id"),
        F.col("event_index"),
        F.col("wal_start").alias("lsn"),
        F.col("commit_lsn"), F.col("end_lsn"),
        F.col("commit_ts").alias("commit_timestamp"),
    ]


def changes_without_images(events: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The rows that :func:`shape_changes` gives for :func:`fitted_events`, without their images: those are not read."""
    named = events.where("arity_ok").join(descriptions, "described")
    return named.select("source_id", "session_id", "schema", "table", F.col("kind").alias("operation"), *_places())


def lacks_values() -> Column:
    """Whether an INSERT or a full old row leaves a value out as unchanged, which only the new row of an UPDATE may."""
    def unsent(image: str) -> Column:
        return F.exists(image, lambda value: value["tag"] == "u")

    return F.coalesce((F.col("kind") == "insert") & unsent("new_tuple"), F.lit(False)) | F.coalesce((F.col("old_kind") == "O") & unsent("old_tuple"), F.lit(False))


def shape_changes(named: DataFrame, extended: bool = False) -> DataFrame:
    """Named events -> contract rows (plus source_id, session_id, end_lsn).

    With ``extended`` the rows also keep ``commit_seq`` and ``commit_recv_ts``
    (the COMMIT frame that closed the transaction) and ``column_names`` (the
    columns of the relation version in force).
    """
    ok = named.where(F.col("arity_ok"))
    is_trunc = F.col("kind") == "truncate"
    after = F.when(F.col("kind").isin("insert", "update"), name_full_row(F.col("columns"), F.col("new_tuple")))
    unchanged = F.when(
        F.col("kind").isin("insert", "update"), unchanged_names(F.col("columns"), F.col("new_tuple"))
    ).otherwise(F.array().cast("array<string>"))
    before = (
        F.when(is_trunc | (F.col("kind") == "insert"), F.lit(None))
        .when(F.col("old_kind") == "O", name_full_row(F.col("columns"), F.col("old_tuple")))
        .when(F.col("old_kind") == "K", name_key_row(F.col("columns"), F.col("old_tuple")))
    )
    before_kind = (
        F.when(is_trunc | (F.col("kind") == "insert"), F.lit(None))
        .when(F.col("old_kind") == "O", F.lit("full"))
        .when(F.col("old_kind") == "K", F.lit("key"))
    )
    return ok.select(
        "source_id", "session_id",
        "schema", "table",
        F.col("kind").alias("operation"),
        before.cast("map<string,string>").alias("before"),
        before_kind.cast("string").alias("before_kind"),
        after.cast("map<string,string>").alias("after"),
        unchanged.alias("unchanged_columns"),
        *_places(),
        *(
            [
                "commit_seq", "commit_recv_ts",
                F.transform("columns", lambda c: c["name"]).alias("column_names"),
            ]
            if extended
            else []
        ),
    )


def build_changes(
    frames: DataFrame,
    shard_width: int = DEFAULT_SHARD_WIDTH,
    messages: DataFrame | None = None,
    extended: bool = False,
    on_error: str = "quarantine",
    limits: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Raw frames -> one change event per committed change, whole transactions only.

    Frames copied twice count once; messages are ordered by ``seq`` inside
    (source_id, session_id) and nothing crosses sessions, so a transaction
    cut off by the end of a session is dropped there and kept when the next
    session redelivers it.  Rows are named by the latest RELATION of their
    relation id earlier in the same session.  With ``unique`` an event that was redelivered comes once.

    With ``on_error='quarantine'`` malformed frames and rows that no relation
    names give no event; ``frame_errors``, ``unknown_relations`` and
    ``arity_errors`` list them.  With ``on_error='fail'`` any of them stops
    the job, as does a row of :func:`lacks_values` or a transaction, open or committed, with more events than
    its source's limit (``limits``: see ``transaction_too_large``).
    """
    msgs, _ = split_or_fail(messages if messages is not None else decode_frames(frames), on_error)
    msgs = message_table(msgs if on_error == "fail" or messages is None else messages)
    # Framing moves only the slim message columns; the row images join back once, per event.
    seq_msgs = cut_lineage(sequence_messages(without_images(msgs), shard_width=shard_width))
    named = named_events(seq_msgs, relation_history(msgs), msgs, unique=unique and on_error != "fail")
    if on_error == "fail":
        large = transaction_too_large(seq_msgs, limits).first()
        if large is not None:
            raise ValueError(f"transaction {large.source_id}/{large.xid} has {large.n_events} events, over the limit of {large.limit}")
        where = F.concat_ws("/", "source_id", F.col("session_id").cast("string"), F.col("seq").cast("string"))
        failure = F.raise_error(F.concat(F.lit("no relation fits the row, or a value is missing, in frame "), where)).cast("boolean")
        named = named.withColumn("arity_ok", F.when(F.col("arity_ok") & ~lacks_values(), True).otherwise(failure))
    changes = shape_changes(named, extended=extended)
    return dedup_events(changes) if unique and on_error == "fail" else changes


def dedup_events(changes: DataFrame) -> DataFrame:
    """One change event per (source_id, lsn, event_index); redeliveries are equal."""
    return changes.dropDuplicates(EVENT_KEY)


def unknown_relations(seq_msgs: DataFrame, history: DataFrame) -> DataFrame:
    """Row and truncate messages inside a transaction whose relation was not announced.

    Announced means: a RELATION with that id at a lower seq in the same
    session.  Messages outside any transaction are framing errors instead.
    """
    rows = seq_msgs.where(
        F.col("kind").isin("insert", "update", "delete", "truncate") & F.col("tx_seq").isNotNull()
    ).select(
        "source_id", "session_id", "seq", "kind",
        F.explode(
            F.when(F.col("kind") == "truncate", F.col("truncate_ids")).otherwise(F.array("relation_id"))
        ).alias("relation_id"),
    )
    named = relation_asof(rows, history)
    return named.where(F.col("columns").isNull()).select(
        "source_id", "session_id", "seq", "kind", "relation_id"
    ).dropDuplicates(["source_id", "session_id", "seq", "relation_id"])


def arity_errors(seq_msgs: DataFrame, history: DataFrame) -> DataFrame:
    """Row messages whose tuple entry count differs from the relation's column count."""
    rows = seq_msgs.where(F.col("kind").isin("insert", "update", "delete")).select(
        "source_id", "session_id", "seq", "relation_id", "old_tuple", "new_tuple"
    )
    named = relation_asof(rows, history).where(F.col("columns").isNotNull())
    tuples = named.select(
        "source_id", "session_id", "seq", "relation_id",
        F.size("columns").cast("bigint").alias("expected"),
        F.explode(
            F.array(
                F.struct(F.lit("old").alias("tuple"), F.size("old_tuple").cast("bigint").alias("actual"),
                         F.col("old_tuple").isNotNull().alias("present")),
                F.struct(F.lit("new").alias("tuple"), F.size("new_tuple").cast("bigint").alias("actual"),
                         F.col("new_tuple").isNotNull().alias("present")),
            )
        ).alias("t"),
    )
    return tuples.where(F.col("t.present") & (F.col("t.actual") != F.col("expected"))).select(
        "source_id", "session_id", "seq", "relation_id",
        F.col("t.tuple").alias("tuple"), "expected", F.col("t.actual").alias("actual"),
    )
