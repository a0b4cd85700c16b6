"""Jobs over captured frames: decoding, framing audits, change building and profiles.

Each job takes the session and the folder holding the captured tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import apply, changes, decode, enrich, profile, relations, strict, transactions
from slotwise.plans.common import (
    frame_changes,
    frame_changes_dedup,
    history,
    line_events,
    messages,
    sequenced,
    shared_work_dir,
    table,
    written_by,
)


def decode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every frame as a typed message row; malformed frames carry ``error_kind``.

    One pass over the frames with a single consumer, so no intermediate table.
    """
    return decode.decoded_view(decode.decode_frames(table(spark, root, "frames")))


def frame_errors(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list of frames that cannot be decoded."""
    return decode.frame_errors(decode.decode_frames(table(spark, root, "frames"))).drop("error")


def message_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.message_profile(messages(spark, root))


def relation_history(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return relations.schema_drift(history(spark, root))


def build_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Committed change events from frames, whole transactions only.

    Writes two tables under ``out``, a new folder in the shared scratch folder unless given: ``errors`` lists the
    malformed frames, ``changes`` has the events, a folder per source.  Returns ``changes``.
    """
    out = out or shared_work_dir(spark, "changes")
    msgs = messages(spark, root)
    decode.frame_errors(msgs).write.parquet(f"{out}/errors")
    return written_by(changes.build_changes(None, messages=msgs), f"{out}/changes", ["source_id"])


def halt_on_error(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per session its first fatal message, and the transactions and events delivered before it.

    Writes the delivered events to ``out``, a new folder in the shared scratch folder unless given, a folder per source.
    """
    limits = table(spark, root, "capture_sources").select("source_id", "max_events")
    sessions, delivered = strict.delivered_changes(messages(spark, root), limits)
    written_by(delivered, out or shared_work_dir(spark, "delivered"), ["source_id"])
    return sessions


def account_at_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Every insert and update of an invoice with its account as it stood at that moment."""
    return enrich.rows_at_reference(
        frame_changes_dedup(spark, root), ("billing", "invoices"), "account_id", ("public", "accounts")
    ).select(
        "source_id", "lsn", "event_index", F.col("row_id").alias("invoice_id"),
        F.col("reference").alias("account_id"), F.col("referenced").alias("account"),
    )


def replicate_current_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Frames to the current row set of every captured table.

    Written to ``out``, a new folder in the shared scratch folder unless given, with a folder per captured table.
    """
    state = apply.current_state(frame_changes_dedup(spark, root))
    return written_by(state, out or shared_work_dir(spark, "state"), ["source_id", "schema", "table"])


def unknown_relations(spark: SparkSession, root: str) -> DataFrame:
    msgs = messages(spark, root)
    return changes.unknown_relations(transactions.sequence_messages(msgs), relations.relation_history(msgs))


def arity_errors(spark: SparkSession, root: str) -> DataFrame:
    msgs = messages(spark, root)
    return changes.arity_errors(transactions.sequence_messages(msgs), relations.relation_history(msgs))


def protocol_order_errors(spark: SparkSession, root: str) -> DataFrame:
    return transactions.protocol_order_errors(sequenced(spark, root))


def open_transactions(spark: SparkSession, root: str) -> DataFrame:
    return transactions.open_transactions(sequenced(spark, root))


def transaction_too_large(spark: SparkSession, root: str) -> DataFrame:
    limits = table(spark, root, "capture_sources").select("source_id", "max_events")
    return transactions.transaction_too_large(sequenced(spark, root), limits)


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.transaction_summary(frame_changes(spark, root, cut=False))


def transaction_invariants(spark: SparkSession, root: str) -> DataFrame:
    return transactions.transaction_invariants(sequenced(spark, root)).drop("commit_ts")


def lsn_order_audit(spark: SparkSession, root: str) -> DataFrame:
    return profile.lsn_order_audit(frame_changes(spark, root))


def shared_lsn_groups(spark: SparkSession, root: str) -> DataFrame:
    return profile.shared_lsn_groups(frame_changes(spark, root))


def buffer_gauge(spark: SparkSession, root: str) -> DataFrame:
    return transactions.buffer_gauge(sequenced(spark, root)).drop("recv_ts")


def replica_identity_profile(spark: SparkSession, root: str) -> DataFrame:
    msgs = messages(spark, root)
    return profile.replica_identity_profile(changes.build_changes(None, messages=msgs),
                                            relations.relation_history(msgs))


def table_change_rates(spark: SparkSession, root: str) -> DataFrame:
    from slotwise.operators.replay import merge_sources

    return profile.table_change_rates(merge_sources(frame_changes(spark, root), line_events(spark, root)))


def hot_keys_top(spark: SparkSession, root: str) -> DataFrame:
    return profile.hot_keys_top(frame_changes(spark, root, cut=False))


def distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_keys_approx(frame_changes(spark, root, cut=False))


def transaction_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.transaction_size_quantiles(profile.transaction_summary(frame_changes(spark, root, cut=False)))


def throughput_windows(spark: SparkSession, root: str) -> DataFrame:
    return profile.throughput_windows(frame_changes(spark, root, extended=True))


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    return profile.replication_lag(messages(spark, root))


def column_state(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_state(frame_changes(spark, root, extended=True))


def carry_unchanged(spark: SparkSession, root: str) -> DataFrame:
    """Unsent values of inserts and updates filled from the same row life."""
    return apply.carry_unchanged(frame_changes_dedup(spark, root)).select(
        "source_id", "lsn", "event_index", "filled_after", "carried_missing"
    )


def fill_from_before(spark: SparkSession, root: str) -> DataFrame:
    return apply.fill_from_before(frame_changes(spark, root, cut=False)).select(
        "source_id", "session_id", "lsn", "event_index", "filled_after", "still_missing"
    )


def split_key_change(spark: SparkSession, root: str) -> DataFrame:
    return apply.split_key_change(frame_changes(spark, root, cut=False)).select(
        "source_id", "session_id", "lsn", "event_index", "part", "op", "row_id", "moved_from"
    )


def changed_columns(spark: SparkSession, root: str) -> DataFrame:
    return apply.changed_columns(frame_changes(spark, root, cut=False)).select(
        "source_id", "session_id", "lsn", "event_index", "table", "changed"
    )


def key_move_chains(spark: SparkSession, root: str) -> DataFrame:
    """Origin key of every current row, following key moves back."""
    ch = frame_changes_dedup(spark, root)
    moves = apply.split_key_change(ch).where(F.col("moved_from").isNotNull())
    return apply.key_move_chains(moves, apply.current_state(ch))


def quarantine_cap(spark: SparkSession, root: str) -> DataFrame:
    """Per source with malformed frames: the first one and how far the durable position may go."""
    from slotwise.operators.quarantine import quarantine_cap as cap, split_or_fail

    _, bad = split_or_fail(messages(spark, root), on_error="quarantine")
    return cap(sequenced(spark, root), bad)


# Reference SQL (DuckDB, tables as views under their names) for the jobs
# that only need BEGIN and COMMIT frames, whose layouts are fixed-width.

_VALID_FRAMES = "(SELECT DISTINCT ON (source_id, session_id, seq) * FROM frames)"

BOUNDARY_FRAMES_SQL = f"""
SELECT source_id, session_id, seq, recv_ts, 'begin' AS kind,
       ('0x' || substr(hex(payload), 3, 16))::UBIGINT::BIGINT AS lsn_a,
       NULL::BIGINT AS lsn_b,
       ('0x' || substr(hex(payload), 19, 16))::UBIGINT::BIGINT AS ts_pg,
       ('0x' || substr(hex(payload), 35, 8))::BIGINT AS xid
FROM {_VALID_FRAMES} WHERE octet_length(payload) = 21 AND substr(hex(payload), 1, 2) = '42'
UNION ALL
SELECT source_id, session_id, seq, recv_ts, 'commit',
       ('0x' || substr(hex(payload), 5, 16))::UBIGINT::BIGINT,
       ('0x' || substr(hex(payload), 21, 16))::UBIGINT::BIGINT,
       ('0x' || substr(hex(payload), 37, 16))::UBIGINT::BIGINT,
       NULL::BIGINT
FROM {_VALID_FRAMES} WHERE octet_length(payload) = 26 AND substr(hex(payload), 1, 2) = '43'
"""

REPLICATION_LAG_SQL = f"""
WITH c AS (SELECT * FROM ({BOUNDARY_FRAMES_SQL}) WHERE kind = 'commit'),
l AS (
    SELECT source_id,
           make_timestamp((floor(epoch_us(recv_ts) / 3600000000) * 3600000000)::BIGINT) AS hour,
           (epoch_us(recv_ts) - (ts_pg + 946684800000000)) / 1000.0 AS lag_ms
    FROM c
), r AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, hour ORDER BY lag_ms) AS rn,
           count(*) OVER (PARTITION BY source_id, hour) AS n
    FROM l
)
SELECT source_id, hour, any_value(n) AS n,
       min(lag_ms) FILTER (WHERE rn >= greatest(ceil(n * 0.5), 1)) AS p50_ms,
       min(lag_ms) FILTER (WHERE rn >= greatest(ceil(n * 0.95), 1)) AS p95_ms,
       max(lag_ms) AS max_ms
FROM r GROUP BY ALL
"""

TRANSACTION_INVARIANTS_SQL = f"""
WITH bc AS (
    SELECT *, lag(kind) OVER w AS p_kind, lag(seq) OVER w AS p_seq, lag(lsn_a) OVER w AS p_final,
           lag(ts_pg) OVER w AS p_ts, lag(xid) OVER w AS p_xid
    FROM ({BOUNDARY_FRAMES_SQL}) WINDOW w AS (PARTITION BY source_id, session_id ORDER BY seq)
), pairs AS (
    SELECT source_id, session_id, p_seq AS begin_seq, seq AS commit_seq,
           p_final IS DISTINCT FROM lsn_a AS lsn_mismatch,
           p_ts IS DISTINCT FROM ts_pg AS ts_mismatch,
           coalesce(lsn_b <= lsn_a, true) AS end_not_after,
           p_xid AS xid
    FROM bc WHERE kind = 'commit' AND p_kind = 'begin'
), ordered AS (
    SELECT *, coalesce(xid < lag(xid) OVER (PARTITION BY source_id, session_id ORDER BY begin_seq), false)
              AS xid_decrease
    FROM pairs
)
SELECT source_id, session_id, begin_seq, commit_seq, lsn_mismatch, ts_mismatch, end_not_after, xid_decrease
FROM ordered WHERE lsn_mismatch OR ts_mismatch OR end_not_after
"""
