"""Jobs over positions, slot snapshots, the session log, capture settings and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import metrics, positions, sessions, transactions
from slotwise.plans.common import frame_changes, messages, sequenced, table


def track_positions(spark: SparkSession, root: str) -> DataFrame:
    return positions.track_positions(table(spark, root, "position_marks"))


def ack_violations(spark: SparkSession, root: str) -> DataFrame:
    return positions.ack_violations(table(spark, root, "position_marks"))


def slot_positions(spark: SparkSession, root: str) -> DataFrame:
    return positions.slot_positions(table(spark, root, "slot_status"))


def reconnect_check(spark: SparkSession, root: str) -> DataFrame:
    return positions.reconnect_check(
        table(spark, root, "slot_status"), table(spark, root, "position_marks"),
        table(spark, root, "capture_sources"),
    )


def slot_health(spark: SparkSession, root: str) -> DataFrame:
    return positions.slot_health(table(spark, root, "slot_status"))


def missing_slots(spark: SparkSession, root: str) -> DataFrame:
    return positions.missing_slots(table(spark, root, "capture_sources"), table(spark, root, "slot_status"))


def idle_advance(spark: SparkSession, root: str) -> DataFrame:
    return positions.idle_advance(
        table(spark, root, "slot_status"), table(spark, root, "position_marks"),
        table(spark, root, "capture_sources"), table(spark, root, "frames"), sequenced(spark, root),
    )


def group_commit(spark: SparkSession, root: str) -> DataFrame:
    return positions.group_commit(messages(spark, root), table(spark, root, "capture_sources"))


def ack_end_not_commit(spark: SparkSession, root: str) -> DataFrame:
    return positions.ack_end_not_commit(table(spark, root, "position_marks"), messages(spark, root))


def resume_after(spark: SparkSession, root: str) -> DataFrame:
    return positions.resume_after(frame_changes(spark, root), table(spark, root, "position_marks"))


def classify_attempts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.classify_attempts(table(spark, root, "session_attempts"))


def busy_patience(spark: SparkSession, root: str) -> DataFrame:
    return sessions.busy_patience(table(spark, root, "session_attempts"), table(spark, root, "capture_sources"))


def backoff_audit(spark: SparkSession, root: str) -> DataFrame:
    return sessions.backoff_audit(table(spark, root, "session_attempts"), table(spark, root, "capture_sources"))


def productive_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.productive_sessions(table(spark, root, "session_attempts"))


def session_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_verdicts(table(spark, root, "session_attempts"))


def redact_source_urls(spark: SparkSession, root: str) -> DataFrame:
    return sessions.redact_source_urls(table(spark, root, "capture_sources"))


def validate_capture_settings(spark: SparkSession, root: str) -> DataFrame:
    return sessions.validate_capture_settings(table(spark, root, "capture_sources"))


def counters(spark: SparkSession, root: str) -> DataFrame:
    return metrics.counters(
        table(spark, root, "frames"), frame_changes(spark, root), sequenced(spark, root),
        table(spark, root, "session_attempts"), table(spark, root, "position_marks"),
        table(spark, root, "capture_sources"),
    )


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics_report(table(spark, root, "frames"), transactions.committed_transactions(sequenced(spark, root)))


def streaming_flag(spark: SparkSession, root: str) -> DataFrame:
    return metrics.streaming_flag(table(spark, root, "session_attempts"))


def ack_age(spark: SparkSession, root: str) -> DataFrame:
    return metrics.ack_age(table(spark, root, "position_marks"))


def alerts(spark: SparkSession, root: str) -> DataFrame:
    attempts = table(spark, root, "session_attempts")
    seq_msgs = sequenced(spark, root)
    return metrics.alerts(
        metrics.metrics_report(table(spark, root, "frames"), transactions.committed_transactions(seq_msgs)),
        metrics.ack_age(table(spark, root, "position_marks")),
        metrics.streaming_flag(attempts),
        transactions.buffer_gauge(seq_msgs),
        attempts,
        table(spark, root, "capture_sources"),
    )


# Reference SQL (DuckDB, tables as views under their names) of what these
# jobs return; tests compare the jobs with it.

LSN_TEXT_TO_BIGINT = """CASE WHEN regexp_full_match({c}, '[0-9A-Fa-f]{{1,8}}/[0-9A-Fa-f]{{1,8}}')
    THEN (('0x' || split_part({c}, '/', 1))::BIGINT << 32) + ('0x' || split_part({c}, '/', 2))::BIGINT END"""

TRACK_POSITIONS_SQL = """
WITH m AS (SELECT DISTINCT source_id, mark_ts, kind, lsn FROM position_marks)
SELECT source_id, mark_ts, kind, lsn,
       max(lsn) OVER (PARTITION BY source_id, kind ORDER BY mark_ts, lsn
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS position,
       coalesce(lsn < max(lsn) OVER (PARTITION BY source_id, kind ORDER BY mark_ts, lsn
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS went_back
FROM m
"""

ACK_VIOLATIONS_SQL = """
WITH a AS (SELECT DISTINCT source_id, mark_ts, lsn FROM position_marks WHERE kind = 'acked'),
j AS (
    SELECT a.*, coalesce((SELECT max(d.lsn) FROM position_marks d
                          WHERE d.kind = 'durable' AND d.source_id = a.source_id
                            AND d.mark_ts <= a.mark_ts), 0) AS durable_then
    FROM a
)
SELECT source_id, mark_ts, lsn, durable_then, lsn - durable_then AS excess FROM j WHERE lsn > durable_then
"""

SLOT_POSITIONS_SQL = f"""
SELECT slot_name, snapshot_ts,
       {LSN_TEXT_TO_BIGINT.format(c='restart_lsn')} AS restart,
       {LSN_TEXT_TO_BIGINT.format(c='confirmed_flush_lsn')} AS confirmed,
       confirmed_flush_lsn IS NOT NULL AND ({LSN_TEXT_TO_BIGINT.format(c='confirmed_flush_lsn')}) IS NULL
           AS confirmed_bad,
       wal_status, safe_wal_size, active
FROM slot_status
"""

SLOT_HEALTH_SQL = f"""
WITH p AS ({SLOT_POSITIONS_SQL})
SELECT slot_name, snapshot_ts, wal_status,
       coalesce(wal_status = 'lost', false) AS lost,
       coalesce(wal_status = 'unreserved', false) OR coalesce(safe_wal_size < 0, false) AS at_risk,
       confirmed - restart AS retained,
       safe_wal_size IS NULL AS unlimited
FROM p
"""

MISSING_SLOTS_SQL = """
SELECT source_id, slot_name, capture_format FROM capture_sources c
WHERE NOT EXISTS (SELECT 1 FROM slot_status s WHERE s.slot_name = c.slot_name)
"""

RECONNECT_CHECK_SQL = f"""
WITH p AS ({SLOT_POSITIONS_SQL}),
j AS (
    SELECT p.slot_name, p.snapshot_ts, c.source_id,
           coalesce((SELECT max(d.lsn) FROM position_marks d
                     WHERE d.kind = 'durable' AND d.source_id = c.source_id
                       AND d.mark_ts <= p.snapshot_ts), 0) AS durable,
           coalesce(p.confirmed, 0) AS confirmed
    FROM p JOIN capture_sources c USING (slot_name)
)
SELECT *, CASE WHEN durable = 0 THEN 'cold_start' WHEN confirmed > durable THEN 'slot_ahead'
               WHEN confirmed < durable THEN 'replay' ELSE 'match' END AS verdict,
       durable - confirmed AS distance
FROM j
"""

OUTCOME_SQL = """CASE
    WHEN starts_with(message, 'START_REPLICATION ok') THEN 'started'
    WHEN contains(message, '(SQLSTATE 55006)')
         OR (nullif(regexp_extract(message, '(?s).*\\(SQLSTATE ([^)]{5})\\)', 1), '') IS NULL
             AND contains(message, 'is active for PID')) THEN 'busy'
    WHEN nullif(regexp_extract(message, '(?s).*\\(SQLSTATE ([^)]{5})\\)', 1), '') IS NOT NULL
         AND substr(regexp_extract(message, '(?s).*\\(SQLSTATE ([^)]{5})\\)', 1), 1, 2) NOT IN ('08', '57')
         THEN 'refused'
    ELSE 'transport' END"""

CLASSIFY_ATTEMPTS_SQL = f"""
SELECT attempt_id, slot_name, attempt_ts, {OUTCOME_SQL} AS outcome,
       nullif(regexp_extract(message, '(?s).*\\(SQLSTATE ([^)]{{5}})\\)', 1), '') AS sqlstate,
       ({OUTCOME_SQL}) = 'refused' AS fatal
FROM session_attempts
"""

BUSY_PATIENCE_SQL = f"""
WITH a AS (
    SELECT *, {OUTCOME_SQL} AS outcome FROM session_attempts
), b AS (
    SELECT *,
        lag(outcome) OVER w AS prev_outcome, lag(attempt_ts) OVER w AS prev_ts,
        sum(CASE WHEN outcome = 'started' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS life
    FROM a WINDOW w AS (PARTITION BY slot_name ORDER BY attempt_ts, attempt_id)
), c AS (
    SELECT *, CASE WHEN outcome = 'busy' AND prev_outcome = 'busy'
                   THEN epoch_us(attempt_ts) - epoch_us(prev_ts) ELSE 0 END AS add_us
    FROM b
), d AS (
    SELECT c.*, (sum(add_us) OVER (PARTITION BY slot_name, life ORDER BY attempt_ts, attempt_id
                                   ROWS UNBOUNDED PRECEDING) // 1000)::BIGINT AS busy_total_ms,
           coalesce(s.busy_budget_ms, 30000) AS budget_ms
    FROM c LEFT JOIN capture_sources s USING (slot_name)
)
SELECT attempt_id, slot_name, busy_total_ms, budget_ms, busy_total_ms >= budget_ms AS exhausted FROM d
"""

BACKOFF_AUDIT_SQL = f"""
WITH a AS (
    SELECT *, {OUTCOME_SQL} AS outcome, acked_after > acked_before AS productive FROM session_attempts
), b AS (
    SELECT *, sum(CASE WHEN productive THEN 1 ELSE 0 END)
                  OVER (PARTITION BY slot_name ORDER BY attempt_ts, attempt_id ROWS UNBOUNDED PRECEDING) AS era
    FROM a
), c AS (
    SELECT *, sum(CASE WHEN NOT productive AND outcome <> 'started' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY slot_name, era ORDER BY attempt_ts, attempt_id
                        ROWS UNBOUNDED PRECEDING)::BIGINT AS k
    FROM b
), d AS (
    SELECT c.*, least(coalesce(s.backoff_initial_ms, 100) * pow(2, k - 1),
                      coalesce(s.backoff_max_ms, 30000))::BIGINT AS expected_ms
    FROM c LEFT JOIN capture_sources s USING (slot_name)
    WHERE NOT productive AND outcome <> 'started'
)
SELECT attempt_id, slot_name, k, expected_ms, backoff_ms AS logged_ms, expected_ms = backoff_ms AS matches FROM d
"""

PRODUCTIVE_SESSIONS_SQL = """
SELECT session_id,
       arg_min(slot_name, (attempt_ts, attempt_id)) AS slot_name,
       arg_min(acked_before, (attempt_ts, attempt_id)) AS acked_start,
       max(acked_after) AS acked_end,
       max(acked_after) > arg_min(acked_before, (attempt_ts, attempt_id)) AS productive,
       count(*) AS n_rows
FROM session_attempts WHERE session_id IS NOT NULL GROUP BY session_id
"""

SESSION_VERDICTS_SQL = f"""
WITH a AS (SELECT *, {OUTCOME_SQL} AS outcome FROM session_attempts WHERE session_id IS NOT NULL),
e AS (
    SELECT session_id, arg_max(slot_name, (attempt_ts, attempt_id)) AS slot_name,
           max(attempt_ts) AS ended_at,
           arg_max(message, (attempt_ts, attempt_id)) AS message,
           arg_max(outcome, (attempt_ts, attempt_id)) AS outcome
    FROM a WHERE outcome <> 'started' GROUP BY session_id
)
SELECT session_id, slot_name, ended_at,
       CASE WHEN message = 'stopped by operator' THEN 'stop' WHEN outcome = 'refused' THEN 'abort'
            ELSE 'reconnect' END AS verdict,
       NOT (message = 'stopped by operator' OR outcome = 'refused') AS recoverable
FROM e
"""

REDACT_SQL = """regexp_replace(regexp_replace({c}, '^([^/]*//[^:@/]*):[^@/]*@', '\\1:***@'),
                               '([?&]password=)[^&]*', '\\1***', 'g')"""

REDACT_SOURCE_URLS_SQL = f"""
SELECT source_id, {REDACT_SQL.format(c='conn_url')} AS safe_url,
       {REDACT_SQL.format(c='conn_url')} <> conn_url AS had_secret
FROM capture_sources
"""

VALIDATE_CAPTURE_SETTINGS_SQL = f"""
SELECT source_id, 'max_events' AS rule, max_events::VARCHAR AS value FROM capture_sources
    WHERE max_events IS NOT NULL AND NOT (max_events BETWEEN 1 AND 4294967295)
UNION ALL SELECT source_id, 'ack_interval_ms', ack_interval_ms::VARCHAR FROM capture_sources
    WHERE ack_interval_ms < 1
UNION ALL SELECT source_id, 'backoff_initial_ms', backoff_initial_ms::VARCHAR FROM capture_sources
    WHERE backoff_initial_ms < 1
UNION ALL SELECT source_id, 'backoff_max_ms', backoff_max_ms::VARCHAR FROM capture_sources
    WHERE backoff_max_ms < coalesce(backoff_initial_ms, 100)
UNION ALL SELECT source_id, 'busy_budget_ms', busy_budget_ms::VARCHAR FROM capture_sources
    WHERE busy_budget_ms < 0
UNION ALL SELECT source_id, 'conn_url', {REDACT_SQL.format(c='conn_url')} FROM capture_sources
    WHERE NOT (starts_with(conn_url, 'postgres://') OR starts_with(conn_url, 'postgresql://'))
UNION ALL SELECT source_id, 'capture_format', capture_format FROM capture_sources
    WHERE capture_format NOT IN ('frames', 'jsonl')
"""

STREAMING_FLAG_SQL = f"""
WITH b AS (
    SELECT slot_name, ceil(epoch_us(min(attempt_ts)) / 10000000)::BIGINT * 10000000 AS first_us,
           floor(epoch_us(max(attempt_ts)) / 10000000)::BIGINT * 10000000 AS last_us
    FROM session_attempts GROUP BY slot_name
), g AS (
    SELECT slot_name, make_timestamp(unnest(generate_series(first_us, last_us, 10000000))) AS tick FROM b
), a AS (
    SELECT slot_name, attempt_ts::TIMESTAMP AS ts,
           arg_max(({OUTCOME_SQL}) = 'started', attempt_id) AS started
    FROM session_attempts GROUP BY slot_name, attempt_ts
)
SELECT g.slot_name, g.tick, coalesce(a.started, false) AS streaming
FROM g ASOF LEFT JOIN a ON g.slot_name = a.slot_name AND g.tick >= a.ts
"""

ACK_AGE_SQL = """
WITH b AS (
    SELECT source_id, ceil(epoch_us(min(mark_ts)) / 10000000)::BIGINT * 10000000 AS first_us,
           floor(epoch_us(max(mark_ts)) / 10000000)::BIGINT * 10000000 AS last_us
    FROM position_marks GROUP BY source_id
), g AS (
    SELECT source_id, make_timestamp(unnest(generate_series(first_us, last_us, 10000000))) AS tick FROM b
), a AS (
    SELECT DISTINCT source_id, mark_ts::TIMESTAMP AS ts FROM position_marks WHERE kind = 'acked'
)
SELECT g.source_id, g.tick, floor((epoch_us(g.tick) - epoch_us(a.ts)) / 1000000)::BIGINT AS age_s
FROM g ASOF LEFT JOIN a ON g.source_id = a.source_id AND g.tick >= a.ts
"""

COMMIT_FRAMES_SQL = """
SELECT source_id, session_id, seq, recv_ts,
       ('0x' || substr(hex(payload), 5, 16))::UBIGINT::BIGINT AS commit_lsn,
       ('0x' || substr(hex(payload), 21, 16))::UBIGINT::BIGINT AS end_lsn,
       ('0x' || substr(hex(payload), 37, 16))::UBIGINT::BIGINT AS ts_pg
FROM (SELECT DISTINCT ON (source_id, session_id, seq) * FROM frames)
WHERE octet_length(payload) = 26 AND substr(hex(payload), 1, 2) = '43'
"""

ACK_END_NOT_COMMIT_SQL = f"""
WITH c AS ({COMMIT_FRAMES_SQL}),
a AS (SELECT DISTINCT source_id, mark_ts, lsn FROM position_marks WHERE kind = 'acked')
SELECT a.source_id, a.mark_ts, a.lsn,
       EXISTS (SELECT 1 FROM c WHERE c.source_id = a.source_id AND c.end_lsn = a.lsn) AS on_end,
       EXISTS (SELECT 1 FROM c WHERE c.source_id = a.source_id AND c.commit_lsn = a.lsn)
       AND NOT EXISTS (SELECT 1 FROM c WHERE c.source_id = a.source_id AND c.end_lsn = a.lsn) AS on_commit
FROM a
"""

GROUP_COMMIT_SQL = f"""
WITH c AS ({COMMIT_FRAMES_SQL}),
t AS (SELECT source_id, commit_lsn, min(recv_ts) AS recv_ts, max(end_lsn) AS end_lsn FROM c GROUP BY ALL),
w AS (
    SELECT t.*, greatest(coalesce(s.ack_interval_ms, 200), 1) * 1000 AS width FROM t
    LEFT JOIN capture_sources s USING (source_id)
)
SELECT source_id, make_timestamp((floor(epoch_us(recv_ts) / width) * width)::BIGINT) AS window_start,
       count(*) AS n_transactions, max(end_lsn) AS max_end_lsn
FROM w GROUP BY ALL
"""
