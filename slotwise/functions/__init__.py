"""Column expressions usable anywhere: positions, times, texts, column states."""

from slotwise.functions.scalars import (
    busy_refusal,
    column_state,
    error_class,
    lsn_distance,
    lsn_format,
    lsn_parse,
    pg_epoch_to_timestamp,
    redact_credentials,
    rfc3339_micros,
    sqlstate,
)

__all__ = [
    "busy_refusal",
    "column_state",
    "error_class",
    "lsn_distance",
    "lsn_format",
    "lsn_parse",
    "pg_epoch_to_timestamp",
    "redact_credentials",
    "rfc3339_micros",
    "sqlstate",
]
