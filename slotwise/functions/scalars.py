"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on any number of rows without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds between 1970-01-01 and 2000-01-01, the server's time epoch.
PG_EPOCH_OFFSET_MICROS = 946_684_800_000_000

LOW_32_BITS = 4294967295


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lsn_format(c: Column | str) -> Column:
    """BIGINT position -> ``X/Y`` text: upper-case hex halves, no leading zeros."""
    x = _col(c)
    return F.when(
        x.isNotNull(),
        F.concat(
            F.hex(F.shiftrightunsigned(x, 32)),
            F.lit("/"),
            F.hex(x.bitwiseAND(F.lit(LOW_32_BITS))),
        ),
    )


def lsn_parse(c: Column | str) -> Column:
    """``X/Y`` text -> BIGINT ``(X << 32) + Y``; null for null or malformed text.

    Each half is 1 to 8 hex digits, either case.
    """
    s = _col(c)
    ok = s.rlike(r"^[0-9A-Fa-f]{1,8}/[0-9A-Fa-f]{1,8}$")
    hi = F.conv(F.regexp_extract(s, r"^([0-9A-Fa-f]+)/", 1), 16, 10).cast("bigint")
    lo = F.conv(F.regexp_extract(s, r"/([0-9A-Fa-f]+)$", 1), 16, 10).cast("bigint")
    return F.when(ok, F.shiftleft(hi, 32) + lo)


def pg_epoch_to_timestamp(c: Column | str) -> Column:
    """Microseconds since 2000-01-01 UTC -> TIMESTAMP."""
    return F.timestamp_micros(_col(c) + F.lit(PG_EPOCH_OFFSET_MICROS))


def rfc3339_micros(c: Column | str) -> Column:
    """TIMESTAMP -> ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, whatever the session zone."""
    return F.date_format(
        F.to_utc_timestamp(_col(c), F.current_timezone()),
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    )


def sqlstate(c: Column | str) -> Column:
    """Five-character code of the last ``(SQLSTATE xxxxx)`` in a message, else null."""
    code = F.regexp_extract(_col(c), r"(?s).*\(SQLSTATE ([^)]{5})\)", 1)
    return F.nullif(code, F.lit(""))


def busy_refusal(message: Column | str) -> Column:
    """The slot is held by another consumer.

    SQL state 55006, or, only when the message carries no code at all, the
    server's "is active for PID" text.
    """
    m = _col(message)
    return m.contains("(SQLSTATE 55006)") | (
        sqlstate(m).isNull() & m.contains("is active for PID")
    )


def error_class(error_kind: Column | str) -> Column:
    """``fatal`` or ``recoverable``; only a lost connection is worth a retry."""
    k = _col(error_kind)
    return F.when(k.isNull(), F.lit(None).cast("string")).when(
        k == F.lit("connection"), F.lit("recoverable")
    ).otherwise(F.lit("fatal"))


def redact_credentials(url: Column | str) -> Column:
    """Replace the password of a URL's user info and every ``password=`` value by ``***``.

    User info is the text between ``//`` and the first ``@`` before the path;
    its password is what follows the first ``:``.  Everything else is left
    exactly as it was.
    """
    u = _col(url)
    userinfo = F.regexp_replace(u, r"^([^/]*//[^:@/]*):[^@/]*@", "$1:***@")
    return F.regexp_replace(userinfo, r"([?&]password=)[^&]*", "$1***")


def lsn_distance(a: Column | str, b: Column | str) -> Column:
    """Bytes from position ``b`` to position ``a`` (negative when ``a`` is behind)."""
    return _col(a) - _col(b)


def column_state(after: Column | str, unchanged: Column | str, name: Column | str) -> Column:
    """State of one column in a new row image.

    ``value`` (sent, not null), ``null`` (sent as a real NULL), ``unchanged``
    (not resent because the value was stored out of line and did not change)
    or ``absent`` (no information).
    """
    a, u, n = _col(after), _col(unchanged), _col(name)
    present = F.coalesce(F.map_contains_key(a, n), F.lit(False))
    return (
        F.when(present & F.element_at(a, n).isNotNull(), F.lit("value"))
        .when(present, F.lit("null"))
        .when(F.coalesce(F.array_contains(u, n), F.lit(False)), F.lit("unchanged"))
        .otherwise(F.lit("absent"))
    )
