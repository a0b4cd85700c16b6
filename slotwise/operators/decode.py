"""Decode captured text-mode ``pgoutput`` frames into typed message rows.

The whole decoder is a chain of projections over the BINARY ``payload``
column made of built-in expressions: fixed-width big-endian reads are
``conv(hex(substring(...)))``, C strings are found with ``locate`` on a
one-byte-per-character (ISO-8859-1) view of the bytes, and positional tuples
are walked with an ``aggregate`` fold that carries the read position.  No
Python runs per row and no ordering between frames is needed, so decoding
parallelises over any number of frames.

Message layouts (protocol version 1):

* ``B`` BEGIN: final_lsn Int64, commit time Int64, xid Int32 (21 bytes).
* ``C`` COMMIT: flags Int8, commit_lsn Int64, end_lsn Int64, time Int64 (26 bytes).
* ``R`` RELATION: id Int32, namespace and name as C strings, replica identity
  byte, Int16 column count, then per column: flags Int8 (1 = key), name C
  string, type oid Int32, atttypmod Int32.
* ``I`` INSERT: id, ``N``, tuple.  ``U`` UPDATE: id, optional ``K``/``O`` old
  tuple, ``N``, tuple.  ``D`` DELETE: id, ``K``/``O``, tuple.
* ``T`` TRUNCATE: Int32 relation count, options Int8, that many ids Int32.
* Tuple: Int16 column count, then per column a tag: ``n`` null, ``u``
  unchanged out-of-line value (no bytes), ``t`` Int32 length + UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TUPLE_TYPE = "array<struct<tag:string,val:string>>"
COLUMNS_TYPE = "array<struct<name:string,is_key:boolean,type_oid:bigint,atttypmod:int>>"

KNOWN_KINDS = ("B", "C", "R", "I", "U", "D", "T")
KIND_NAMES = {
    "B": "begin",
    "C": "commit",
    "R": "relation",
    "I": "insert",
    "U": "update",
    "D": "delete",
    "T": "truncate",
}

# Columns of the message table returned by decode_frames.
MESSAGE_COLUMNS = [
    "source_id", "session_id", "seq", "recv_ts", "wal_start", "wal_end", "payload_len",
    "kind_byte", "kind", "relation_id", "xid", "final_lsn", "commit_lsn", "end_lsn", "msg_ts",
    "commit_flags", "old_kind", "old_tuple", "new_tuple", "truncate_ids",
    "rel_schema", "rel_table", "replica_identity", "rel_columns",
    "error_kind", "error",
]


def _u8(pos: str) -> str:
    return f"ascii(substring(_s, {pos}, 1))"


def _u16(pos: str) -> str:
    return f"cast(conv(hex(substring(payload, {pos}, 2)), 16, 10) as int)"


def _i16(pos: str) -> str:
    u = _u16(pos)
    return f"(CASE WHEN {u} >= 32768 THEN {u} - 65536 ELSE {u} END)"


def _u32(pos: str) -> str:
    return f"cast(conv(hex(substring(payload, {pos}, 4)), 16, 10) as bigint)"


def _i32(pos: str) -> str:
    u = _u32(pos)
    return f"(CASE WHEN {u} >= 2147483648 THEN {u} - 4294967296 ELSE {u} END)"


def _u64(pos: str) -> str:
    """Unsigned 64-bit read; positions at or above 2^63 do not fit BIGINT and read as null."""
    return f"try_cast(conv(hex(substring(payload, {pos}, 8)), 16, 10) as bigint)"


def _i64(pos: str) -> str:
    d = f"cast(conv(hex(substring(payload, {pos}, 8)), 16, 10) as decimal(20,0))"
    return (
        f"cast(CASE WHEN {d} >= 9223372036854775808BD THEN {d} - 18446744073709551616BD "
        f"ELSE {d} END as bigint)"
    )


def _tuple_walk(start: str) -> str:
    """Fold over a positional tuple whose Int16 count sits at byte ``start``.

    Returns ``struct(pos, cols, err)``: ``pos`` is the first byte after the
    tuple, ``cols`` the (tag, val) entries, ``err`` the first problem found.
    Inside the fold, one-element folds bind the tag byte and the value length
    so each is read once per column; UTF-8 validity of the values is checked
    once after the fold (an invalid value comes before any later fault, so
    it is still the first problem reported).
    """
    cnt = _i16(f"{start}")

    def step(pos: str, cols: str, err: str) -> str:
        return f"named_struct('pos', cast({pos} as bigint), 'cols', {cols}, 'err', cast({err} as string))"

    def keep(acc: str, msg: str) -> str:
        return f"named_struct('pos', {acc}.pos, 'cols', {acc}.cols, 'err', '{msg}')"

    def entry(acc: str, tag: str, val: str) -> str:
        return f"array_append({acc}.cols, named_struct('tag', '{tag}', 'val', {val}))"

    text = f"""aggregate(array({_i32('c.pos + 1')}), c, (b, len) -> CASE
            WHEN len < 0 THEN {keep('b', 'negative value length')}
            WHEN b.pos + 4 + len > _n THEN {keep('b', 'short read in tuple')}
            ELSE {step('b.pos + 5 + len', entry('b', 't', 'cast(substring(payload, b.pos + 5, len) as string)'), 'NULL')}
        END)"""
    body = f"""CASE
        WHEN a.err IS NOT NULL THEN a
        WHEN a.pos > _n THEN {keep('a', 'short read in tuple')}
        ELSE aggregate(array(substring(payload, a.pos, 1)), a, (c, tg) -> CASE
            WHEN tg = X'6E' THEN {step('c.pos + 1', entry('c', 'n', 'cast(NULL as string)'), 'NULL')}
            WHEN tg = X'75' THEN {step('c.pos + 1', entry('c', 'u', 'cast(NULL as string)'), 'NULL')}
            WHEN tg = X'74' THEN CASE WHEN c.pos + 4 > _n THEN {keep('c', 'short read in tuple')} ELSE {text} END
            WHEN tg = X'62' THEN {keep('c', 'binary value not supported')}
            ELSE {keep('c', 'bad tuple tag')}
        END)
    END"""
    init = step(f"{start} + 2", f"cast(array() as {TUPLE_TYPE})", "NULL")
    fold = f"aggregate(sequence(1, {cnt}), {init}, (a, i) -> {body})"
    walk_type = f"struct<pos:bigint,cols:{TUPLE_TYPE},err:string>"
    checked = f"""aggregate(array({fold}), cast(NULL as {walk_type}), (z, w) ->
        CASE WHEN exists(w.cols, x -> x.tag = 't' AND NOT is_valid_utf8(x.val))
             THEN named_struct('pos', w.pos, 'cols', w.cols, 'err', 'invalid utf-8 in value') ELSE w END)"""
    return f"""CASE
        WHEN {start} + 1 > _n THEN {step(start, f'cast(NULL as {TUPLE_TYPE})', "'short read in tuple'")}
        WHEN {cnt} < 0 THEN {step(start, f'cast(NULL as {TUPLE_TYPE})', "'negative column count'")}
        WHEN {cnt} = 0 THEN {init}
        ELSE {checked}
    END"""


def _relation_walk() -> str:
    """Fold over a RELATION body: names, identity byte and the column list."""
    z1 = "locate(char(0), _s, 6)"
    z2 = f"locate(char(0), _s, {z1} + 1)"
    zc = "locate(char(0), _s, acc.pos + 1)"

    def step(pos: str, cols: str, err: str) -> str:
        return f"named_struct('pos', cast({pos} as bigint), 'cols', {cols}, 'err', cast({err} as string))"

    def keep_err(msg: str) -> str:
        return step("acc.pos", "acc.cols", f"'{msg}'")

    col_name = f"cast(substring(payload, acc.pos + 1, {zc} - acc.pos - 1) as string)"
    body = f"""CASE
        WHEN acc.err IS NOT NULL THEN acc
        WHEN acc.pos > _n THEN {keep_err('short read in relation')}
        WHEN {zc} = 0 THEN {keep_err('unterminated string')}
        WHEN {zc} + 8 > _n THEN {keep_err('short read in relation')}
        WHEN NOT is_valid_utf8({col_name}) THEN {keep_err('invalid utf-8 in name')}
        ELSE {step(f'{zc} + 9', f'''array_append(acc.cols, named_struct(
            'name', {col_name},
            'is_key', {_u8('acc.pos')} = 1,
            'type_oid', {_u32(f'{zc} + 1')},
            'atttypmod', cast({_i32(f'{zc} + 5')} as int)))''', 'NULL')}
    END"""
    cnt = _i16(f"{z2} + 2")
    init = step(f"{z2} + 4", f"cast(array() as {COLUMNS_TYPE})", "NULL")
    cols = f"""CASE
        WHEN {cnt} < 0 THEN {step(f'{z2} + 2', f'cast(NULL as {COLUMNS_TYPE})', "'negative column count'")}
        WHEN {cnt} = 0 THEN {init}
        ELSE aggregate(sequence(1, {cnt}), {init}, (acc, i) -> {body})
    END"""
    ns = f"cast(substring(payload, 6, {z1} - 6) as string)"
    name = f"cast(substring(payload, {z1} + 1, {z2} - {z1} - 1) as string)"
    def bad(msg: str) -> str:
        return (
            "named_struct('schema', cast(NULL as string), 'table', cast(NULL as string), "
            f"'identity', cast(NULL as string), 'walk', {step('0', f'cast(NULL as {COLUMNS_TYPE})', repr(msg))})"
        )
    return f"""CASE
        WHEN _n < 6 THEN {bad('short read in relation')}
        WHEN {z1} = 0 OR {z2} = 0 THEN {bad('unterminated string')}
        WHEN {z2} + 3 > _n THEN {bad('short read in relation')}
        WHEN NOT is_valid_utf8({ns}) OR NOT is_valid_utf8({name}) THEN {bad('invalid utf-8 in name')}
        ELSE named_struct('schema', {ns}, 'table', {name},
                          'identity', substring(_s, {z2} + 1, 1), 'walk', {cols})
    END"""


def decode_frames(frames: DataFrame) -> DataFrame:
    """One message row per frame row, in any order; malformed frames get ``error_kind``.

    ``error_kind`` is ``decode`` for a payload that breaks its layout (empty,
    short, bytes left over, bad tag, binary value, negative count or length,
    count larger than the bytes, invalid UTF-8, unterminated string) and
    ``unsupported_message`` for a first byte that is none of B C R I U D T.
    ``error`` says which rule was broken.  Works on streaming input too.
    """
    if not frames.isStreaming:
        # Decoding is CPU work per frame: when the scan yields fewer splits than
        # there are cores (few large files), spread the frames first.
        cores = frames.sparkSession.sparkContext.defaultParallelism
        if frames.rdd.getNumPartitions() < cores:
            frames = frames.repartition(cores)
    base = frames.select(
        "source_id", "session_id", "seq", "recv_ts", "wal_start", "wal_end", "payload",
        F.decode("payload", "ISO-8859-1").alias("_s"),
        F.length("payload").cast("bigint").alias("_n"),
    ).withColumn("_k", F.substring("_s", 1, 1))

    row_start = "CASE WHEN _k IN ('I','U','D') AND _n >= 6 THEN substring(_s, 6, 1) END"
    s1 = base.withColumn("_m6", F.expr(row_start)).withColumn(
        "_t1",
        F.expr(
            f"""CASE WHEN (_k = 'I' AND _m6 = 'N') OR (_k IN ('U','D') AND _m6 IN ('K','O'))
                         OR (_k = 'U' AND _m6 = 'N')
                    THEN {_tuple_walk('7')} END"""
        ),
    ).withColumn("_rel", F.expr(f"CASE WHEN _k = 'R' THEN {_relation_walk()} END"))

    s2 = s1.withColumn(
        "_t2_start",
        F.expr(
            """CASE WHEN _k = 'U' AND _m6 IN ('K','O') AND _t1.err IS NULL
                          AND substring(_s, _t1.pos, 1) = 'N' THEN _t1.pos + 1 END"""
        ),
    ).withColumn("_t2", F.expr(f"CASE WHEN _t2_start IS NOT NULL THEN {_tuple_walk('_t2_start')} END"))

    trunc_n = _i32("2")
    err = f"""CASE
        WHEN _n = 0 THEN 'empty payload'
        WHEN _k NOT IN ('B','C','R','I','U','D','T') THEN 'unknown message kind'
        WHEN _k = 'B' AND _n < 21 THEN 'short read in begin'
        WHEN _k = 'B' AND _n > 21 THEN 'trailing bytes after begin'
        WHEN _k = 'C' AND _n < 26 THEN 'short read in commit'
        WHEN _k = 'C' AND _n > 26 THEN 'trailing bytes after commit'
        WHEN _k = 'R' AND _rel.walk.err IS NOT NULL THEN _rel.walk.err
        WHEN _k = 'R' AND _rel.walk.pos <> _n + 1 THEN 'trailing bytes after relation'
        WHEN _k IN ('I','U','D') AND _n < 6 THEN 'short read in row message'
        WHEN _k = 'I' AND _m6 <> 'N' THEN 'insert without new tuple marker'
        WHEN _k = 'D' AND _m6 NOT IN ('K','O') THEN 'delete without old tuple marker'
        WHEN _k = 'U' AND _m6 NOT IN ('K','O','N') THEN 'bad update tuple marker'
        WHEN _k IN ('I','U','D') AND _t1.err IS NOT NULL THEN _t1.err
        WHEN _k = 'U' AND _m6 IN ('K','O') AND _t1.pos > _n THEN 'short read in update'
        WHEN _k = 'U' AND _m6 IN ('K','O') AND substring(_s, _t1.pos, 1) <> 'N'
            THEN 'update without new tuple marker'
        WHEN _k = 'U' AND _m6 IN ('K','O') AND _t2.err IS NOT NULL THEN _t2.err
        WHEN _k = 'U' AND _m6 IN ('K','O') AND _t2.pos <> _n + 1 THEN 'trailing bytes after update'
        WHEN _k IN ('I','D') AND _t1.pos <> _n + 1 THEN 'trailing bytes after row'
        WHEN _k = 'U' AND _m6 = 'N' AND _t1.pos <> _n + 1 THEN 'trailing bytes after update'
        WHEN _k = 'T' AND _n < 6 THEN 'short read in truncate'
        WHEN _k = 'T' AND {trunc_n} < 0 THEN 'negative relation count'
        WHEN _k = 'T' AND _n < 6 + 4 * {trunc_n} THEN 'relation count larger than payload'
        WHEN _k = 'T' AND _n > 6 + 4 * {trunc_n} THEN 'trailing bytes after truncate'
    END"""
    s3 = s2.withColumn("error", F.expr(err))

    is_ok = "error IS NULL"
    fields = [
        F.col("source_id"), F.col("session_id"), F.col("seq"), F.col("recv_ts"),
        F.col("wal_start"), F.col("wal_end"),
        F.col("_n").alias("payload_len"),
        F.expr("CASE WHEN _n > 0 THEN _k END").alias("kind_byte"),
        F.expr(
            f"""CASE WHEN {is_ok} THEN CASE _k WHEN 'B' THEN 'begin' WHEN 'C' THEN 'commit'
                 WHEN 'R' THEN 'relation' WHEN 'I' THEN 'insert' WHEN 'U' THEN 'update'
                 WHEN 'D' THEN 'delete' WHEN 'T' THEN 'truncate' END END"""
        ).alias("kind"),
        F.expr(f"CASE WHEN {is_ok} AND _k IN ('R','I','U','D') THEN {_u32('2')} END").alias("relation_id"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'B' THEN {_u32('18')} END").alias("xid"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'B' THEN {_u64('2')} END").alias("final_lsn"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'C' THEN {_u64('3')} END").alias("commit_lsn"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'C' THEN {_u64('11')} END").alias("end_lsn"),
        F.expr(
            f"""CASE WHEN {is_ok} AND _k = 'B' THEN timestamp_micros({_i64('10')} + 946684800000000)
                     WHEN {is_ok} AND _k = 'C' THEN timestamp_micros({_i64('19')} + 946684800000000) END"""
        ).alias("msg_ts"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'C' THEN {_u8('2')} END").alias("commit_flags"),
        F.expr(f"CASE WHEN {is_ok} AND _k IN ('U','D') AND _m6 IN ('K','O') THEN _m6 END").alias("old_kind"),
        F.expr(f"CASE WHEN {is_ok} AND _k IN ('U','D') AND _m6 IN ('K','O') THEN _t1.cols END").alias("old_tuple"),
        F.expr(
            f"""CASE WHEN {is_ok} AND (_k = 'I' OR (_k = 'U' AND _m6 = 'N')) THEN _t1.cols
                     WHEN {is_ok} AND _k = 'U' THEN _t2.cols END"""
        ).alias("new_tuple"),
        F.expr(
            f"""CASE WHEN {is_ok} AND _k = 'T' THEN
                    CASE WHEN {trunc_n} = 0 THEN cast(array() as array<bigint>)
                         ELSE transform(sequence(0, {trunc_n} - 1), j -> {_u32('7 + 4 * j')}) END
                END"""
        ).alias("truncate_ids"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'R' THEN _rel.schema END").alias("rel_schema"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'R' THEN _rel.table END").alias("rel_table"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'R' THEN _rel.identity END").alias("replica_identity"),
        F.expr(f"CASE WHEN {is_ok} AND _k = 'R' THEN _rel.walk.cols END").alias("rel_columns"),
        F.expr(
            """CASE WHEN error IS NULL THEN NULL
                    WHEN error = 'unknown message kind' THEN 'unsupported_message'
                    ELSE 'decode' END"""
        ).alias("error_kind"),
        F.col("error"),
    ]
    # A one-row generator ends the chain: filters on decoded columns stay
    # above it instead of being pushed down with every decode expression
    # copied into them, so each frame is decoded exactly once.
    return s3.select(F.inline(F.array(F.struct(*fields))))


def decoded_view(messages: DataFrame) -> DataFrame:
    """The message columns as published: position, kind, fields, tuples, error kind."""
    return messages.select(
        "source_id", "session_id", "seq", "kind", "relation_id", "xid", "final_lsn",
        "commit_lsn", "end_lsn", "msg_ts", "old_kind", "old_tuple", "new_tuple",
        "truncate_ids", "error_kind",
    )


def frame_errors(messages: DataFrame) -> DataFrame:
    """Every malformed or unsupported frame, once per (source_id, session_id, seq).

    A quarantine list: nothing that fails to decode disappears without a row
    here.  ``kind_byte`` is the first byte as text (null for an empty payload).
    """
    bad = messages.where(F.col("error_kind").isNotNull())
    return bad.select(
        "source_id", "session_id", "seq",
        "kind_byte", "payload_len", "error_kind", "error",
    ).dropDuplicates(["source_id", "session_id", "seq"])
