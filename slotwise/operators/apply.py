"""Applying a change log: truncates, key moves, unsent values and current state.

Events are ordered within a source by ``(commit_lsn, event_index)``: whole
transactions in commit order, changes in their order inside a transaction.
A row's identity is (source_id, schema, table, id) with ``id`` taken from the
new image, else the old one.

Three meanings of "no value" are kept apart throughout: a real NULL (key
present, value null), a value not resent because it did not change (name in
``unchanged_columns``) and no information (key absent).  A carried value is
looked up with the sharded as-of carry, per row identity, row life and
column, so a hot row never sits in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.carry import DEFAULT_SHARD_WIDTH, cut_lineage, last_marker_before

EVENT_KEY = ["source_id", "lsn", "event_index"]
TABLE_KEY = ["source_id", "schema", "table"]
IDENTITY = ["source_id", "schema", "table", "row_id"]
ORDER = ["commit_lsn", "event_index"]


def _no_order() -> Column:
    """An order before every event."""
    return F.struct(F.lit(-1).cast("bigint").alias("commit_lsn"), F.lit(-1).cast("bigint").alias("event_index"))


def _order() -> Column:
    return F.struct(F.col("commit_lsn").alias("commit_lsn"), F.col("event_index").alias("event_index"))


def row_id(after: str = "after", before: str = "before") -> Column:
    """Text of column ``id`` from the new image, else from the old one."""
    return F.coalesce(F.element_at(F.col(after), F.lit("id")), F.element_at(F.col(before), F.lit("id")))


def last_truncates(events: DataFrame) -> DataFrame:
    """Per (source_id, schema, table): order of the last truncate."""
    return (
        events.where(F.col("operation") == "truncate")
        .groupBy(*TABLE_KEY)
        .agg(F.max(_order()).alias("_last_trunc"))
    )


def apply_truncates(events: DataFrame) -> DataFrame:
    """Drop every change of a table ordered before that table's last truncate.

    Non-truncate events after it and all events of never-truncated tables
    remain.  No row matching; the per-table maximum is a small aggregate
    joined back (broadcast by adaptive execution when it is small).
    """
    lt = last_truncates(events)
    e = events.where(F.col("operation") != "truncate").join(lt, TABLE_KEY, "left")
    return e.where(F.col("_last_trunc").isNull() | (_order() > F.col("_last_trunc"))).drop("_last_trunc")


def moves_key(before_kind: str = "before_kind") -> Column:
    """An update moves its row key: a key-only old image, or a full one with another id."""
    b_id = F.element_at(F.col("before"), F.lit("id"))
    a_id = F.element_at(F.col("after"), F.lit("id"))
    return (F.col("operation") == "update") & (
        (F.col(before_kind) == "key")
        | ((F.col(before_kind) == "full") & ~b_id.eqNullSafe(a_id))
    )


def split_key_change(events: DataFrame) -> DataFrame:
    """Key-moving updates become a delete of the old key then an insert of the new one.

    ``part`` 0 is the delete (or the only row), 1 the insert; the insert
    carries ``moved_from``.  Other events pass with their own operation.
    """
    b_id = F.element_at(F.col("before"), F.lit("id"))
    a_id = F.element_at(F.col("after"), F.lit("id"))
    moved = moves_key()
    parts = F.when(
        moved,
        F.array(
            F.struct(F.lit(0).alias("part"), F.lit("delete").alias("op"), b_id.alias("row_id"),
                     F.lit(None).cast("string").alias("moved_from")),
            F.struct(F.lit(1).alias("part"), F.lit("insert").alias("op"), a_id.alias("row_id"),
                     b_id.alias("moved_from")),
        ),
    ).otherwise(
        F.array(
            F.struct(F.lit(0).alias("part"), F.col("operation").alias("op"), F.coalesce(a_id, b_id).alias("row_id"),
                     F.lit(None).cast("string").alias("moved_from")),
        )
    )
    keep = [c for c in events.columns if c not in ("part", "op", "row_id", "moved_from")]
    return events.select(*keep, F.inline(parts))


def identity_roles(events: DataFrame) -> DataFrame:
    """What each event does to each row identity it touches.

    ``insert`` (starts a row life), ``upsert`` (an update's new image),
    ``end`` (a delete, or an update moving the id away).  Truncates touch no
    single identity; they are handled per table.
    """
    b_id = F.element_at(F.col("before"), F.lit("id"))
    a_id = F.element_at(F.col("after"), F.lit("id"))
    op = F.col("operation")
    roles = (
        F.when(op == "insert", F.array(F.struct(a_id.alias("row_id"), F.lit("insert").alias("role"))))
        .when(
            op == "update",
            F.when(
                b_id.isNotNull() & ~b_id.eqNullSafe(a_id),
                F.array(
                    F.struct(b_id.alias("row_id"), F.lit("end").alias("role")),
                    F.struct(a_id.alias("row_id"), F.lit("upsert").alias("role")),
                ),
            ).otherwise(F.array(F.struct(a_id.alias("row_id"), F.lit("upsert").alias("role")))),
        )
        .when(op == "delete", F.array(F.struct(b_id.alias("row_id"), F.lit("end").alias("role"))))
    )
    r = events.select("*", F.explode_outer(roles).alias("_r")).where(F.col("_r").isNotNull())
    return r.select(*[c for c in events.columns], F.col("_r.row_id").alias("row_id"),
                    F.col("_r.role").alias("role")).where(F.col("row_id").isNotNull())


def _with_lives(roles: DataFrame, truncates: DataFrame, shard_width: int) -> DataFrame:
    """Identity role rows with ``life``: the order of the event that started their row life.

    A life starts at an insert and ends at a delete, a move of the id away or
    a truncate of the table; the next life starts right after.
    """
    t = last_marker_before(
        roles.unionByName(truncates.select(*TABLE_KEY, *ORDER, _order().alias("_tm")), allowMissingColumns=True),
        TABLE_KEY, ORDER, "_tm", "_trunc_before", shard_width=shard_width,
    ).drop("_tm")
    roles = cut_lineage(t.where(F.col("role").isNotNull()))
    boundary = F.when(F.col("role").isin("insert", "end"), F.struct(_order().alias("o"), F.col("role").alias("r")))
    roles = last_marker_before(
        roles.withColumn("_bm", boundary), IDENTITY, ORDER, "_bm", "_last_b",
        shard_width=shard_width, inclusive=True,
    ).drop("_bm")
    # An end closes its own life: rows after it start from it; the end row
    # itself still belongs to the life it closes (only matters for images).
    id_start = F.when(F.col("_last_b.r") == "insert", F.col("_last_b.o")).when(
        F.col("_last_b.r") == "end", F.col("_last_b.o")
    )
    life = F.greatest(F.coalesce(id_start, _no_order()), F.coalesce(F.col("_trunc_before"), _no_order()))
    return cut_lineage(roles.withColumn("life", life).drop("_last_b", "_trunc_before"))


def _carried_values(events: DataFrame, unsent: DataFrame, shard_width: int) -> DataFrame:
    """Per event of ``unsent``: ``_fill``, the values its unsent columns last had in the row life, and ``_missing``, those without any.

    Only rows that have such an event are followed, and of those only the names of the columns that each event sent.  The
    values are moved once, from the events that turn out to have them.
    """
    base = [*IDENTITY, "life", *ORDER, "lsn"]
    followed = cut_lineage(unsent.select(*IDENTITY).distinct())
    roles = identity_roles(events).select(*IDENTITY, *ORDER, "lsn", "role", F.map_keys("after").alias("sent"), "after", "unchanged_columns")
    roles = cut_lineage(roles.join(followed, IDENTITY, "left_semi"))
    lived = _with_lives(roles.drop("after"), events.where(F.col("operation") == "truncate"), shard_width).where(F.col("role").isin("insert", "upsert"))

    sender = F.struct(F.col("lsn").alias("lsn"), F.col("event_index").alias("event_index"))
    candidates = lived.select(*base, F.explode("unchanged_columns").alias("c")).withColumn("_vm", F.lit(None).cast("struct<lsn:bigint,event_index:bigint>"))
    values = lived.select(*base, F.explode("sent").alias("c")).join(
        candidates.select(*TABLE_KEY, "c").distinct(), [*TABLE_KEY, "c"], "left_semi"
    ).select(*base, "c", sender.alias("_vm"))
    found = last_marker_before(
        cut_lineage(candidates.unionByName(values)), [*IDENTITY, "life", "c"], ORDER, "_vm", "_sender", shard_width=shard_width
    ).where(F.col("_vm").isNull()).select(*EVENT_KEY, "c", "_sender")
    images = roles.where(F.col("role").isin("insert", "upsert")).select("source_id", sender.alias("_sender"), "after")
    return found.join(images, ["source_id", "_sender"], "left").groupBy(*EVENT_KEY).agg(
        F.collect_list(F.when(F.col("_sender").isNotNull(), F.struct(F.col("c"), F.element_at("after", F.col("c")).alias("v")))).alias("_fill"),
        F.collect_list(F.when(F.col("_sender").isNull(), F.col("c"))).alias("_missing"),
    )


def carry_unchanged(events: DataFrame, shard_width: int = DEFAULT_SHARD_WIDTH) -> DataFrame:
    """Fill unsent columns of inserts and updates from the same row life.

    For each insert/update: ``filled_after`` is ``after`` plus, for every
    name in ``unchanged_columns``, the value that column last had in an
    earlier image of the same life (a real NULL is kept as NULL).  Names with
    no earlier value in the life are listed in ``carried_missing`` and stay
    absent.  Events must be deduplicated on (source_id, lsn, event_index).

    Images that were sent whole pass as they are, without being moved.
    """
    events = cut_lineage(events)
    none = F.array().cast("array<string>")
    images = events.where(F.col("operation").isin("insert", "update")).withColumns({
        "row_id": F.element_at("after", F.lit("id")), "role": F.when(F.col("operation") == "insert", "insert").otherwise("upsert"),
        "unchanged_columns": F.coalesce("unchanged_columns", none),
    }).where(F.col("row_id").isNotNull())
    unsent = images.where(F.size("unchanged_columns") > 0)
    filled = unsent.join(cut_lineage(_carried_values(events, unsent, shard_width)), EVENT_KEY, "left")
    after = F.when(F.col("_fill").isNull() | (F.size("_fill") == 0), F.col("after")).otherwise(
        F.map_concat(F.col("after"), F.map_from_entries(F.col("_fill")))
    )
    filled = filled.withColumns({"filled_after": after, "carried_missing": F.coalesce("_missing", none)}).drop("_fill", "_missing")
    whole = images.where(F.size("unchanged_columns") == 0).withColumns({"filled_after": F.col("after"), "carried_missing": none})
    return whole.unionByName(filled)


def current_state(events: DataFrame, shard_width: int = DEFAULT_SHARD_WIDTH) -> DataFrame:
    """Latest live row per identity.

    A row survives when its last insert/update comes after its last delete,
    after its id last moved away and after the last truncate of its table.
    ``row`` is that image with unsent values carried; ``commit_lsn`` and
    ``event_index`` are those of the last change.  Grouped aggregates only
    (partial aggregation handles hot rows); truncates are one row per table.
    """
    events = cut_lineage(events)
    filled = carry_unchanged(events, shard_width).select(
        *IDENTITY, "commit_lsn", "event_index", F.col("filled_after").alias("row")
    )
    last_up = filled.groupBy(*IDENTITY).agg(
        F.max_by(F.struct("commit_lsn", "event_index", "row"), _order()).alias("_u")
    )
    ends = identity_roles(events).where(F.col("role") == "end").groupBy(*IDENTITY).agg(
        F.max(_order()).alias("_last_end")
    )
    lt = last_truncates(events)
    s = last_up.join(ends, IDENTITY, "left").join(lt, TABLE_KEY, "left")
    u_order = F.struct(F.col("_u.commit_lsn").alias("commit_lsn"), F.col("_u.event_index").alias("event_index"))
    alive = (F.col("_last_end").isNull() | (u_order > F.col("_last_end"))) & (
        F.col("_last_trunc").isNull() | (u_order > F.col("_last_trunc"))
    )
    return s.where(alive).select(
        *IDENTITY, F.col("_u.row").alias("row"),
        F.col("_u.commit_lsn").alias("commit_lsn"), F.col("_u.event_index").alias("event_index"),
    )


def point_in_time_state(events: DataFrame, as_of, shard_width: int = DEFAULT_SHARD_WIDTH) -> DataFrame:
    """Current state over the events committed at or before ``as_of``; whole transactions only."""
    return current_state(events.where(F.col("commit_timestamp") <= F.lit(as_of)), shard_width)


def _reverse_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_rc", -F.col("commit_lsn")).withColumn("_ri", -F.col("event_index"))


def row_history(events: DataFrame, shard_width: int = DEFAULT_SHARD_WIDTH) -> DataFrame:
    """Validity intervals of every row version.

    One row per insert/update of an identity with the image (unsent values
    carried), valid from its commit time until the next change of the
    identity (update, delete, move away) or the next truncate of its table,
    whichever is first; open-ended versions have null ``valid_to``.
    """
    events = cut_lineage(events)
    filled = carry_unchanged(events, shard_width).select(
        *IDENTITY, "commit_lsn", "event_index", "commit_timestamp", F.col("filled_after").alias("row"), "role"
    )
    roles = identity_roles(events).select(*IDENTITY, "commit_lsn", "event_index", "commit_timestamp", "role")
    nxt_marker = F.struct(_order().alias("o"), F.col("commit_timestamp").alias("ts"))
    rev = _reverse_order(roles.withColumn("_nm", nxt_marker))
    nxt = last_marker_before(rev, IDENTITY, ["_rc", "_ri"], "_nm", "_next", shard_width=shard_width).select(
        *IDENTITY, "commit_lsn", "event_index", "_next"
    )
    trunc_src = events.select(*TABLE_KEY, "commit_lsn", "event_index", "commit_timestamp", "operation")
    trunc_src = _reverse_order(
        trunc_src.withColumn("_tm", F.when(F.col("operation") == "truncate", nxt_marker))
    )
    nt = last_marker_before(trunc_src, TABLE_KEY, ["_rc", "_ri"], "_tm", "_next_trunc", shard_width=shard_width)
    nt = nt.where(F.col("operation") != "truncate").select(*TABLE_KEY, "commit_lsn", "event_index", "_next_trunc")
    v = filled.join(nxt, IDENTITY + ["commit_lsn", "event_index"], "left").join(
        nt, TABLE_KEY + ["commit_lsn", "event_index"], "left"
    )
    first_end = F.when(
        F.col("_next").isNull(), F.col("_next_trunc")
    ).when(F.col("_next_trunc").isNull(), F.col("_next")).when(
        F.col("_next_trunc.o") < F.col("_next.o"), F.col("_next_trunc")
    ).otherwise(F.col("_next"))
    return v.withColumn("_end", first_end).select(
        *IDENTITY,
        F.col("commit_lsn").alias("from_lsn"),
        F.col("event_index").alias("from_index"),
        "row",
        F.col("commit_timestamp").alias("valid_from"),
        F.col("_end.ts").alias("valid_to"),
        F.col("_end.o.commit_lsn").alias("to_lsn"),
    )


def fill_from_before(changes: DataFrame) -> DataFrame:
    """Stateless fill of an update's unsent columns from its own full old image."""
    is_full_update = (F.col("operation") == "update") & (F.col("before_kind") == "full")
    unchanged = F.coalesce(F.col("unchanged_columns"), F.array().cast("array<string>"))
    from_before = F.map_filter(F.col("before"), lambda k, v: F.array_contains(unchanged, k))
    filled = F.when(is_full_update & (F.size(unchanged) > 0), F.map_concat(F.col("after"), from_before)).otherwise(
        F.col("after")
    )
    missing = F.when(
        is_full_update, F.filter(unchanged, lambda c: ~F.map_contains_key(F.col("before"), c))
    ).otherwise(unchanged)
    return changes.withColumn("filled_after", filled).withColumn("still_missing", missing)


def changed_columns(changes: DataFrame) -> DataFrame:
    """Sorted names whose value differs between the full old and the new image of an update."""
    upd = changes.where((F.col("operation") == "update") & (F.col("before_kind") == "full"))
    changed = F.array_sort(
        F.filter(
            F.map_keys("after"),
            lambda k: ~F.element_at(F.col("after"), k).eqNullSafe(F.element_at(F.col("before"), k)),
        )
    )
    return upd.withColumn("changed", changed)


def key_move_chains(moves: DataFrame, current: DataFrame) -> DataFrame:
    """For each current row, the key it was first inserted under, following key moves back.

    ``moves``: rows with (source_id, table, row_id, moved_from, commit_lsn,
    event_index), one per key-moving update.  Walking back from a key, the
    move that created it is the latest move into it; the walk stops at a key
    with no incoming move, or at a key seen before on the walk (a reused
    key), which becomes the origin.
    Each round is one join; rounds repeat until no walk advances, and take along only the walks that do.
    """
    current = current.select("source_id", "table", "row_id")
    latest = moves.groupBy("source_id", "table", F.col("row_id").alias("_at")).agg(F.max_by("moved_from", _order()).alias("_src"))
    latest = cut_lineage(latest)
    active = current.distinct().select(
        "source_id", "table", "row_id",
        F.col("row_id").alias("_at"),
        F.lit(0).cast("bigint").alias("hops"),
        F.array(F.col("row_id")).alias("_seen"),
    )
    arrived = []
    while True:
        moved = F.col("_src").isNotNull()
        advanced = cut_lineage(active.join(latest, ["source_id", "table", "_at"], "left").select(
            "source_id", "table", "row_id",
            F.coalesce("_src", "_at").alias("_at"),
            F.when(moved, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(moved, F.array_append("_seen", F.col("_src"))).otherwise(F.col("_seen")).alias("_seen"),
            (~moved | F.coalesce(F.array_contains("_seen", F.col("_src")), F.lit(False))).alias("_done"),
        ))
        arrived.append(advanced.where("_done").select("source_id", "table", "row_id", F.col("_at").alias("origin_id"), "hops"))
        active = advanced.where("not _done").drop("_done")
        if active.isEmpty():
            return reduce(DataFrame.unionByName, arrived)
