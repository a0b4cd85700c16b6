"""Versioned table descriptions and naming of positional row images.

A RELATION message describes a table (namespace, name, replica identity and
its columns).  A later description of the same relation id replaces the
earlier one, and descriptions only hold inside the replication session that
announced them.  Rows are named with the version in force at their position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage

SESSION_KEY = ["source_id", "session_id"]
DESCRIPTION = ("schema", "table", "replica_identity", "columns")


def _distinct_messages(messages: DataFrame) -> DataFrame:
    """Valid messages, repeated captures of one frame counted once."""
    return messages.where(F.col("error_kind").isNull()).dropDuplicates(
        ["source_id", "session_id", "seq"]
    )


def relation_history(messages: DataFrame) -> DataFrame:
    """One row per distinct description of a relation within a session.

    Identical resends (a TRUNCATE resends unchanged descriptions) collapse
    into the earlier row.  ``[valid_from_seq, valid_to_seq)`` is where a
    version is in force; ``valid_to_seq`` is null for the last one.  RELATION
    messages are a tiny share of the log, so a window per relation is cheap.
    """
    rel = (
        messages.where((F.col("kind") == "relation") & F.col("error_kind").isNull())
        .select(
            "source_id", "session_id", "seq", "relation_id",
            F.col("rel_schema").alias("schema"),
            F.col("rel_table").alias("table"),
            "replica_identity",
            F.col("rel_columns").alias("columns"),
        )
        .dropDuplicates(["source_id", "session_id", "seq"])
    )
    key = SESSION_KEY + ["relation_id"]
    w = Window.partitionBy(*key).orderBy("seq")
    desc = F.struct("schema", "table", "replica_identity", "columns")
    changed = rel.withColumn("_prev", F.lag(desc).over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != desc)
    )
    return changed.select(
        "source_id", "session_id", "relation_id", "schema", "table", "replica_identity", "columns",
        F.col("seq").alias("valid_from_seq"),
        F.lead("seq").over(w).alias("valid_to_seq"),
    )


def numbered_descriptions(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history with ``described`` and ``n_columns`` for its descriptions, and the different descriptions by that number.

    Every session describes its tables anew, so the history grows with the log; the descriptions hardly do.
    """
    content = F.struct(*DESCRIPTION)
    history = cut_lineage(history)
    different = cut_lineage(history.select(content.alias("content")).distinct().withColumn("described", F.monotonically_increasing_id()))
    slim = history.join(different, content == F.col("content")).withColumn("n_columns", F.size("columns")).drop("content", *DESCRIPTION)
    return slim, different.select("described", "content.*")


def relation_asof(events: DataFrame, history: DataFrame, adds: Sequence[str] = DESCRIPTION) -> DataFrame:
    """Attach the relation version in force at each event's ``seq`` (same session only).

    Adds ``schema``, ``table``, ``replica_identity``, ``columns`` (null when
    the relation was never announced), or the columns ``adds`` of the history.  The history holds one row per
    schema version per session, so the join is an equi join on
    (source, session, relation id) with a range condition; adaptive query
    execution broadcasts the history when its measured size is small and
    keeps a sort-merge join otherwise.
    """
    h = history.select(
        F.col("source_id").alias("_h_source"),
        F.col("session_id").alias("_h_session"),
        F.col("relation_id").alias("_h_rel"),
        *adds, "valid_from_seq", "valid_to_seq",
    )
    cond = (
        (F.col("source_id") == F.col("_h_source"))
        & (F.col("session_id") == F.col("_h_session"))
        & (F.col("relation_id") == F.col("_h_rel"))
        & (F.col("seq") > F.col("valid_from_seq"))
        & (F.col("valid_to_seq").isNull() | (F.col("seq") < F.col("valid_to_seq")))
    )
    return events.join(h, cond, "left").drop("_h_source", "_h_session", "_h_rel")


def name_full_row(columns: Column, tup: Column) -> Column:
    """Positional tuple -> map name -> text; ``n`` gives a real null, ``u`` is left out."""
    z = F.zip_with(columns, tup, lambda c, t: F.struct(c["name"].alias("k"), t["tag"].alias("g"), t["val"].alias("v")))
    kept = F.filter(z, lambda e: e["g"] != F.lit("u"))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))


def name_key_row(columns: Column, tup: Column) -> Column:
    """Key-only tuple -> map of the columns that were sent; ``n`` means "not sent" here."""
    z = F.zip_with(columns, tup, lambda c, t: F.struct(c["name"].alias("k"), t["tag"].alias("g"), t["val"].alias("v")))
    kept = F.filter(z, lambda e: e["g"] == F.lit("t"))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))


def unchanged_names(columns: Column, tup: Column) -> Column:
    """Names of columns sent with tag ``u`` (unchanged out-of-line value)."""
    z = F.zip_with(columns, tup, lambda c, t: F.struct(c["name"].alias("k"), t["tag"].alias("g")))
    return F.transform(F.filter(z, lambda e: e["g"] == F.lit("u")), lambda e: e["k"])


def schema_drift(history: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between consecutive versions of a relation.

    Versions of one relation id are compared across sessions too, ordered by
    (session_id, valid_from_seq); identical consecutive versions give no row.
    """
    key = ["source_id", "relation_id"]
    w = Window.partitionBy(*key).orderBy("session_id", "valid_from_seq")
    v = history.withColumn("_prev", F.lag("columns").over(w)).where(F.col("_prev").isNotNull())
    v = v.where(F.col("_prev") != F.col("columns"))
    new_cols = v.select(
        *key, "table", F.col("session_id").alias("at_session"), F.col("valid_from_seq").alias("at_seq"),
        F.explode("columns").alias("c"),
    ).select(
        *key, "table", "at_session", "at_seq",
        F.col("c.name").alias("column_name"),
        F.col("c.type_oid").alias("new_type_oid"),
        F.col("c.atttypmod").alias("new_typmod"),
    )
    old_cols = v.select(
        *key, F.col("session_id").alias("at_session"), F.col("valid_from_seq").alias("at_seq"),
        F.explode("_prev").alias("c"),
    ).select(
        *key, "at_session", "at_seq",
        F.col("c.name").alias("column_name"),
        F.col("c.type_oid").alias("old_type_oid"),
        F.col("c.atttypmod").alias("old_typmod"),
    )
    tables = v.select(*key, F.col("session_id").alias("at_session"), F.col("valid_from_seq").alias("at_seq"), "table")
    both = new_cols.drop("table").join(old_cols, on=key + ["at_session", "at_seq", "column_name"], how="full")
    both = both.join(tables, on=key + ["at_session", "at_seq"], how="left")
    change = (
        F.when(F.col("old_type_oid").isNull() & F.col("old_typmod").isNull(), F.lit("added"))
        .when(F.col("new_type_oid").isNull() & F.col("new_typmod").isNull(), F.lit("dropped"))
        .when(
            ~F.col("old_type_oid").eqNullSafe(F.col("new_type_oid"))
            | ~F.col("old_typmod").eqNullSafe(F.col("new_typmod")),
            F.lit("retyped"),
        )
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "source_id", "relation_id", "table", "column_name", "change",
        "old_type_oid", "new_type_oid", "at_session", "at_seq",
    )
