"""Profiles of the decoded log: message mix, transactions, tables, rates and lag.

All of these are grouped aggregates with partial aggregation before the
shuffle, so a busy source or table is combined map-side instead of landing
whole in one task.  Times are bucketed on epoch microseconds, which keeps
hours and days in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.carry import last_marker_before, running_total

EVENT_KEY = ["source_id", "lsn", "event_index"]
TX_KEY = ["source_id", "commit_lsn"]
HOUR_MICROS = 3_600_000_000
DAY_SECONDS = 86_400


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(DAY_SECONDS)).cast("int"))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def message_profile(messages: DataFrame) -> DataFrame:
    """Per (source_id, kind): message count, payload size range, tuple tags, old-image kinds."""
    ok = messages.where(F.col("error_kind").isNull()).dropDuplicates(["source_id", "session_id", "seq"])
    entries = F.concat(
        F.coalesce("old_tuple", F.array().cast("array<struct<tag:string,val:string>>")),
        F.coalesce("new_tuple", F.array().cast("array<struct<tag:string,val:string>>")),
    )

    def tags(t: str) -> Column:
        return F.size(F.filter(entries, lambda e: e["tag"] == F.lit(t)))

    per_msg = ok.select(
        "source_id", "kind", "payload_len", "old_kind",
        tags("t").alias("_t"), tags("n").alias("_n"), tags("u").alias("_u"),
    )
    return per_msg.groupBy("source_id", "kind").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("payload_len").alias("min_bytes"),
        F.max("payload_len").alias("max_bytes"),
        F.sum("_t").cast("bigint").alias("n_text"),
        F.sum("_n").cast("bigint").alias("n_null"),
        F.sum("_u").cast("bigint").alias("n_unchanged"),
        _count_if(F.col("old_kind") == "K").alias("n_old_key"),
        _count_if(F.col("old_kind") == "O").alias("n_old_full"),
    )


def transaction_summary(changes: DataFrame) -> DataFrame:
    """One row per committed transaction (source_id, commit_lsn), redeliveries counted once."""
    ev = changes.dropDuplicates(EVENT_KEY)
    op = F.col("operation")
    return ev.groupBy(*TX_KEY).agg(
        F.max("transaction_id").alias("transaction_id"),
        F.max("end_lsn").alias("end_lsn"),
        F.max("commit_timestamp").alias("commit_timestamp"),
        F.count(F.lit(1)).alias("n_events"),
        _count_if(op == "insert").alias("n_insert"),
        _count_if(op == "update").alias("n_update"),
        _count_if(op == "delete").alias("n_delete"),
        _count_if(op == "truncate").alias("n_truncate"),
        F.array_sort(F.collect_set(F.concat_ws(".", "schema", "table"))).alias("tables"),
    )


def lsn_order_audit(changes: DataFrame, shard_width: int = 1 << 30) -> DataFrame:
    """Per committed transaction: monotone positions, distinct positions, overlap with the previous commit.

    The previous transaction of a source (in commit_lsn order) comes from the
    sharded carry, so a source with billions of transactions is not one task.
    """
    ev = changes.dropDuplicates(EVENT_KEY)
    w = Window.partitionBy(*TX_KEY).orderBy("event_index")
    steps = ev.withColumn("_down", F.col("lsn") < F.lag("lsn").over(w))
    per_tx = steps.groupBy(*TX_KEY).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("lsn").alias("n_distinct_lsn"),
        (~F.coalesce(F.max(F.col("_down").cast("int")) == 1, F.lit(False))).alias("monotone"),
        F.min("lsn").alias("_min_lsn"),
    )
    prev = last_marker_before(
        per_tx.withColumn("_c", F.col("commit_lsn")), ["source_id"], ["commit_lsn"], "_c", "_prev_commit",
        shard_width=shard_width,
    )
    return prev.select(
        *TX_KEY, "n_events", "n_distinct_lsn", "monotone",
        F.coalesce(F.col("_min_lsn") < F.col("_prev_commit"), F.lit(False)).alias("below_prev_commit"),
    )


def shared_lsn_groups(changes: DataFrame) -> DataFrame:
    """Positions (source_id, lsn) that produced more than one change event."""
    ev = changes.dropDuplicates(EVENT_KEY)
    return (
        ev.groupBy("source_id", "lsn")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.array_sort(F.collect_set("operation")).alias("operations"),
            F.max("commit_lsn").alias("commit_lsn"),
        )
        .where(F.col("n_events") > 1)
    )


def latest_relations(history: DataFrame) -> DataFrame:
    """Latest description per (source_id, schema, table), by (session_id, valid_from_seq)."""
    latest = history.groupBy("source_id", "schema", "table").agg(
        F.max_by(F.struct("replica_identity", "columns"), F.struct("session_id", "valid_from_seq")).alias("_r")
    )
    return latest.select(
        "source_id", "schema", "table",
        F.col("_r.replica_identity").alias("replica_identity"),
        F.col("_r.columns").alias("columns"),
    )


def replica_identity_profile(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Per captured table: identity setting, key columns and old-image kinds of updates and deletes."""
    ev = changes.dropDuplicates(EVENT_KEY)
    op, bk = F.col("operation"), F.col("before_kind")
    counts = ev.groupBy("source_id", "schema", "table").agg(
        _count_if((op == "update") & (bk == "full")).alias("n_update_full"),
        _count_if((op == "update") & (bk == "key")).alias("n_update_key"),
        _count_if((op == "update") & bk.isNull()).alias("n_update_none"),
        _count_if((op == "delete") & (bk == "full")).alias("n_delete_full"),
        _count_if((op == "delete") & (bk == "key")).alias("n_delete_key"),
    )
    rel = latest_relations(history)
    return counts.join(rel, ["source_id", "schema", "table"], "inner").select(
        "source_id", "schema", "table", "replica_identity",
        F.transform(F.filter("columns", lambda c: c["is_key"]), lambda c: c["name"]).alias("key_columns"),
        "n_update_full", "n_update_key", "n_update_none", "n_delete_full", "n_delete_key",
    )


def table_change_rates(events: DataFrame) -> DataFrame:
    """Hourly operation counts per (schema, table) across sources."""
    op = F.col("operation")
    return events.groupBy("schema", "table", utc_hour("commit_timestamp").alias("hour")).agg(
        _count_if(op == "insert").alias("n_insert"),
        _count_if(op == "update").alias("n_update"),
        _count_if(op == "delete").alias("n_delete"),
        _count_if(op == "truncate").alias("n_truncate"),
        F.count_distinct("source_id").alias("n_sources"),
    )


def _row_events(changes: DataFrame) -> DataFrame:
    ev = changes.where(F.col("operation") != "truncate")
    rid = F.coalesce(F.element_at("after", F.lit("id")), F.element_at("before", F.lit("id")))
    return ev.withColumn("row_id", rid).where(F.col("row_id").isNotNull())


def hot_keys_top(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most changed rows per (source_id, schema, table), ties broken by row_id.

    Counts are a partial aggregate; the rank filter becomes a per-partition
    group limit before the shuffle, so only ``k`` candidates per table and
    partition travel.
    """
    ev = _row_events(changes.dropDuplicates(EVENT_KEY))
    counts = ev.groupBy("source_id", "schema", "table", "row_id").agg(F.count(F.lit(1)).alias("n_changes"))
    w = Window.partitionBy("source_id", "schema", "table").orderBy(F.desc("n_changes"), F.asc("row_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("source_id", "schema", "table", "rank", "row_id", "n_changes")


def distinct_keys_approx(changes: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct rows touched per (source_id, schema, table, UTC day).

    An HLL sketch per group (relative standard error about 1.6% at
    ``lg_k`` 12); sketches merge across partitions, and small groups stay in
    the sketch's exact list mode.
    """
    ev = _row_events(changes)
    return ev.groupBy("source_id", "schema", "table", utc_day("commit_timestamp").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("row_id", lg_k)).alias("approx_rows")
    )


def transaction_size_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 (rank error at most 1/accuracy of the count) and exact max of transaction sizes."""
    q = F.percentile_approx("n_events", [0.5, 0.9, 0.99], accuracy)
    return summary.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_transactions"), q.alias("_q"), F.max("n_events").alias("max")
    ).select(
        "source_id", "n_transactions",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint").alias("max"),
    )


def throughput_windows(changes_ext: DataFrame, window_s: int = 10) -> DataFrame:
    """Events per source: best sliding window, peak second and end to end.

    Events are timed by the receive time of their first delivered COMMIT.
    Per-second counts are a small table; each second adds its count to the
    ``window_s`` windows (sliding by one second, epoch aligned) that hold it.
    """
    ev = changes_ext.groupBy(*EVENT_KEY).agg(F.min("commit_recv_ts").alias("t"))
    sec = ev.select("source_id", F.floor(F.unix_micros("t") / F.lit(1_000_000)).alias("s"), "t")
    per_sec = sec.groupBy("source_id", "s").agg(F.count(F.lit(1)).alias("c"))
    wins = per_sec.select(
        "source_id", "c", F.explode(F.sequence(F.col("s") - F.lit(window_s - 1), F.col("s"))).alias("w")
    ).groupBy("source_id", "w").agg(F.sum("c").alias("c"))
    best = wins.groupBy("source_id").agg((F.max("c") / F.lit(float(window_s))).alias("best_10s"))
    peak = per_sec.groupBy("source_id").agg(F.max("c").cast("double").alias("peak_1s"))
    tot = sec.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        ((F.unix_micros(F.max("t")) - F.unix_micros(F.min("t"))) / F.lit(1e6)).alias("_span"),
    )
    return tot.join(best, "source_id").join(peak, "source_id").select(
        "source_id", "n_events", "best_10s", "peak_1s",
        F.when(F.col("_span") > 0, F.col("n_events") / F.col("_span")).alias("end_to_end"),
    )


def nearest_rank(
    values: DataFrame, group: list[str], value: str, quantiles: dict[str, float], shard_width: int = 100_000
) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest value with at least that share at or below it.

    ``value`` must be integral.  Values are first counted per (group, value)
    with partial aggregation; the running count over the distinct values is
    the sharded running total (value ranges of ``shard_width`` per task), and
    the group size a grouped sum, so a busy group is never one task.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(counts, group, [value], "_c", "_cum", how="sum", shard_width=shard_width)
    sizes = counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
    cum = cum.join(sizes, group)
    aggs = [F.sum("_c").alias("n"), F.max(value).alias(f"max_{value}")]
    for name, q in quantiles.items():
        target = F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def replication_lag(messages: DataFrame) -> DataFrame:
    """Per (source_id, UTC hour of receipt): commit-to-capture delay percentiles in ms."""
    commits = (
        messages.where((F.col("kind") == "commit") & F.col("error_kind").isNull())
        .dropDuplicates(["source_id", "session_id", "seq"])
        .select(
            "source_id",
            utc_hour("recv_ts").alias("hour"),
            (F.unix_micros("recv_ts") - F.unix_micros("msg_ts")).alias("lag_us"),
        )
    )
    q = nearest_rank(commits, ["source_id", "hour"], "lag_us", {"p50": 0.5, "p95": 0.95})
    return q.select(
        "source_id", "hour", F.col("n").cast("bigint").alias("n"),
        *[(F.col(c) / F.lit(1000.0)).alias(out) for c, out in (("p50", "p50_ms"), ("p95", "p95_ms"), ("max_lag_us", "max_ms"))],
    )


def column_state(changes_ext: DataFrame) -> DataFrame:
    """Per insert/update and relation column: value, null, unchanged or absent."""
    from slotwise.functions.scalars import column_state as state_of

    ev = changes_ext.where(F.col("operation").isin("insert", "update"))
    per_col = ev.select(
        "source_id", "session_id", "lsn", "event_index", "after", "unchanged_columns",
        F.explode("column_names").alias("column_name"),
    )
    return per_col.select(
        "source_id", "session_id", "lsn", "event_index", "column_name",
        state_of("after", "unchanged_columns", "column_name").alias("state"),
    )
