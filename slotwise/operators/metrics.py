"""Per-source counters, ten-second reports and alerts.

Reports are laid on a grid of ticks every ten seconds aligned to the Unix
epoch.  Contributions are first aggregated per (source, tick) and only then
accumulated along the tick grid, so the running sums walk ticks (a week is
about 60,000 per source), not frames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.carry import last_marker_before
from slotwise.operators.sessions import outcome

TICK_MICROS = 10_000_000
TIME_SHARD = 3_600_000_000
ALERT_TICKS = 6


def _tick_after(ts: Column) -> Column:
    """Micros of the first tick strictly after ``ts``."""
    return (F.floor(F.unix_micros(ts) / F.lit(TICK_MICROS)) + 1) * F.lit(TICK_MICROS)


def _tick_at_or_after(us: Column) -> Column:
    return F.ceil(us / F.lit(TICK_MICROS)) * F.lit(TICK_MICROS)


def _tick_at_or_before(us: Column) -> Column:
    return F.floor(us / F.lit(TICK_MICROS)) * F.lit(TICK_MICROS)


def tick_grid(spans: DataFrame, key: str, first_us: str, last_us: str) -> DataFrame:
    """One row per (key, tick) for ticks from ``first_us`` to ``last_us`` (micros, both on the grid)."""
    return spans.where(F.col(first_us) <= F.col(last_us)).select(
        key, F.explode(F.sequence(F.col(first_us), F.col(last_us), F.lit(TICK_MICROS))).alias("_tick_us")
    )


def distinct_frames(frames: DataFrame) -> DataFrame:
    """Keys, receive time, end position and size (``bytes``) of every frame, copies counted once; payloads are not moved.

    Decoded messages know the size of their payload, so they do as well.
    """
    size = F.col("payload_len") if "payload_len" in frames.columns else F.length("payload").cast("bigint")
    sizes = frames.select("source_id", "session_id", "seq", "recv_ts", "wal_end", size.alias("bytes"))
    return sizes.dropDuplicates(["source_id", "session_id", "seq"])


def counters(
    frames: DataFrame, changes: DataFrame, seq_msgs: DataFrame, attempts: DataFrame, marks: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Per frame source: events, transactions, bytes, reconnects, recoverable errors, positions."""
    from slotwise.operators.transactions import committed_transactions

    fr = distinct_frames(frames).groupBy("source_id").agg(
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("wal_end").alias("last_received"),
    )
    ev = changes.groupBy("source_id").agg(F.count(F.lit(1)).alias("events"))
    tx = committed_transactions(seq_msgs).groupBy("source_id").agg(F.count(F.lit(1)).alias("transactions"))
    o = outcome("message")
    per_slot = attempts.groupBy("slot_name").agg(
        F.sum(F.when(o == "started", 1).otherwise(0)).alias("_started"),
        F.sum(F.when(o.isin("transport", "busy"), 1).otherwise(0)).alias("_recoverable"),
    )
    slots = sources.select("source_id", "slot_name").join(per_slot, "slot_name", "left")
    acked = marks.where(F.col("kind") == "acked").groupBy("source_id").agg(F.max("lsn").alias("last_acked"))
    zero = F.lit(0).cast("bigint")
    j = fr.join(ev, "source_id", "left").join(tx, "source_id", "left").join(slots, "source_id", "left").join(
        acked, "source_id", "left"
    )
    return j.select(
        "source_id",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("transactions", zero).alias("transactions"),
        "bytes",
        F.greatest(F.coalesce(F.col("_started"), zero) - 1, zero).cast("bigint").alias("reconnects"),
        F.coalesce(F.col("_recoverable"), zero).cast("bigint").alias("recoverable_errors"),
        "last_received", "last_acked",
    )


def tick_counts(frames: DataFrame, commits: DataFrame) -> DataFrame:
    """What frames of :func:`distinct_frames` and committed transactions add to the tick after them, per source.

    ``commits`` has source_id, ``commit_recv_ts`` and ``n_events`` of each committed transaction.  ``first_us`` and
    ``last_us`` are the receive times of the first and last of the frames.  Counts of disjoint frames add up.
    """
    received = frames.select(
        "source_id", _tick_after(F.col("recv_ts")).alias("tick_us"), "bytes", "wal_end",
        F.unix_micros("recv_ts").alias("us"), F.lit(0).cast("bigint").alias("events"), F.lit(0).cast("bigint").alias("transactions"),
    )
    done = commits.select(
        "source_id", _tick_after(F.col("commit_recv_ts")).alias("tick_us"), F.col("n_events").alias("events"), F.lit(1).cast("bigint").alias("transactions")
    )
    return received.unionByName(done, allowMissingColumns=True).groupBy("source_id", "tick_us").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("bytes", "events", "transactions")), F.max("wal_end").alias("wal_end"),
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
    )


def metrics_report(frames: DataFrame, spans: DataFrame) -> DataFrame:
    """Cumulative counters per source at every ten-second tick, empty intervals included.

    ``spans`` are transactions with their event count and closing COMMIT; only
    committed ones count, at their COMMIT's receive time.
    """
    return report_of_counts(tick_counts(distinct_frames(frames), spans.where(F.col("commit_seq").isNotNull())))


def report_of_counts(counts: DataFrame, until: Column | None = None) -> DataFrame:
    """The report that :func:`tick_counts` add up to.

    It ends at each source's last frame, or at the timestamp ``until`` where that is later, so that silent sources are
    reported as well.  Only counts are moved and sorted: ticks without any are laid out last.
    """
    source = Window.partitionBy("source_id")
    ordered = source.orderBy("_tick_us")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    per = counts.where("source_id is not null").repartition("source_id").groupBy("source_id", F.col("tick_us").alias("_tick_us")).agg(
        *(F.sum(c).alias(c) for c in ("events", "transactions", "bytes")), F.max("wal_end").alias("last_received"),
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
    )
    last = F.max("last_us").over(source)
    first = _tick_at_or_after(F.min("first_us").over(source))
    last = _tick_at_or_after(last if until is None else F.greatest(last, F.unix_micros(until)))
    totals = {f"cum_{c}": F.sum(c).over(so_far) for c in ("events", "transactions", "bytes")} | {"last_received": F.max("last_received").over(so_far)}
    known = per.select(
        "source_id", F.greatest("_tick_us", first).alias("_from"), (F.lead("_tick_us").over(ordered) - TICK_MICROS).alias("_to"),
        first.alias("_first"), last.alias("_last"), (F.row_number().over(ordered) == 1).alias("_opens"), *(v.alias(k) for k, v in totals.items()),
    )
    # Totals hold until the next tick that changes them; the first ones are preceded by ticks without any.
    spans = known.withColumns({"_start": F.when(F.col("_opens"), F.col("_first")).otherwise(F.col("_from")), "_end": F.least("_to", "_last")})
    ticks = spans.where("_start <= _end and _first <= _last").withColumn("_tick_us", F.explode(F.sequence("_start", "_end", F.lit(TICK_MICROS))))
    reached = F.col("_tick_us") >= F.col("_from")
    zero = F.lit(0).cast("bigint")
    return ticks.select(
        "source_id", F.timestamp_micros("_tick_us").alias("tick"),
        *(F.coalesce(F.when(reached, F.col(c)), zero).cast("bigint").alias(c) for c in ("cum_events", "cum_transactions", "cum_bytes")),
        F.when(reached, F.col("last_received")).alias("last_received"),
    )


def _asof_last(grid: DataFrame, key: str, facts: DataFrame, fact_ts: str, marker: Column, out: str) -> DataFrame:
    """Per grid row (key, _tick_us): the last ``marker`` of facts of the same key at or before the tick."""
    g = grid.select(F.col(key).alias("_k"), "_tick_us", F.col("_tick_us").alias("_t"), F.lit(1).alias("_r"),
                    F.lit(None).alias("_m"))
    f = facts.select(F.col(key).alias("_k"), F.lit(None).cast("bigint").alias("_tick_us"),
                     F.unix_micros(F.col(fact_ts)).alias("_t"), F.lit(0).alias("_r"), marker.alias("_m"))
    g = g.withColumn("_m", F.lit(None).cast(f.schema["_m"].dataType))
    r = last_marker_before(g.unionByName(f), ["_k"], ["_t", "_r"], "_m", out, shard_width=TIME_SHARD)
    return r.where(F.col("_r") == 1).select(F.col("_k").alias(key), "_tick_us", out)


def streaming_flag(attempts: DataFrame) -> DataFrame:
    """Per slot and tick between its first and last attempt: was a session up?"""
    bounds = attempts.groupBy("slot_name").agg(
        _tick_at_or_after(F.unix_micros(F.min("attempt_ts"))).alias("_first"),
        _tick_at_or_before(F.unix_micros(F.max("attempt_ts"))).alias("_last"),
    )
    grid = tick_grid(bounds, "slot_name", "_first", "_last")
    marker = F.struct(F.col("attempt_id").alias("id"), (outcome("message") == "started").alias("started"))
    r = _asof_last_ordered(grid, "slot_name", attempts, marker)
    return r.select(
        "slot_name", F.timestamp_micros("_tick_us").alias("tick"),
        F.coalesce(F.col("_last.started"), F.lit(False)).alias("streaming"),
    )


def _asof_last_ordered(grid: DataFrame, key: str, attempts: DataFrame, marker: Column) -> DataFrame:
    """Last attempt ``marker`` at or before each tick; same-time attempts ordered by attempt_id."""
    g = grid.select(F.col(key).alias("_k"), "_tick_us", F.col("_tick_us").alias("_t"), F.lit(1).alias("_r"),
                    F.lit(None).cast("bigint").alias("_id"))
    f = attempts.select(F.col(key).alias("_k"), F.lit(None).cast("bigint").alias("_tick_us"),
                        F.unix_micros("attempt_ts").alias("_t"), F.lit(0).alias("_r"),
                        F.col("attempt_id").alias("_id"), marker.alias("_m"))
    g = g.withColumn("_m", F.lit(None).cast(f.schema["_m"].dataType))
    r = last_marker_before(g.unionByName(f), ["_k"], ["_t", "_r", "_id"], "_m", "_last", shard_width=TIME_SHARD)
    return r.where(F.col("_r") == 1).select(F.col("_k").alias(key), "_tick_us", "_last")


def ack_age(marks: DataFrame) -> DataFrame:
    """Per source and tick between its first and last mark: whole seconds since the last acknowledgement."""
    bounds = marks.groupBy("source_id").agg(
        _tick_at_or_after(F.unix_micros(F.min("mark_ts"))).alias("_first"),
        _tick_at_or_before(F.unix_micros(F.max("mark_ts"))).alias("_last"),
    )
    grid = tick_grid(bounds, "source_id", "_first", "_last")
    acks = marks.where(F.col("kind") == "acked")
    r = _asof_last(grid, "source_id", acks, "mark_ts", F.unix_micros("mark_ts"), "_ack_us")
    return r.select(
        "source_id", F.timestamp_micros("_tick_us").alias("tick"),
        F.floor((F.col("_tick_us") - F.col("_ack_us")) / F.lit(1_000_000)).cast("bigint").alias("age_s"),
    )


def alerts(
    report: DataFrame, ages: DataFrame, flags: DataFrame, gauge: DataFrame, attempts: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Ticks where acknowledgement stalls, buffering never drains, reconnects climb or age climbs idle.

    Every flag looks at the last six ticks including this one (one minute).

    What is known of each tick is laid side by side and grouped, not joined: a table of ticks packs into few bytes, so
    that a join would send it whole to every task although it is large in memory.
    """
    slot_of = sources.select("source_id", "slot_name").dropDuplicates(["source_id"])
    started = attempts.where(outcome("message") == "started").select("slot_name", F.unix_micros("attempt_ts").alias("_a_us"))
    # Each start counts for the six ticks from the first one at or after it.
    first = _tick_at_or_after(F.col("_a_us")).cast("bigint")
    climbs = started.select(
        "slot_name", F.explode(F.sequence(first, first + (ALERT_TICKS - 1) * TICK_MICROS, F.lit(TICK_MICROS))).alias("_tick_us")
    )
    tick = F.unix_micros("tick").alias("_tick_us")
    known = [
        report.select("source_id", tick, F.lit(True).alias("_reported"), "last_received"),
        ages.select("source_id", tick, "age_s"),
        flags.join(slot_of, "slot_name").select("source_id", tick, "streaming"),
        climbs.join(slot_of, "slot_name").select("source_id", "_tick_us", F.lit(1).alias("_started")),
        gauge.select(
            "source_id", _tick_at_or_after(F.unix_micros("recv_ts")).cast("bigint").alias("_tick_us"),
            F.struct(F.unix_micros("recv_ts").alias("t"), "session_id", "seq", "buffered").alias("_gauge"),
        ).groupBy("source_id", "_tick_us").agg(F.max("_gauge").alias("_gauge")),
    ]
    ticks = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), known).repartition("source_id")
    ticks = ticks.groupBy("source_id", "_tick_us").agg(
        F.sum("_started").alias("_n_started"), *(F.max(c).alias(c) for c in ("_reported", "last_received", "age_s", "streaming", "_gauge"))
    )
    so_far = Window.partitionBy("source_id").orderBy("_tick_us").rowsBetween(Window.unboundedPreceding, 0)
    r = ticks.withColumn("buffered", F.last("_gauge.buffered", ignorenulls=True).over(so_far)).where("_reported")

    w = Window.partitionBy("source_id").orderBy("_tick_us")
    w6 = w.rowsBetween(-(ALERT_TICKS - 1), 0)
    rose_rx = F.coalesce(F.col("last_received") > F.lag("last_received").over(w), F.lit(False))
    rose_age = F.coalesce(F.col("age_s") > F.lag("age_s").over(w), F.lit(False))
    r = r.withColumn("_rx", rose_rx.cast("int")).withColumn("_age", rose_age.cast("int")).withColumn(
        "_buf_pos", F.coalesce(F.col("buffered") > 0, F.lit(False)).cast("int")
    )
    w5 = w.rowsBetween(-(ALERT_TICKS - 2), 0)
    full = F.count(F.lit(1)).over(w6) == ALERT_TICKS
    age_rose_all = full & (F.min("_age").over(w5) == 1)
    flagged = r.select(
        "source_id", F.timestamp_micros("_tick_us").alias("tick"),
        (age_rose_all & (F.min("_rx").over(w5) == 1)).alias("ack_stalled"),
        (full & (F.min("_buf_pos").over(w6) == 1)).alias("buffer_stuck"),
        F.coalesce(F.col("_n_started") >= 3, F.lit(False)).alias("reconnects_climbing"),
        (age_rose_all & ~F.coalesce(F.col("streaming"), F.lit(False))).alias("stale_not_streaming"),
    )
    return flagged.where(
        F.col("ack_stalled") | F.col("buffer_stuck") | F.col("reconnects_climbing") | F.col("stale_not_streaming")
    )
