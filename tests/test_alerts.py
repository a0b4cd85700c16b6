"""Alerts over ten-second ticks."""

from datetime import datetime, timedelta

from slotwise.operators.metrics import alerts

START = datetime(2026, 3, 2)


def at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def test_alerts_group_ticks_and_never_join_them(spark):
    ticks = [at(10 * k) for k in range(12)]
    report = spark.createDataFrame([("a", t, k) for k, t in enumerate(ticks)], "source_id STRING, tick TIMESTAMP, last_received BIGINT")
    ages = spark.createDataFrame([("a", t, k if k < 8 else 0) for k, t in enumerate(ticks)], "source_id STRING, tick TIMESTAMP, age_s BIGINT")
    flags = spark.createDataFrame([("s", t, True) for t in ticks], "slot_name STRING, tick TIMESTAMP, streaming BOOLEAN")
    gauge = spark.createDataFrame([("a", at(31), 1, 1, 5), ("a", at(32), 1, 2, 6), ("a", at(95), 1, 3, 0)], "source_id STRING, recv_ts TIMESTAMP, session_id BIGINT, seq BIGINT, buffered BIGINT")
    attempts = spark.createDataFrame([(k, "s", at(100), "START_REPLICATION ok") for k in range(3)], "attempt_id BIGINT, slot_name STRING, attempt_ts TIMESTAMP, message STRING")
    sources = spark.createDataFrame([("a", "s")], "source_id STRING, slot_name STRING")

    found = alerts(report, ages, flags, gauge, attempts, sources)
    assert {((r.tick - START).seconds // 10, *r[2:]) for r in found.collect()} == {
        (5, True, False, False, False), (6, True, False, False, False), (7, True, False, False, False),
        (9, False, True, False, False), (10, False, False, True, False), (11, False, False, True, False),
    }
    # A join would send a table of ticks, small on disk but large in memory, to every task.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "tick" in line]
