"""Change files that land in any order give the rows of a log applied in order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from slotwise.operators import apply
from slotwise.operators.changes import dedup_events
from slotwise.sources.change_lines import ingest_change_lines, read_change_files
from slotwise.streaming.line_stream import FollowFiles, run_incremental_load

EVENT = (
    "source_id string, schema string, table string, operation string, before map<string,string>, before_kind string, "
    "after map<string,string>, unchanged_columns array<string>, event_index long, lsn long, commit_lsn long"
)


def rows(frame):
    return sorted((*r[:4], tuple(sorted(r.row.items(), key=str)), r.commit_lsn, r.event_index) for r in frame.collect())


def made_up_events(rnd, count):
    """Inserts, updates with unsent values and nulls, key moves, deletes and truncates of few rows, so that ids return."""
    out = []
    for lsn in range(1, count + 1):
        table, old, new = rnd.choice("ab"), str(rnd.randrange(4)), str(rnd.randrange(4))
        kind = rnd.choices(["insert", "update", "move", "delete", "truncate"], [3, 6, 2, 2, 0.3])[0]
        sent = {c: rnd.choice([None, str(lsn)]) for c in "xyz" if kind == "insert" or rnd.random() < 0.5}
        after = {"id": new if kind == "move" else old} | sent if kind in ("insert", "update", "move") else None
        before = {"id": old} if kind in ("move", "delete") else None
        unsent = [c for c in "xyz" if c not in sent] if kind in ("update", "move") else []
        out.append(("s", "p", table, "update" if kind == "move" else kind, before, "key" if before else None, after, unsent, lsn % 3, 10 * lsn, lsn - lsn % 3))
    return out


@pytest.mark.parametrize("parts", [1, 3])
def test_landed_files_equal_the_log_in_order(spark, data_dir, tmp_path, parts):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/landed_lines.parquet")
    want = rows(apply.current_state(dedup_events(ingest_change_lines(lines))))
    job = FollowFiles(f"{tmp_path}/out")
    for part in reversed(range(parts)):
        some = lines.where(F.pmod(F.xxhash64("file_name"), F.lit(parts)) == part).repartition("source_id", "file_name").sortWithinPartitions("line_no")
        some.select("line", "source_id", "file_name").write.mode("append").partitionBy("source_id", "file_name").text(f"{tmp_path}/inbox")
        stream = read_change_files(spark, f"{tmp_path}/inbox", streaming=True)
        run_incremental_load(stream, job, f"{tmp_path}/checkpoint").awaitTermination()
    assert rows(job.publish(spark, f"{tmp_path}/current")) == want and want
    bad = {tuple(r) for r in job.rejected(spark).collect()}
    parsed = ingest_change_lines(lines).select("source_id", "file_name", "line_no")
    assert bad == {tuple(r) for r in lines.join(parsed, parsed.columns, "left_anti").select("source_id", "file_name", "line_no", "line").collect()} and bad
