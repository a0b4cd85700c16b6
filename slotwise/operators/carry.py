"""Sharded as-of carry: the last marker before each row, without one giant window.

Many log questions are "what was the last X before this row": the BEGIN in
force for a row message, the relation description in force, the last
truncate of a table, the last sent value of a column.  A plain running
window partitioned by the natural key (one replication session, one table,
one row) puts a whole key into one task; a busy source can hold a third of
the log.  Here the order is cut into shards of ``shard_width`` order units:

1. every shard finds its own last marker (parallel, one aggregate),
2. a window over the tiny shard table gives each shard the last marker of
   the shards before it (its carry-in),
3. a running window inside ``(key, shard)`` finds the local last marker,
   falling back to the carry-in.

The result equals the plain window (tests check this with tiny shards) and
no task holds more than one shard of one key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_SHARD_WIDTH = 1 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def last_marker_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    marker: str,
    out: str,
    shard_width: int = DEFAULT_SHARD_WIDTH,
    dedupe_on: Sequence[str] | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Add column ``out``: the last non-null ``marker`` of the same ``keys`` before this row.

    ``order`` lists the ordering columns; the first one must be an integral
    column and is the one cut into shards.  With ``inclusive`` the row's own
    marker counts.  ``dedupe_on`` (columns that, with ``keys``, identify a
    row) drops repeated rows inside the same shuffle.
    """
    keys = list(keys)
    order = list(order)
    shard = F.floor(F.col(order[0]) / F.lit(shard_width)).cast("bigint")
    d = df.withColumn("_shard", shard).repartition(*[F.col(k) for k in keys], F.col("_shard"))
    if dedupe_on:
        d = d.dropDuplicates(keys + ["_shard"] + list(dedupe_on))

    mk: Column = F.col(marker)
    summary = d.groupBy(*keys, "_shard").agg(
        F.max_by(mk, F.when(mk.isNotNull(), F.struct(*order))).alias("_shard_last")
    )
    w_carry = Window.partitionBy(*keys).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_shard", F.last("_shard_last", ignorenulls=True).over(w_carry).alias("_carry")
    ).where(F.col("_carry").isNotNull())
    carry = carry.repartition(*[F.col(k) for k in keys], F.col("_shard"))

    upper = 0 if inclusive else -1
    w_local = (
        Window.partitionBy(*keys, "_shard")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    local = d.withColumn("_local", F.last(mk, ignorenulls=True).over(w_local))
    joined = local.join(carry, on=keys + ["_shard"], how="left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_local", "_carry", "_shard"
    )


def last_marker_before_plain(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    marker: str,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Unsharded form of :func:`last_marker_before`, one window per key (for checks)."""
    upper = 0 if inclusive else -1
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    return df.withColumn(out, F.last(F.col(marker), ignorenulls=True).over(w))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    how: str = "sum",
    shard_width: int = DEFAULT_SHARD_WIDTH,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``out``: running ``sum`` or ``max`` of ``value`` over the same ``keys``.

    The same three steps as :func:`last_marker_before`: per-shard totals,
    a carry-in from the shards before, then a running window inside the
    shard.  Nulls are skipped; a running sum with nothing before is null.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    keys = list(keys)
    order = list(order)
    shard = F.floor(F.col(order[0]) / F.lit(shard_width)).cast("bigint")
    d = df.withColumn("_shard", shard).repartition(*[F.col(k) for k in keys], F.col("_shard"))
    summary = d.groupBy(*keys, "_shard").agg(agg(F.col(value)).alias("_shard_total"))
    w_carry = Window.partitionBy(*keys).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_shard", agg("_shard_total").over(w_carry).alias("_carry")).where(
        F.col("_carry").isNotNull()
    )
    upper = 0 if inclusive else -1
    w_local = Window.partitionBy(*keys, "_shard").orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = d.withColumn("_local", agg(F.col(value)).over(w_local))
    joined = local.join(carry, on=keys + ["_shard"], how="left")
    if how == "sum":
        total = F.when(
            F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    else:
        total = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, total).drop("_local", "_carry", "_shard")


def scratch_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder, else one in its warehouse."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (base or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared scratch folder and continue from it.

    Operators that read one input several times (a carry reads it twice, a
    self join twice more) would otherwise repeat its whole plan in every
    branch, and a lost executor would replay the plan from the scan.  The
    table is written once (committed like any Parquet output) and read back
    columnar, so later steps read only the columns they use.  A frame that
    is already such a table is returned as is.  The shuffle files that led to
    the table are deleted as soon as it is written.
    """
    if getattr(df, "_slotwise_cut", False):
        return df
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/cut-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before) if before else spark.conf.unset(SHUFFLE_CLEANUP)
    out = spark.read.schema(df.schema).parquet(path)
    out._slotwise_cut = True
    return out


def rows_of(table: DataFrame, condition: Column) -> DataFrame:
    """Some rows of a table of :func:`cut_lineage`; they are read from it when needed, not written once more."""
    out = cut_lineage(table).where(condition)
    out._slotwise_cut = True
    return out
