"""Load JSON Lines change events into typed change rows.

Each line is one change event object with the twelve contract fields.  The
line is parsed with a fixed schema (no inference); row images become
``MAP<STRING,STRING>`` so a JSON null stays a null value and a missing key
stays absent.  A line that is not a JSON object with all twelve fields (a
torn last line after a crash, for instance) is rejected and counted, never
fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions.scalars import lsn_parse
from slotwise.operators.carry import cut_lineage

CONTRACT_KEYS = [
    "schema", "table", "operation", "before", "before_kind", "after", "unchanged_columns",
    "transaction_id", "event_index", "lsn", "commit_lsn", "commit_timestamp",
]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("before", T.MapType(T.StringType(), T.StringType())),
        T.StructField("before_kind", T.StringType()),
        T.StructField("after", T.MapType(T.StringType(), T.StringType())),
        T.StructField("unchanged_columns", T.ArrayType(T.StringType())),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("event_index", T.LongType()),
        T.StructField("lsn", T.StringType()),
        T.StructField("commit_lsn", T.StringType()),
        T.StructField("commit_timestamp", T.StringType()),
    ]
)

EVENT_COLUMNS = [
    "source_id", "file_name", "line_no", "schema", "table", "operation", "before", "before_kind",
    "after", "unchanged_columns", "transaction_id", "event_index", "lsn", "commit_lsn",
    "commit_timestamp",
]


def parse_change_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``parsed`` (true when the line is a valid event)."""
    keys = F.json_object_keys("line")
    j = F.from_json("line", LINE_SCHEMA, {"mode": "PERMISSIVE"})
    p = lines.select("source_id", "file_name", "line_no", keys.alias("_keys"), j.alias("_j"))
    ts = F.try_to_timestamp(F.col("_j.commit_timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    out = p.select(
        "source_id", "file_name", "line_no",
        F.col("_j.schema").alias("schema"),
        F.col("_j.table").alias("table"),
        F.col("_j.operation").alias("operation"),
        F.col("_j.before").alias("before"),
        F.col("_j.before_kind").alias("before_kind"),
        F.col("_j.after").alias("after"),
        F.col("_j.unchanged_columns").alias("unchanged_columns"),
        F.col("_j.transaction_id").alias("transaction_id"),
        F.col("_j.event_index").alias("event_index"),
        lsn_parse(F.col("_j.lsn")).alias("lsn"),
        lsn_parse(F.col("_j.commit_lsn")).alias("commit_lsn"),
        ts.alias("commit_timestamp"),
        "_keys",
    )
    has_all = F.lit(True)
    for k in CONTRACT_KEYS:
        has_all = has_all & F.coalesce(F.array_contains("_keys", F.lit(k)), F.lit(False))
    required = ["schema", "table", "operation", "unchanged_columns", "transaction_id",
                "event_index", "lsn", "commit_lsn", "commit_timestamp"]
    ok = has_all
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return out.withColumn("parsed", ok).drop("_keys")


def ingest_change_lines(lines: DataFrame) -> DataFrame:
    """Valid change events, one row per line; repeated events are kept."""
    return parse_change_lines(lines).where("parsed").select(*EVENT_COLUMNS)


def ingest_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read and lines rejected."""
    return (
        parse_change_lines(lines)
        .groupBy("source_id", "file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(~F.col("parsed"), 1).otherwise(0)).cast("bigint").alias("n_rejected"),
        )
    )


def read_change_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of the JSON Lines files in ``path``, as a table or as a stream of files as they land.

    Files lie in folders named ``source_id=<source>/file_name=<name>``.  ``path_of_file`` and ``block`` say from which
    part of which file a line is; :func:`number_lines` needs them.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.schema("value STRING, source_id STRING, file_name STRING").text(path)
    return lines.select("source_id", "file_name", F.col("_metadata.file_path").alias("path_of_file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines of :func:`read_change_files` with ``line_no``, their place in the file from 1 on.

    Rows must still be in the order in which they were read.  Only a row per block of a file is sorted, so a large
    file stays spread over its tasks.  In a stream this works on the table of one micro-batch.
    """
    placed = cut_lineage(lines.withColumn("_n", F.monotonically_increasing_id()))
    file = ["path_of_file"]
    earlier = Window.partitionBy(*file).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*file, "block").agg(F.min("_n").alias("_first"), F.count("*").alias("_size"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    numbered = placed.join(blocks, [*file, "block"]).withColumn("line_no", F.col("_before") + F.col("_n") - F.col("_first") + 1)
    return numbered.select("source_id", "file_name", "line_no", "line")
