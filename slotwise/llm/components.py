"""Connected components of a link table by random contraction.

Every round each vertex joins the neighbour (or itself) that a fresh random order puts first, and the graph is
contracted to those representatives.  A constant share of the vertices disappears per round whatever the shape of
the graph, so long chains take a logarithmic number of rounds.  Links stay in tables; the driver only counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``vertex`` and ``root``: vertices that a path of links joins share one ``root``.

    ``links`` has two columns of one type; direction, repeats and self links do not matter, and links with a null
    end are ignored.  Only vertices with a link to another vertex are returned, so no links give no rows.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    edges = cut_lineage(pairs.union(pairs.select("v", "u")).distinct())
    roots = edges.select(F.col("u").alias("vertex"), F.col("u").alias("root")).distinct()
    round_no = 0
    while not edges.isEmpty():
        round_no += 1
        salt = F.lit(round_no)
        step = edges.groupBy("u").agg(F.min(F.struct(F.xxhash64(salt, "v").alias("h"), F.col("v"))).alias("m"))
        step = cut_lineage(step.select("u", F.when(F.col("m.h") < F.xxhash64(salt, "u"), F.col("m.v")).otherwise(F.col("u")).alias("to")))
        moved = step.where("u != to")
        roots = cut_lineage(
            roots.join(moved.withColumnRenamed("u", "root"), "root", "left").select("vertex", F.coalesce("to", "root").alias("root"))
        )
        edges = cut_lineage(
            edges.join(step, "u").select(F.col("to").alias("p"), F.col("v").alias("u"))
            .join(step, "u").select(F.col("p").alias("u"), F.col("to").alias("v"))
            .where("u != v").distinct()
        )
    return roots
