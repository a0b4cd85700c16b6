"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` of each other have a value in between: at most ``ceil(max_bits / 2)`` bits from
both and at most ``floor(max_bits / 2)`` from one.  So every distinct fingerprint emits all its variants within half
the radius, variants are grouped, and fingerprints meeting in a variant are linked.  Texts never meet each other:
equal fingerprints are one row from the start, and a group holds at most as many fingerprints as there are variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.operators.carry import cut_lineage

BITS = 64
HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer words than ``shingle`` is one
    shingle.  A bit is 1 if it is set in more than half of the shingle hashes, repeats counted.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - size].tolist()]
    spans = zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _masks(radius: int) -> list[int]:
    """All signed 64-bit values with at most ``radius`` bits set, fewest bits first."""
    sets = (sum(1 << i for i in c) for n in range(radius + 1) for c in combinations(range(BITS), n))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in sets]


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``fingerprint`` that connect all within ``max_bits``.

    Every link is a true one.  Not every close pair gets its own link, but every close pair is joined by links:
    inside a variant's group all members link to the smallest of those within the smaller half radius.  The group is
    kept as one bit per variant mask, so it has a fixed size and no list of members is built.
    """
    inner, masks = len(_masks(max_bits // 2)), _masks((max_bits + 1) // 2)
    # Every row becomes one per mask, so the few rows of a part are spread over all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.repartition(tasks, "fingerprint").select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("mask_no", "mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "mask_no"
    )
    words = range(0, len(masks), BITS)
    seen = variants.groupBy("variant").agg(
        *(
            F.bit_or(F.when(F.expr(f"mask_no div {BITS} = {w // BITS}"), F.expr(f"shiftleft(1L, mask_no % {BITS})")).otherwise(F.lit(0).cast("long"))).alias(f"seen{w}")
            for w in words
        )
    )
    met = seen.where(" + ".join(f"bit_count(seen{w})" for w in words) + " > 1")
    members = F.array(
        *(F.when(F.expr(f"shiftright(seen{i - i % BITS}, {i % BITS}) & 1 = 1"), F.col("variant").bitwiseXOR(F.lit(m))) for i, m in enumerate(masks))
    )
    return (
        met.select(members.alias("all"))
        .select(F.array_min(F.slice("all", 1, inner)).alias("a"), F.explode(F.array_compact("all")).alias("b"))
        .where("a != b")
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .distinct()
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document, and ``root``, a fingerprint that names its group."""
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fingerprint")))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(close_fingerprints(prints, max_bits)).withColumnRenamed("vertex", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(rooted.join(firsts, "root").select("fingerprint", "component_id", "root"))
    return marked.join(named, "fingerprint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest id
    that links reach, the document's own included.  Null, empty and blank texts have fingerprint 0 and are linked
    like any other.  Repeated rows are returned as often as they came; a null id never names a component.  Other
    columns of ``docs`` are not read.  An empty table gives no rows.
    """
    found = _grouped(docs, id_col, text_col, shingle, max_bits)
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` whose id names their component of :func:`near_duplicates`: one per group.

    Texts that share an id but are no near copies all stay.  Rows without an id stay, as nothing could name them.
    """
    found = _grouped(docs, id_col, text_col, shingle, max_bits)
    kept = found.where("id = component_id").groupBy("root").agg(F.min("id").alias("id"), F.min("fingerprint").alias("kept_print"))
    # Only where an id has several fingerprints must its texts be told apart once more.
    shared = found.where("id is not null").groupBy("id").agg((F.min("fingerprint") != F.max("fingerprint")).alias("shared"))
    kept = kept.join(shared, "id").select(F.col("id").alias("kept_id"), F.when(F.col("shared"), F.col("kept_print")).alias("kept_print"))
    rows = docs.select(F.struct("*").alias("doc")).join(kept, F.col(f"doc.{id_col}") == F.col("kept_id"))
    rows = rows.withColumn("print", fingerprints(F.when(F.col("kept_print").isNotNull(), F.col(f"doc.{text_col}")), shingle))
    rows = rows.where("kept_print is null or print = kept_print").dropDuplicates(["kept_id", "kept_print"])
    return rows.select("doc.*").union(docs.where(F.col(id_col).isNull()))
