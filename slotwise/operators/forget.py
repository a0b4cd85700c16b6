"""Change events without the values of rows that no longer live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.apply import IDENTITY, TABLE_KEY


def forget_deleted_rows(events: DataFrame, current: DataFrame) -> DataFrame:
    """``events`` where images of rows that are not in ``current`` keep their column names and id, but no other value.

    Each image is judged by its own id, so an update that moved a live row's key loses its old image only.  An image
    without an id belongs to no live row.  Every event stays, repeated ones too.
    """
    live = current.select(*IDENTITY).distinct()

    def blanked(image: str) -> Column:
        emptied = F.transform_values(image, lambda name, value: F.when(name == "id", value))
        return F.when(F.col(f"_{image}_live"), F.col(image)).otherwise(emptied)

    out = events
    for image in ("before", "after"):
        known = live.select(*TABLE_KEY, F.col("row_id").alias("_id"), F.lit(True).alias(f"_{image}_live"))
        out = out.withColumn("_id", F.element_at(image, "id")).join(known, [*TABLE_KEY, "_id"], "left").drop("_id")
        out = out.withColumn(f"_{image}_live", F.coalesce(f"_{image}_live", F.lit(False)))
    return out.withColumns({image: blanked(image) for image in ("before", "after")}).select(events.columns)
