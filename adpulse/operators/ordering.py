"""First messages per group in a total order, without sorting whole groups.

``row_number() <= n`` over a per-group order is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most ``n``
rows per group and a hot group never reaches a reducer whole. Offsets give the
total order: ``(timestamp, partition, offset)`` is unique within a topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_ORDER = ("timestamp", "partition", "offset")


def first_rows(df: DataFrame, n: int, by: Sequence[str] = ("topic",), order_by: Sequence[str] = MESSAGE_ORDER,
               number: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group; ``number`` names an optional zero-based position column."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if number:
        return ranked.withColumn(number, (F.col("_rn") - 1).cast("int")).drop("_rn")
    return ranked.drop("_rn")
