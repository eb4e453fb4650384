"""Exact-size weighted samples without a sort of the whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weighted_sample(rows: DataFrame, id_col: str, weight: str, size: int, by: Sequence[str], seed: int | Column = 42) -> DataFrame:
    """``size`` rows of each group, drawn one after another with chances proportional to ``weight``.

    Each row gets an exponential random time, shorter the greater its weight,
    and the first ``size`` are drawn (Efraimidis and Spirakis, 2006). The time
    comes from a hash of the id, so the draw does not depend on the rows'
    order or partitions. Each task passes on only its own first ``size`` rows
    of a group. Groups with fewer rows are taken whole; null is a group too.
    """
    seed = F.lit(seed) if isinstance(seed, int) else seed
    uniform = (F.shiftrightunsigned(F.xxhash64(seed, id_col), 11) + 0.5) / F.lit(2.0**53)
    timed = rows.withColumn("__time", -F.log(uniform) / F.col(weight))
    order = Window.partitionBy(*by).orderBy("__time", id_col)
    return timed.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= size).select(*rows.columns)
