"""Where the operators keep intermediate tables, and how they read text columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import ensure_checkpoint_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Cuts the lineage with files that every executor can read, so a lost
    executor never means computing the table again.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def copy_number(*keys: str | Column) -> Column:
    """Numbers rows that agree in all keys from 1, to tell apart rows that are otherwise alike."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))


def keep_listed(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ids ``kept`` lists, as many for an id as it is listed.

    Where several rows share an id, rows with different texts go first.
    """
    listed = kept.groupBy(F.col(id_col).alias("__id")).agg(F.count(F.lit(1)).alias("__n"))
    same = F.col(id_col).eqNullSafe(F.col("__id"))
    repeated = docs.groupBy(F.col(id_col).alias("__id")).count().where("count > 1").select("__id")
    repeated = saved(repeated, "repeated-ids")
    once = docs.join(repeated, same, "left_anti").join(listed, same, "left_semi")
    # Only rows that share an id need an order.
    rows = docs.join(repeated, same, "left_semi").join(listed, same)
    rows = rows.withColumn("__copy", copy_number("__id", F.xxhash64(text_col)))
    place = F.row_number().over(Window.partitionBy("__id").orderBy("__copy"))
    return once.union(rows.withColumn("__place", place).where("__place <= __n").select(*docs.columns))
