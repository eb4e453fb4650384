"""Row numbers over a total order, without funnelling a group through one task.

``row_number()`` over a window sends each whole group to one task, and a
global window sends the whole table there. When one reviewer, product or
segment holds a large share of the rows, that task is the job. Here rows are
instead range-partitioned by the sort key, so a large group spans many
partitions. Each row's global position is its position inside its partition
plus the row count of all earlier partitions (a table of one row per
partition). A row's number within its group is its global position minus
the position of the group's first row, found with an aggregate (partial
per partition) and joined back, where adaptive execution splits skewed keys.

The numbered rows are checkpointed to the session's checkpoint folder before
positions are used twice, so both uses see the same partitions even if a
task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import ensure_checkpoint_dir

_PID = "__pid"
_MID = "__mid"
_POS = "__pos"

# Partition-offset tables have one row per partition: a proven size bound.
_LOW_BITS = (1 << 33) - 1


def _key_columns(within: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in within]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position in ``order_by`` order, restarting for each ``within`` group.

    ``order_by`` must make the order total inside each group (end it with a
    unique key), as with ``row_number()``. NULL group keys form their own group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_keys = _key_columns(within) + list(order_by)
    if num_partitions:
        ordered = df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(*sort_keys)
    else:
        ordered = df.orderBy(*sort_keys)
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)

    per_partition = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_partition.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__before"),
    )
    positioned = tagged.join(F.broadcast(offsets), _PID).withColumn(
        _POS, F.col("__before") + F.col(_MID).bitwiseAND(F.lit(_LOW_BITS))
    )
    if not within:
        numbered = positioned.withColumn(name, (F.col(_POS) + 1).cast("long"))
        return numbered.drop(_PID, _MID, _POS, "__before")

    keys = [f"__g{i}" for i in range(len(within))]
    starts = positioned.groupBy(*[F.col(c).alias(k) for c, k in zip(within, keys)]).agg(
        F.min(_POS).alias("__start")
    )
    condition = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(within, keys)]
    joined = positioned.join(starts, condition, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(_POS) - F.col("__start") + 1).cast("long").alias(name),
    )
