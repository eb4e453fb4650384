"""Activity buckets: how many products a reviewer has reviewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest count of each activity bucket.
ACTIVITY_EDGES = (1, 2, 3, 5, 10)


def bucket_labels(edges: Sequence[int]) -> list[str]:
    """One label for each bucket: '2' for a single count, '3-4' for a range, '10+' for the last."""
    ranges = [str(a) if b == a + 1 else f"{a}-{b - 1}" for a, b in zip(edges, edges[1:])]
    return [*ranges, f"{edges[-1]}+"]


def activity_bucket(count: str | Column, edges: Sequence[int] = ACTIVITY_EDGES) -> Column:
    """Label of the bucket that holds a count, for ascending smallest counts ``edges``; NULL below the first."""
    count = F.col(count) if isinstance(count, str) else count
    reached = sum((F.when(count >= edge, 1).otherwise(0) for edge in edges), F.lit(0))
    labels = F.array(*[F.lit(label) for label in bucket_labels(edges)])
    return F.get(labels, reached - 1)
