"""Dense integer ids for reviewers and products.

Matrix factorisation needs integer ids. An id dictionary numbers the distinct
ids 0.. by interaction count descending, then id in code-point order, which
is the order a frequency-sorted string indexer uses. Unlike an indexer that
collects every label on the driver, the dictionary is a distributed table
built with the range-partitioned numbering, stored next to the model and
used by joins to encode and decode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import ITEM, ITEM_IDX, USER, USER_IDX
from reviewlens.operators.numbering import number_rows


def id_dictionary(interactions: DataFrame, id_col: str, by_count: bool = True) -> DataFrame:
    """``(id, idx, n)``: every distinct id with its interaction count and dense index.

    Without ``by_count`` the index follows the ids' own order.
    """
    counts = interactions.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    numbered = number_rows(counts, [F.col("n").desc()] * by_count + [F.col("id").asc()], name="__rn")
    return numbered.select("id", (F.col("__rn") - 1).cast("int").alias("idx"), "n")


def dictionaries(users: DataFrame, items: DataFrame) -> DataFrame:
    """Both dictionaries as one table with ``kind`` 'user' or 'item'."""
    return users.select(F.lit("user").alias("kind"), "id", "idx", "n").unionByName(
        items.select(F.lit("item").alias("kind"), "id", "idx", "n")
    )


def encode_ids(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``item_idx`` by joining the dictionaries.

    Adaptive execution broadcasts a dictionary that is small at run time and
    splits the partitions of a very active reviewer or product otherwise.
    """
    user_map = users.select(F.col("id").alias(USER), F.col("idx").alias(USER_IDX))
    item_map = items.select(F.col("id").alias(ITEM), F.col("idx").alias(ITEM_IDX))
    return df.join(user_map, USER).join(item_map, ITEM)


def decode_ids(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``author_id`` and ``product_id`` for rows carrying dense indices."""
    user_map = users.select(F.col("idx").alias(USER_IDX), F.col("id").alias(USER))
    item_map = items.select(F.col("idx").alias(ITEM_IDX), F.col("id").alias(ITEM))
    return df.join(user_map, USER_IDX).join(item_map, ITEM_IDX)
