"""Full-text search by a stored inverted index, with BM25 scores.

The index is four tables: texts, postings (which text holds a word, and how
often), words (how many texts hold each) and totals. Postings lie in the order
of their words, so a search reads only the files that its words are in, while
the postings of a frequent word spread over many files and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.rounding import half_up
from reviewlens.store import Store

WORD = r"[\p{L}\p{Nd}]+"


def words_of(text: str | Column) -> Column:
    """All words of a text: unbroken runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def with_word_counts(texts: DataFrame) -> DataFrame:
    """Adds ``length``, the number of words of each ``text``, and ``counts``: its distinct words with their numbers.

    A text's words are sorted, so that equal ones lie side by side, and
    counted where they are: no word is sent to another task for it.
    """
    words = texts.withColumn("words", F.sort_array(words_of("text"))).withColumn("length", F.size("words").cast("long"))
    places = F.when(F.col("length") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    begins = F.filter(places, lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    counts = F.transform(
        "begins",
        lambda begin, i: F.struct(
            F.get("words", begin).alias("word"),
            (F.coalesce(F.get("begins", i + 1).cast("long"), F.col("length")) - begin).alias("times"),
        ),
    )
    return words.withColumn("begins", begins).withColumn("counts", counts).drop("words", "begins")


def build_index(texts: DataFrame, text_col: str, store: Store, name: str) -> None:
    """Store the index of the distinct non-null texts under ``name``, replacing an earlier one."""
    distinct = texts.select(F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    counted = store.write(with_word_counts(distinct.withColumn("doc", F.monotonically_increasing_id())), f"{name}/texts")
    totals = counted.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length"))
    store.write(totals, f"{name}/totals")
    postings = counted.select("doc", "length", F.inline("counts")).select("word", "doc", "length", "times").orderBy("word", "doc")
    postings = store.write(postings, f"{name}/postings")
    store.write(postings.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy("word"), f"{name}/words")


def search(store: Store, name: str, queries: DataFrame, query_col: str, k: int = 10) -> DataFrame:
    """The ``k`` best texts for each distinct query, from the stored index alone.

    ``score`` is the texts' BM25 score (k1 = 1.2, b = 0.75) over the query's
    distinct words, ``n_found`` the number of texts with any of them. Ties go
    to the smaller text. Queries that find nothing have no rows.
    """
    asked = queries.select(F.col(query_col).alias("query")).where("query IS NOT NULL").distinct()
    asked = asked.select("query", F.explode(F.array_distinct(words_of("query"))).alias("word"))
    found = asked.join(store.read(f"{name}/words"), "word").join(store.read(f"{name}/postings"), "word")
    found = found.crossJoin(F.broadcast(store.read(f"{name}/totals")))  # one row
    rarity = F.log(1 + (F.col("texts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    scored = found.groupBy("query", "doc").agg(half_up(F.sum(rarity * weight), 6).alias("score"))
    scored = store.write(scored, f"{name}/last_search")
    n_found = scored.groupBy("query").agg(F.count(F.lit(1)).alias("n_found"))
    # Only texts that may still be among the first are fetched to settle ties.
    by_query = Window.partitionBy("query")
    best = scored.withColumn("place", F.rank().over(by_query.orderBy(F.desc("score")))).where(F.col("place") <= k)
    # Stored, so that its size is known and the texts need not be shuffled to meet a few rows.
    best = store.write(best, f"{name}/last_best").join(store.read(f"{name}/texts").select("doc", "text"), "doc")
    best = best.withColumn("rank", F.row_number().over(by_query.orderBy(F.desc("score"), "text"))).where(F.col("rank") <= k)
    return best.join(n_found, "query").select(
        F.col("query").alias(query_col), F.col("rank").cast("int").alias("rank"), "text", "score", "n_found"
    )
