"""Grouping rare spellings of a word with its common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words share their first or their last half, so words are filed
under both, and only words that share a half are compared; where too many
share one, their open middle is halved again.

Inside such a bucket a bit-sliced index holds, for each position and letter,
the set of words with that letter there, as the bits of one number. Reading a
word letter by letter, two sets are kept up at once for the whole bucket: the
words that agree so far, and those that differ by one error so far. After a
letter too many, agreement is read one position further on.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved

#: Letters that make up words.
LETTERS = r"A-Za-zÀ-ÿ"
_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_COUNTED = 1 << 19  # distinct words a task counts before passing them on

# A bucket: words of `size` letters and one more that share their first `head` and
# last `tail` letters. A pair counts where it agrees in fewer than `below` first letters.
_BUCKET = ["size", "head", "tail", "below", "start", "finish"]


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2, letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n``: unbroken runs of at least ``shortest`` letters, A-Z in lower case, found ``least`` times."""
    run = re.compile(f"[{letters}]{{{shortest},}}")

    def rows(seen: Counter) -> pa.RecordBatch:
        words = pa.array([w.translate(_CASE) for w in seen], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(run.findall(text or ""))
                if len(seen) > _COUNTED:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    texts = docs.select(F.col(text_col).cast("string"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _halved(rows: DataFrame) -> DataFrame:
    """Each word under the first and under the last half of its bucket's open middle."""
    step = F.expr("(size - head - tail) div 2")
    first = F.struct((F.col("head") + step).alias("head"), "tail", "below")
    # A pair that also shares the first half is left to the bucket above.
    below = F.least("below", F.col("head") + step).alias("below")
    last = F.struct("head", (F.col("tail") + step).alias("tail"), below)
    rows = rows.withColumn("half", F.explode(F.array(first, last))).select("word", "n", "size", "half.*")
    return rows.where("head < below").withColumns(
        {"start": F.expr("left(word, head)"), "finish": F.expr("right(word, tail)")}
    )


def _buckets(words: DataFrame, most: int) -> DataFrame:
    """Words by bucket, none with more than ``most`` while its middle can be halved."""
    sizes = words.agg(F.min(F.length("word"))).first()[0] or 0
    size = F.explode(F.array(F.length("word"), F.length("word") - 1))
    rows = words.select("word", "n", size.alias("size")).where(F.col("size") >= sizes)
    rows = rows.withColumns({"head": F.lit(0), "tail": F.lit(0), "below": F.lit(2**31 - 1)})
    rows, done = _halved(rows), None
    while True:
        large = rows.where("size - head - tail > 1").groupBy(*_BUCKET).count().where(F.col("count") > most)
        large = saved(large.select(*_BUCKET), "large-buckets")
        small = rows.join(large, _BUCKET, "left_anti").select("word", "n", *_BUCKET)
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        rows = saved(_halved(rows.join(large, _BUCKET, "left_semi")), "halved-buckets")


def _near(words: list[str], size: int, below: int) -> Iterator[tuple[int, int]]:
    """Pairs (a, b) of near words: both ways round for equal lengths, the shorter first otherwise.

    Words have ``size`` letters or one more, and agree in fewer than ``below`` first letters.
    """
    index: list[dict[str, int]] = [defaultdict(int) for _ in range(size + 2)]
    longer = 0
    for i, word in enumerate(words):
        for place, letter in enumerate(word):
            index[place][letter] |= 1 << i
        longer |= (len(word) > size) << i
    everyone = (1 << len(words)) - 1
    for i, word in enumerate(words):
        if len(word) > size:
            continue
        # Words that agree so far; that differ by one letter; that have one letter too many.
        agree, replaced, inserted, elsewhere = everyone, 0, 0, 0
        for place, letter in enumerate(word):
            if place == below:
                agree, elsewhere = 0, agree
            here = index[place].get(letter, 0)
            inserted = (inserted | agree) & index[place + 1].get(letter, 0)
            replaced = replaced & here | agree & ~here
            agree &= here
        if below <= size:
            agree, elsewhere = 0, elsewhere | agree
        found = (replaced & ~longer | (inserted | agree) & longer) & ~elsewhere
        while found:
            last = found.bit_length() - 1
            yield i, last
            found ^= 1 << last


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket and word: how many near words it has there, and the most frequent of them."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: list[tuple[str, int, int, str]] = []
    names = ["word", "n_near", "near_n", "near"]

    def out() -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for (size, head, tail, below, _, _), group in groupby(rows, lambda row: row[2:]):
        own = list(group)
        if len(own) < 2:
            continue
        count, best = [0] * len(own), [(0, "")] * len(own)
        middles = [row[0][head : len(row[0]) - tail] for row in own]
        for a, b in _near(middles, size - head - tail, below - head):
            for x, y in [(a, b), (b, a)][: 1 + (len(middles[a]) < len(middles[b]))]:
                count[x] += 1
                best[x] = min(best[x], (-own[y][1], own[y][0]))
        found += [(own[i][0], count[i], -best[i][0], best[i][1]) for i in range(len(own)) if count[i]]
        if len(found) > 10_000:
            yield out()
            found.clear()
    yield out()


def spelling_variants(words: DataFrame, ratio: int = 10, most: int = 8192) -> DataFrame:
    """Per word of a vocabulary (``word``, ``n``): its common form, if it looks like a variant of one.

    ``n_near`` counts the near words. ``form`` is the most frequent of them
    (ties: first in code-point order) if it occurs at least ``ratio`` times
    as often as the word, and ``form_n`` how often; null if not. ``root`` is
    reached by following forms to the last, and is the word itself without a
    form. ``most`` bounds the words compared at once; larger buckets are
    divided further, and no pair is lost.

    Words must be distinct. An empty vocabulary gives no rows.
    """
    words = saved(words.select("word", "n"), "vocabulary")
    buckets = _buckets(words, most).repartition(*_BUCKET).sortWithinPartitions(*_BUCKET)
    near = buckets.mapInArrow(_compare, "word string, n_near long, near_n long, near string")
    near = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    is_form = -F.col("best.n") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    found = saved(found, "word-forms")
    # Each form is `ratio` times as frequent as the one before, so chains are short; their length halves each time.
    ends = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ends = saved(ends, "word-roots")
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ends.join(further, "root", "left_semi").isEmpty():
            break
        ends = ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    rooted = found.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
