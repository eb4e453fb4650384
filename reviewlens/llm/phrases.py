"""Phrases whose words occur together far more often than apart.

Every place in a text where a phrase may begin is a pointer to the words from
there on. Pointers are sent to the task that owns their leading word, so all
occurrences of a phrase meet. There a three-way quicksort orders them word by
word: the pointers whose next word equals the pivot are the occurrences of one
phrase, so their number is its count, and parts below the least count are given
up without sorting them any further.

A leading word too frequent for one task is told apart by the words after it,
until each lead is small enough; the leads themselves are counted on the way.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb
from reviewlens.llm.tables import saved

# A-Z in lower case, what ends a piece as line breaks, what ends a word as spaces.
_READ = bytes(
    b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b in b" \t" else b for b in range(256)
)
_HELD = 1 << 20  # pointers or distinct phrases a task holds at a time
_COUNTS = "lang string, phrase string, n long"

Leads = dict[str, set[bytes]]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of each piece of text between punctuation marks."""
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            for piece in text.translate(_READ).split(b"\n"):
                yield lang, piece.split()


def _batch(rows: list[tuple[str, bytes, int]]) -> pa.RecordBatch:
    langs, phrases, counts = zip(*rows) if rows else ([], [], [])
    columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _counted(texts: DataFrame, phrases: Callable[[str, list[bytes]], list[bytes]]) -> DataFrame:
    """How often each phrase occurs that ``phrases`` finds in a piece, added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for lang, words in _pieces(batches):
            own = seen[lang]
            own.update(phrases(lang, words))
            if len(own) > _HELD:
                yield _batch([(lang, phrase, n) for phrase, n in own.items()])
                own.clear()
        for lang, own in seen.items():
            yield _batch([(lang, phrase, n) for phrase, n in own.items()])

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _pointers(texts: DataFrame, longest: int, frequent) -> DataFrame:
    """What follows each place in the texts, listed by the shortest lead that is not too frequent."""

    def lists(found: dict[tuple[str, bytes], list[bytes]]) -> pa.RecordBatch:
        langs, leads = zip(*found) if found else ([], [])
        after = pa.array([b"\n".join(x) for x in found.values()], pa.binary())
        columns = [pa.array(langs, pa.string()), pa.array(leads, pa.binary()), after]
        return pa.RecordBatch.from_arrays(columns, ["lang", "lead", "after"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = defaultdict(list), 0
        for lang, words in _pieces(batches):
            known = frequent.value.get(lang, ())
            for i in range(len(words) - 1):
                lead, end = words[i], i + 1
                while lead in known and end < len(words):
                    lead, end = lead + b" " + words[end], end + 1
                if end < min(len(words), i + longest):
                    found[lang, lead].append(b" ".join(words[end : i + longest]))
            held += len(words)
            if held > _HELD:
                yield lists(found)
                found, held = defaultdict(list), 0
        yield lists(found)

    return texts.mapInArrow(send, "lang string, lead binary, after binary")


def _equal_parts(words: np.ndarray, pointers: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Three-way quicksort of pointers into ``words``, where 0 ends each run of words.

    Yields the parts of at least ``least`` pointers that agree in their first
    words: one of the pointers, how many words, and how many pointers.
    """
    parts = [(pointers, words[pointers], 0)]
    while parts:
        own, keys, depth = parts.pop()
        pivot = keys[len(keys) // 2]
        for side in (keys < pivot, keys > pivot):
            if np.count_nonzero(side) >= least:
                parts.append((own[side], keys[side], depth))
        equal = own[keys == pivot]
        if pivot and len(equal) >= least:
            yield int(equal[0]), depth + 1, len(equal)
            parts.append((equal, words[equal + depth + 1], depth + 1))


def _sorted_counts(least: int) -> Callable:
    """A task function that counts the phrases of sorted pointer lists, a million pointers or one lead at a time."""

    def count(group: list[tuple[str, bytes, bytes]]) -> Iterator[tuple[str, bytes, int]]:
        buffer, begins = tb.joined([after for _, _, after in group])
        starts, hashes = tb.word_hashes(buffer)
        lines = np.append(0, np.flatnonzero(buffer == 10) + 1)
        first = np.searchsorted(starts, lines)
        # A zero after each line's words; pointers move on by the zeros before them.
        words = np.insert(hashes, first[1:], 0)
        pointers = first[:-1] + np.arange(len(first) - 1)
        cuts = np.append(np.searchsorted(lines, begins), len(pointers))
        edges = [i for i in range(len(group)) if not i or group[i][:2] != group[i - 1][:2]]
        for a, b in zip(edges, [*edges[1:], len(group)]):
            lang, lead, _ = group[a]
            own = pointers[cuts[a] : cuts[b]]
            if len(own) < least:
                continue
            for pointer, size, n in _equal_parts(words, own, least):
                line = int(np.searchsorted(pointers, pointer))
                text = buffer[lines[line] : lines[line + 1]].tobytes().split()
                yield lang, b" ".join([lead, *text[:size]]), n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > _HELD and row[:2] != group[-1][:2]:
                    yield _batch(list(count(group)))
                    group, held = [], 0
                group.append(row)
                held += row[2].count(b"\n") + 1
        if group:
            yield _batch(list(count(group)))

    return run


def phrase_counts(
    docs: DataFrame,
    least: int = 100,
    longest: int = 5,
    text_col: str = "text",
    lang_col: str = "lang",
    no_lang: str = "und",
    most: int = 1_000_000,
) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``n`` of all phrases of up to ``longest`` words that occur ``least`` times; words by ``lang``.

    Occurrences may overlap but never run across ``.,;:!?`` or a line end. A
    lead with more than ``most`` occurrences (at large sizes a millionth of
    all words) is divided, so at most a million leads are ever broadcast.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(no_lang)).alias("lang")
    texts = docs.select(lang, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    level = saved(_counted(texts, lambda lang, words: words), "word-counts")
    totals = saved(level.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    total = totals.agg(F.sum("n")).first()[0] or 0
    most = max(most, total // 1_000_000)

    found, frequent = level.where(F.col("n") >= least), spark.sparkContext.broadcast({})
    leads: Leads = defaultdict(set)
    for size in range(2, longest + 1):
        large = level.where(F.col("n") > most).collect()
        if not large:
            break
        for row in large:
            leads[row.lang].add(row.phrase.encode())
        frequent = spark.sparkContext.broadcast(dict(leads))

        def longer(lang: str, words: list[bytes], size: int = size, leads=frequent) -> list[bytes]:
            known = leads.value.get(lang, ())
            runs = ((b" ".join(words[i : i + size - 1]), i + size) for i in range(len(words) - size + 1))
            return [lead + b" " + words[end - 1] for lead, end in runs if lead in known]

        level = saved(_counted(texts, longer), "lead-counts")
        found = found.union(level.where(F.col("n") >= least))

    pointers = _pointers(texts, longest, frequent)
    tasks = max(1, total // (2 * _HELD))
    pointers = pointers.repartition(tasks, "lang", "lead").sortWithinPartitions("lang", "lead")
    return found.union(pointers.mapInArrow(_sorted_counts(least), _COUNTS)), totals


def collocations(
    docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5, absorbed: int = 100, **how
) -> DataFrame:
    """Per language the ``top`` phrases of two or more words by how much more often they occur than by chance.

    A phrase that occurs ``a`` times is cut in two, which occur ``l`` and
    ``r`` times among ``n`` words. Its score is ``1000 a n / (l r)``, rounded
    down, for the cut where that is lowest (ties: the first cut). Left out are
    phrases that occur in a longer one of ``least`` occurrences, if that has at
    least ``absorbed`` percent of theirs. Ties go to the more frequent, then to
    the first phrase in code-point order.

    Defined for odd rows: a null text is empty; texts without a language are
    one language, ``und``; repeated rows count each time; other columns are
    ignored.
    """
    found, totals = phrase_counts(docs, least, longest, **how)
    counts = saved(found, "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)
    size = F.size("words")

    def run(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    cuts = F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), run(F.lit(1), k).alias("left"), run(k + 1, size - k).alias("right")
    )))
    parts = phrases.select("lang", "phrase", F.col("n").alias("a"), cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    parts = parts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    parts = parts.join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    parts = parts.withColumns({f"__{c}": value for c, value in exact.items()})
    parts = parts.withColumn("score", F.expr("(1000 * __a * __n) div (__l * __r)"))
    scored = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: run(first, length)
    )))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    )
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # First within slices of a language, so that no task sorts a whole one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    inside = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(inside)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
