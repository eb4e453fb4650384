"""Finding and removing passages of test sets in training texts.

Every run of neighbouring words of the test items is put, in normal form, into
a hash set that each task holds in memory. Texts are read once: a window of
words whose hash is in the set is compared word by word, and words inside a
true match count as hit. From the hits follow the passages to cut out, or the
documents to leave out.

A test set larger than one task should hold is taken in portions, each
scanned in the same way and added to what the portions before it found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm import textbytes as tb
from reviewlens.llm.tables import saved

#: Words after lower-casing A-Z: digits, letters a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The same reading for single bytes: A-Z in lower case, what stands between words as spaces.
_READ = bytes(
    b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FILTER = np.uint64(64 - 22)  # windows are first looked up by this many leading bits of their hash

_LEAK = (
    "n_words bigint, n_hit bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>, hit binary, "
    "rest string"
)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_LEAK_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))]
    + [("hit", pa.binary()), ("rest", pa.string())]
)


def test_windows(benchmark: DataFrame, width: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``window`` and ``item``: each run of ``width`` words of each item, or all words of a shorter item."""
    words = F.regexp_extract_all(F.translate(F.col(text_col), _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    window = F.transform(starts, lambda i: F.array_join(F.slice("words", i, width), " "))
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), words.alias("words"))
    return items.where(F.size("words") > 0).select(F.explode(window).alias("window"), "item").distinct()


class _Windows:
    """A portion of the test set: which items hold a window, and a quick filter by hash."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, list[str]] = defaultdict(list)
        for window, item in rows:
            self.items[window.encode()].append(item)
        texts = list(self.items)
        buffer, begins = tb.joined(texts)
        starts, hashes = tb.word_hashes(buffer)
        sizes = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
        self.hashes: dict[int, np.ndarray] = {}
        for width in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == width)
            first = np.searchsorted(starts, begins[own])
            self.hashes[width] = np.unique(tb.windows(hashes[first[:, None] + np.arange(width)].ravel(), width)[::width])
        self.filter = np.zeros(1 << 22, bool)
        for found in self.hashes.values():
            self.filter[found >> _FILTER] = True

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per window width the places where a window begins whose hash is in the set."""
        for width, known in self.hashes.items():
            found = tb.windows(hashes, width)
            at = np.flatnonzero(self.filter[found >> _FILTER])
            place = np.minimum(np.searchsorted(known, found[at]), len(known) - 1)
            yield width, at[known[place] == found[at]]


def _marked(texts: list[bytes | None], before: list[dict | None], windows: _Windows, cut: bool) -> list[dict]:
    """What the portion and those before it found in each text."""
    buffer, begins = tb.joined([(t or b"").translate(_READ) for t in texts])
    starts, hashes = tb.word_hashes(buffer)
    bounds = np.append(np.searchsorted(starts, begins), len(starts))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    ends = np.append(starts, len(buffer))[1:]
    cover = np.zeros(len(starts) + 1, np.int32)
    items: dict[int, set[str]] = defaultdict(set)
    for width, places in windows.candidates(hashes):
        for at in places[owner[places] == owner[places + width - 1]].tolist():
            found = windows.items.get(b" ".join(buffer[starts[at] : ends[at + width - 1]].tobytes().split()))
            if found:
                items[int(owner[at])].update(found)
                cover[at] += 1
                cover[at + width] -= 1
    hit = np.cumsum(cover[:-1]) > 0
    out = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own, known = hit[a:b], before[i]
        if known and known["hit"] is not None:
            own = own | np.unpackbits(np.frombuffer(known["hit"], np.uint8), count=b - a).astype(bool)
            items[i].update(known["items"])
        spans, rest = [], texts[i] if cut else None
        if own.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(np.int8))) + a
            for first, last in zip(edges[::2], edges[1::2] - 1):
                end = starts[last] + len(buffer[starts[last] : ends[last]].tobytes().split(None, 1)[0].rstrip())
                spans.append({"start": int(starts[first] - begins[i]), "end": int(end - begins[i])})
            if cut:
                kept = zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(texts[i])])
                rest = b"".join(texts[i][x:y] for x, y in kept)
        out.append(
            {
                "n_words": int(b - a),
                "n_hit": int(own.sum()),
                "spans": spans,
                "items": sorted(items.get(i, ()), key=str.encode),
                "hit": np.packbits(own).tobytes() if own.any() else None,
                "rest": None if rest is None else rest.decode(),
            }
        )
    return out


def _scan(shared, text_at: int, leak_at: int | None, cut: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary()).to_pylist()
            before = [None] * len(texts) if leak_at is None else batch.column(leak_at).to_pylist()
            found, at = [], 0
            for some in tb.slices([t or b"" for t in texts]):
                own = slice(at, at + len(some))
                found += _marked(texts[own], before[own], shared.value, cut)
                at += len(some)
            columns = [c for i, c in enumerate(batch.columns) if i != leak_at]
            names = [n for i, n in enumerate(batch.schema.names) if i != leak_at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _LEAK_ARROW)], [*names, "__leak"])

    return run


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    portion: int = 500_000,
    cut: bool = False,
) -> DataFrame:
    """``docs`` with a struct ``__leak``: what of each text also stands in a test item.

    ``n_words`` and ``n_hit`` count the text's words and those inside a run
    of ``width`` words of an item (an item of fewer words is one run);
    ``spans`` are the hit passages as byte ranges of the UTF-8 text;
    ``items`` lists the items found, in code-point order. With ``cut``,
    ``rest`` is the text without the passages. Case of A-Z and everything
    between words are ignored. A task holds ``portion`` windows at a time.

    Defined for odd rows: a null or empty text has no words; items without
    words are never found; items with equal ids are one item, those with a
    null id the item ''; repeated documents are judged one by one; an empty
    test set hits nothing.
    """
    spark = docs.sparkSession
    windows = saved(test_windows(benchmark, width, item_col, item_text_col), "test-windows")
    portions = max(1, -(-windows.count() // portion))
    text_at, leak_at = docs.columns.index(text_col), None
    schema = T.StructType([*docs.schema.fields, T.StructField("__leak", T.StructType.fromDDL(_LEAK))])
    marked = docs
    for i in range(portions):
        rows = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(portions)) == i).collect()
        shared = spark.sparkContext.broadcast(_Windows([tuple(r) for r in rows]))
        marked = marked.mapInArrow(_scan(shared, text_at, leak_at, cut), schema)
        leak_at = len(docs.columns)
        if i < portions - 1:
            marked = saved(marked, "marked-texts")
    return marked


def without_leaks(docs: DataFrame, benchmark: DataFrame, whole: bool = False, text_col: str = "text", **how) -> DataFrame:
    """``docs`` without what test items hold: hit passages cut out, or with ``whole`` the hit documents left out."""
    marked = mark_leaks(docs, benchmark, text_col=text_col, cut=not whole, **how)
    if whole:
        return marked.where("__leak.n_hit = 0").select(*docs.columns)
    rest = F.when(F.col("__leak.n_hit") > 0, F.col("__leak.rest")).otherwise(F.col(text_col))
    return marked.withColumn(text_col, rest).select(*docs.columns)
