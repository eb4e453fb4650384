"""Test-set passages, spelling variants and phrases against plain Python, on small made-up tables with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.llm import decontamination, phrases, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _prose(seed: int, words: int, letters: str = "abcde", size: int = 3) -> str:
    """Made-up words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), size)) for _ in range(words))


# ---------------------------------------------------------------- test-set passages

ITEM = _prose(1, 30)
ITEMS = [(1, ITEM), (2, "Only four words, here"), (2, "Only four words, here"), (10, " ".join(ITEM.split()[:12])), (3, None), (4, "...")]
ITEMS += [(None, "an item é1 without id")]
DOCS = [
    (1, "Before. " + ITEM.upper().replace(" ", ",\n ", 3) + " after", "x"),
    (2, " ".join(ITEM.split()[:9]) + " not enough", "x"),
    (3, "so ONLY four... words here-only four words here!", "x"),
    (4, None, "x"),
    (5, "", None),
    (6, _prose(2, 200) + " " + " ".join(ITEM.split()[5:17]) + " " + _prose(3, 200), "x"),
    (6, "An item É1 without id; an item é1 without id", "x"),
    (7, "four words here", "x"),
]


def _expected_hits(text: str | None, width: int) -> tuple[int, int, list[str]]:
    read = lambda t: re.findall(decontamination.WORD, (t or "").translate(LOWER))
    words, hit, items = read(text), set(), set()
    for item, item_text in ITEMS:
        own = read(item_text)
        size = min(width, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in runs:
                hit.update(range(i, i + size))
                items.add("" if item is None else str(item))
    return len(words), len(hit), sorted(items)


@pytest.fixture(scope="module")
def leaky(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, items string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("portion", [500_000, 7])
def test_leaks_equal_a_plain_search(leaky, portion):
    docs, items = leaky
    rows = decontamination.mark_leaks(docs, items, portion=portion).collect()
    got = sorted((r.doc_id, r.text or "", r["__leak"].n_words, r["__leak"].n_hit, r["__leak"]["items"]) for r in rows)
    assert got == sorted((i, text or "", *_expected_hits(text, 10)) for i, text, _ in DOCS)


def test_passages_are_cut_out_or_documents_left_out(leaky):
    docs, items = leaky
    rest = {(r.doc_id, r.text) for r in decontamination.without_leaks(docs, items).collect()}
    assert rest >= {(1, "Before.  after"), (3, "so !"), (4, None), (5, ""), (7, "four words here")}
    assert (6, _prose(2, 200) + "  " + _prose(3, 200)) in rest
    clean = decontamination.without_leaks(docs, items, whole=True)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, text, _ in DOCS if not _expected_hits(text, 10)[1]]


def test_no_test_items_and_no_documents(leaky):
    docs, items = leaky
    assert decontamination.mark_leaks(docs, items.limit(0)).where("__leak.n_hit > 0").isEmpty()
    assert decontamination.mark_leaks(docs.limit(0), items).isEmpty()


# ---------------------------------------------------------------- spelling variants


def _near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected_forms(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    form = {}
    for word, n in counts.items():
        best = min(((-counts[x], x) for x in near[word]), default=(0, ""))
        if -best[0] >= ratio * n:
            form[word] = best[1]
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        own = form.get(word)
        out.add((word, own, root, n, len(near[word]), counts.get(own)))
    return out


@pytest.mark.parametrize("most", [8192, 5])
def test_variants_equal_comparing_all_pairs(spark, most):
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("aabé"), size)) for size in (7, 8, 9, 12) for _ in range(90)}
    words |= {"x" * n for n in range(7, 15)} | {"y" * 3000, "y" * 3001, "y" * 1500 + "z" + "y" * 1500}
    counts = {w: int(10 ** rng.integers(1, 6)) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling.spelling_variants(table, most=most).collect()}
    assert got == _expected_forms(counts, 10)


def test_word_counts_and_an_empty_vocabulary(spark):
    texts = ["Running RUNNING running2running", None, "", "short words", "éclairs éclairs Éclairs", "once-only"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = spelling.word_counts(docs)
    assert {tuple(r) for r in counts.collect()} == {("running", 4), ("éclairs", 2)}
    assert spelling.spelling_variants(counts.limit(0)).isEmpty()


# ---------------------------------------------------------------- phrases


def _expected_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {p[i : i + k]: 0 for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    parts[p[i : i + k]] = max(parts[p[i : i + k]], a)
        scored = []
        for p, a in often.items():
            if parts.get(p, 0) < a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most", [1_000_000, 40, 3])
def test_phrases_equal_a_plain_count(spark, most):
    rows = [(lang, _prose(seed, 400, "abé", 1).replace("a b", "a, b", 9)) for seed, lang in enumerate(["en", "de", None, "en"])]
    rows += [("en", "New York City is big.\nnew york\tcity\n"), ("en", None), ("en", ""), ("fr", "!?"), ("en", "x " * 500)] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = phrases.collocations(docs, top=40, least=5, most=most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _expected_phrases(rows, 5, 40)
    assert phrases.collocations(docs.limit(0)).isEmpty()
