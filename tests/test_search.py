"""The search index: words are counted inside each text, and a search finds the same texts by them."""

from __future__ import annotations

from collections import Counter

from reviewlens.operators.search import build_index, search, with_word_counts
from reviewlens.store import Store

# Made-up texts: repeated words, other letters, no words at all.
TEXTS = ["b a B c a a", "one", "", "?! -", "Été été 12 12 x", "a"]


def test_words_are_counted_without_a_shuffle(spark, capsys):
    counted = with_word_counts(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    found = {r.text: (r.length, {c.word: c.times for c in r.counts}) for r in counted.collect()}
    words = {t: [w for w in t.lower().split() if w.isalnum()] for t in TEXTS}
    assert found == {t: (len(w), dict(Counter(w))) for t, w in words.items()}
    counted.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_search_finds_the_best_texts(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    build_index(spark.createDataFrame([(t,) for t in [*TEXTS, "a", None]], "text string"), "text", store, "index")
    rows = search(store, "index", spark.createDataFrame([("A",), ("nothing",), ("x one",)], "q string"), "q").collect()
    found = {(r.q, r.rank): (r.text, r.n_found) for r in rows}
    assert found == {
        ("A", 1): ("a", 2),
        ("A", 2): ("b a B c a a", 2),
        ("x one", 1): ("one", 2),
        ("x one", 2): ("Été été 12 12 x", 2),
    }
