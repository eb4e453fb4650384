"""Source mixing against a plain computation of the targets, on made-up sources of very different sizes."""

from __future__ import annotations

from collections import defaultdict

import pytest

from reviewlens.llm import mixing

SIZES = {"a": [3, 40], "b": [700] * 3, "c": [131], "d": [9000, 1], "e": [1, 1], "é": [300] * 4, None: [5000]}


def _targets(sizes: dict, share: float = 1.5, most: float = 2.0) -> dict:
    """Targets in which the surplus of full sources is shared again until none is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        left = share * sum(map(sum, sizes.values())) - sum(full.values())
        free = sum(w for s, w in weight.items() if s not in full)
        got = {s: left * w / free for s, w in weight.items() if s not in full}
        over = {s: most * sum(sizes[s]) for s, t in got.items() if t > most * sum(sizes[s])}
        if not over:
            return full | got
        full |= over


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(s, n) for s, sizes in SIZES.items() for n in sizes]
    texts = [(i, " ".join(f"w{j}" for j in range(n)), s) for i, (s, n) in enumerate(rows)]
    return spark.createDataFrame(texts, "doc_id long, text string, source string")


def test_every_source_meets_its_target_however_small(sources):
    rows = mixing.words_taken(mixing.mix_sources(sources)).collect()
    taken, want = defaultdict(int), _targets(SIZES)
    for r in rows:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(want[r.source])
        assert r.taken <= 2 * r.size
    assert {s: taken[s] for s in SIZES} == {s: round(t) for s, t in want.items()}


def test_texts_hold_the_words_taken_in_their_order(spark, sources):
    repeated = sources.union(sources.where("doc_id = 2")).union(sources.where("doc_id = 2"))
    mix = mixing.mix_sources(repeated, share=0.9, block_words=16)
    taken = defaultdict(int)
    for r in mixing.words_taken(mix).collect():
        taken[r.doc_id] += r.taken
    texts = mixing.mixed_texts(repeated, mix)
    assert texts.columns == repeated.columns
    found, ranges = defaultdict(int), 0
    for r in texts.collect():
        places = [int(w[1:]) for w in r.text.split()]
        assert places == sorted(set(places))
        ranges = max(ranges, sum(b - a > 1 for a, b in zip(places, places[1:])))
        found[r.doc_id] += len(places)
    assert ranges > 100  # a long text taken in many places
    assert found == {doc: n for doc, n in taken.items() if n}
