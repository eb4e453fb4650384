"""What must hold at any size: messages between blocks, recall at the threshold, and many languages."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from reviewlens.llm import language, near_duplicates
from reviewlens.llm.exchange import runs_by_part


@pytest.mark.parametrize("parts", [1, 7, 1_000_000])
def test_messages_never_outnumber_keys(parts):
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 500, np.uint64))
    asked, runs = runs_by_part(keys, parts)
    assert len(asked) == len(runs) <= min(parts, len(keys))
    assert (np.diff(asked) > 0).all() and 0 <= asked[0] and asked[-1] < parts
    assert np.array_equal(np.concatenate([keys[a:b] for a, b in runs]), keys)
    assert all(int(k) * parts >> 64 == p for p, (a, b) in zip(asked.tolist(), runs) for k in keys[a:b])
    assert not runs_by_part(keys[:0], parts)[1]


def _edited(words: list[str], places: list[int], mark: str) -> list[str]:
    return [f"{mark}{i}" if i in places else w for i, w in enumerate(words)]


def _links(texts: list[list[str]]) -> tuple[int, float]:
    """Pairs with a similarity of 0.8 or more, counted from both ends, and the mean similarity of these."""
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    found = [len(a & b) / len(a | b) for i, a in enumerate(sets) for b in sets[:i] if a & b]
    alike = [x for x in found if x >= 0.8]
    return 2 * len(alike), sum(alike) / len(alike)


@pytest.mark.parametrize("bucket", [2048, 16])
def test_recall_of_pairs_just_above_the_threshold(spark, monkeypatch, bucket):
    rng = random.Random(11)
    texts = []
    for pair in range(150):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        texts += [words, _edited(words, [20, 70, 120, 170], f"p{pair}x")]
    # One group whose members all differ from each other, so that buckets stay dense.
    words = [f"g{rng.randrange(5000)}" for _ in range(200)]
    texts += [_edited(words, rng.sample(range(10, 190, 6), 2), f"m{i}x") for i in range(80)]
    want, similarity = _links(texts)
    assert similarity < 0.83

    monkeypatch.setattr(near_duplicates, "_BUCKET", bucket)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = sum(r.n_links for r in near_duplicates.near_duplicates(docs).collect())
    assert 0.9 * want <= got <= want


def test_many_languages_equal_a_plain_computation(spark):
    # Made-up languages: each writes one three-letter word only.
    names = [f"l{chr(97 + i // 8)}{chr(97 + i % 8)}" for i in range(48)]
    model = language.text_model(spark.createDataFrame([(f"{n} " * 20, n) for n in names], "text string, lang string"))
    assert model.languages == names
    rng = random.Random(5)
    rows = []
    for i in range(150):
        lang, declared = rng.choice(names), rng.choice(names)
        host = f"h{i % 9}.d{i % 4}.{names[i % 5]}"
        rows.append((i, f"https://{host}/{i}", f"<html lang='{declared}'><p>{lang} {lang}</p>" if i % 10 else None, host, declared if i % 10 else ""))
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = {r.page_id: r for r in language.identify(pages, model).collect()}

    size = len(names)
    texts, posteriors = [], []
    for _, _, markup, _, _ in rows:
        codes = language._sequences(language.visible_text(markup or "").encode())
        scores = [0.1 * sum(float(model.log_probability[c, j]) for c in codes) for j in range(size)]
        odds = [math.exp(s - max(scores)) for s in scores]
        texts.append(scores)
        posteriors.append([o / sum(odds) for o in odds])
    keys = [{"host": h, "domain": ".".join(h.split(".")[-2:]), "suffix": h.split(".")[-1], "declared": d} for *_, h, d in rows]
    shares = [1 + sum(p[j] for p in posteriors) for j in range(size)]
    shares = [s / sum(shares) for s in shares]
    for i, own in enumerate(keys):
        total = {k: [sum(p[j] for p, other in zip(posteriors, keys) if other[k] == v) for j in range(size)] for k, v in own.items()}
        prior = shares
        for k in ("domain", "host"):
            rest = [max(total[k][j] - posteriors[i][j], 0) for j in range(size)]
            prior = [(rest[j] + 4 * prior[j]) / (sum(rest) + 4) for j in range(size)]
        scores = [texts[i][j] + math.log(prior[j]) for j in range(size)]
        for k in ("declared", "suffix"):
            if own[k]:
                scores = [s + math.log((total[k][j] + shares[j]) / (sum(total[k]) + 1) / shares[j]) for j, s in enumerate(scores)]
        assert got[i].probability == pytest.approx(1 / sum(math.exp(s - max(scores)) for s in scores), rel=1e-4)
        assert scores[names.index(got[i].lang)] == pytest.approx(max(scores), abs=1e-6)
