"""Corpus operators against plain Python on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (
    bpe,
    language,
    language_model,
    mixing,
    near_duplicates,
    quality,
    queries,
    recipes,
    repeats,
    rules,
    sharding,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = "abcdefghij"


def _prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(LETTERS), 4)) for _ in range(words))


BASE = _prose(1, 120)
TEXTS = [
    (1, BASE),
    (2, BASE.replace(" ", "  ", 3) + "\n"),
    (3, BASE.replace(" ", "\n", 5)),
    (4, BASE + " one more word"),
    (4, BASE + " one more word"),
    (5, None),
    (6, ""),
    (7, " \t\n"),
    (8, "Two words"),
    (9, "Two words"),
    (10, "It's 2024, isn't it?  café  x  y\0z \n\n end "),
    (11, _prose(2, 3000)),
    (12, _prose(3, 60) + " " + BASE[100:420] + " " + _prose(4, 60)),
    (13, "same line here\n" * 40),
    (None, _prose(5, 70)),
    (None, _prose(5, 70)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, and further columns named like those that operators make."""
    rows = [(i, t, "ab"[k % 2] if k % 5 else None, k, k, "x", 0.5) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size long, block long, id string, score double"
    ).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (13, 0), (5, None)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _text(row) -> str:
    return row or ""


def test_encoding_matches_whole_text_encoding_and_decodes(docs, vocabulary):
    for block_bytes in (1 << 24, 3000):
        rows = bpe.decode(bpe.encode(docs, vocabulary, block_bytes=block_bytes), vocabulary).collect()
        want = [(i, vocabulary.encoding.encode_ordinary(_text(t)), _text(t).encode()) for i, t in TEXTS]
        got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_likelihoods_by_single_words_are_exact(docs):
    held_out = F.col("id") == 12
    tokens = [(i, [*WORD.findall(_text(t).lower()), "</s>"]) for i, t in TEXTS]
    count = Counter(w for i, ws in tokens if i != 12 for w in ws)
    total, size = sum(count.values()), len(count)
    want = sorted(
        (str(i), len(ws), sum(w in count for w in ws), sum(math.log10((count[w] + 1) / (total + size + 1)) for w in ws))
        for i, ws in tokens
    )
    for block_bytes in (1 << 23, 3000):
        rows = language_model.score_texts(docs, held_out, block_bytes=block_bytes).collect()
        got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in rows)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(abs(g[3] - w[3]) < 1e-6 for g, w in zip(got, want))
        assert all(r.train_tokens == total and r.score < 0 and r.held_out == (r.doc_id == 12) for r in rows)


def test_mixture_beats_single_words_on_held_out_text(spark, data_root):
    rows = queries.document_likelihoods(spark, f"{data_root}/sf0.001").where("held_out")
    got = rows.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert got.score > got.base


def test_mixture_weights_follow_the_better_estimate():
    cell = lambda bucket, pair, word: (bucket << 40) | (pair << 20) | word
    weights = language_model.mixture_weights(np.array([cell(3, 1000, 960), cell(4, 0, 960)]), np.array([500.0, 500.0]), 1e-6)
    assert np.allclose(weights.sum(1), 1)
    assert weights[3].argmax() == 0 and weights[4].argmax() == 1


def test_rule_statistics(docs, labels):
    def expected(text):
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit)

    rows = rules.quality_rules(docs, labels).collect()
    assert sorted((str(r.doc_id), *(r[c] for c in rules.STATISTICS)) for r in rows) == sorted(
        (str(i), *expected(_text(t))) for i, t in TEXTS
    )
    failed = {r.doc_id for r in rows if r.base_failed}
    assert failed == {5, 6, 7, 8, 9, 10, 13}
    assert not any(r.kept for r in rows if r.base_failed)


def test_exact_duplicates(docs):
    same = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", _text(t))
    groups = Counter(same(t) for _, t in TEXTS)
    rows = recipes.exact_duplicates(docs).collect()
    digest = lambda t: hashlib.sha256(same(t).encode()).hexdigest()
    assert sorted((str(r.doc_id), r.group_size, r.text_sha256) for r in rows) == sorted(
        (str(i), groups[same(t)], digest(t)) for i, t in TEXTS
    )
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(map(digest, groups))
    assert {r.doc_id: r.keep_id for r in rows if r.doc_id} == {
        1: 1, 2: 2, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12, 13: 13
    }


def test_chunks_join_to_the_text_and_realign():
    text = _prose(6, 20_000).encode()
    assert b"".join(recipes.chunks(text)) == text
    assert b"".join(recipes.chunks(b"a" * 50_000)) == b"a" * 50_000
    shifted = set(recipes.chunks(b"moved " + text))
    assert sum(c in shifted for c in recipes.chunks(text)) > 0.9 * len(recipes.chunks(text))


def _near(texts):
    sets = []
    for _, text in texts:
        words = WORD.findall(_text(text))
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    return [[bool(a and i != j and len(a & b) >= 0.8 * len(a | b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)]


def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch):
    edits = [(100 + i, " ".join(w if (j * 7 + i) % 97 else f"new{i}" for j, w in enumerate(BASE.split()))) for i in range(60)]
    more = spark.createDataFrame(edits, "doc_id long, text string")
    linked = _near(TEXTS + edits)
    want = sorted((str(i), sum(own)) for (i, _), own in zip(TEXTS + edits, linked))
    for bucket, block in ((2048, 256), (16, 8)):
        monkeypatch.setattr(near_duplicates, "_BUCKET", bucket)
        monkeypatch.setattr(near_duplicates, "_BLOCK", block)
        rows = near_duplicates.near_duplicates(docs.select("doc_id", "text").union(more)).collect()
        assert sorted((str(r.doc_id), r.n_links) for r in rows) == want
        assert {r.class_id for r in rows if r.doc_id in (1, 2, 3, 4)} == {1}
        kept = Counter((r.class_id, r.n_links == 0) for r in rows if r.kept)
        assert kept[1, False] == 1


def test_repeated_passages(docs):
    texts = [_text(t).encode() for _, t in TEXTS]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = []
    for (doc_id, _), text in zip(TEXTS, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        want.append((str(doc_id), len(text), spans, bytes(b for b, g in zip(text, gone) if not g)))
    for block_bytes in (1 << 23, 2000):
        rows = repeats.remove_repeats(docs, block_bytes=block_bytes).collect()
        assert sorted((str(r.doc_id), r.n_bytes, len(r.removed), bytes(r.kept)) for r in rows) == sorted(want)


def test_shards_fit_their_limit(spark, docs, scratch_dir):
    rows = sharding.assign_shards(docs, 3000).collect()
    sizes, members = Counter(), Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
        members[r.shard] += 1
    assert len(rows) == len(TEXTS) and len(sizes) > 2
    assert all(size <= 3000 or members[shard] == 1 for shard, size in sizes.items())
    assert all(r.shard_bytes == sizes[r.shard] for r in rows)
    # No shard's prefix begins another's: each hash has one place.
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    alike = spark.createDataFrame([(1, "x" * 100)] * 50, "doc_id long, text string")
    spread = sharding.assign_shards(alike, 1000).groupBy("shard").agg(F.sum("n_bytes").alias("n")).collect()
    assert max(r.n for r in spread) <= 1000


def test_written_shards_hold_every_row_within_the_limit(spark, docs, scratch_dir):
    odd = [(None, "x" * 900, "a"), (None, "y" * 900, None), (None, None, "b"), (7, "z" * 900, "c"), (7, "z" * 900, "c")]
    odd = docs.select("doc_id", "text").withColumn("shard", F.lit("own")).union(
        spark.createDataFrame(odd, "doc_id long, text string, shard string")
    )
    sharding.write_shards(odd, scratch_dir + "/shards", 1000)
    written = spark.read.parquet(scratch_dir + "/shards")
    assert Counter(map(tuple, written.select(*odd.columns).collect())) == Counter(map(tuple, odd.collect()))
    sizes = written.groupBy("shard_").agg(F.sum(F.octet_length("text")).alias("n"), F.count("*").alias("rows")).collect()
    assert all((r.n or 0) <= 1000 or r.rows == 1 for r in sizes)


def test_mix_reaches_its_targets(docs):
    mix = mixing.mix_sources(docs, block_words=16)
    rows = mixing.words_taken(mix).collect()
    assert sorted((str(r.doc_id), r["size"]) for r in rows) == sorted((str(i), len(WORD.findall(_text(t)))) for i, t in TEXTS)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    again = mixing.words_taken(mixing.mix_sources(docs.repartition(3), block_words=16)).collect()
    key = lambda r: (str(r.doc_id), r["size"], r.taken)
    assert sorted(map(key, again)) == sorted(map(key, rows))
    texts = mixing.mixed_texts(docs, mix)
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == sum(r.taken for r in rows)


def test_quality_scores_on_held_out_labels(spark, data_root, docs, labels):
    folder = f"{data_root}/sf0.01"
    marks = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_quality(spark, folder).where("held_out").join(marks, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93
    machine = quality.fit_quality(docs, labels)
    scores = [r.s for r in docs.select(quality.quality_score(machine).alias("s")).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    assert quality.fit_quality(docs, labels.where("quality > 5")) is None
    assert docs.select(quality.quality_score(None).alias("s")).first().s == 0.5


def test_pairwise_score_equals_the_sum_over_pairs():
    x = quality.features([b"a few words here", b""], 64)
    rng = np.random.default_rng(0)
    size = 64 + len(quality.STRUCTURE)
    machine = quality.FactorisationMachine(rng.normal(size=size), rng.normal(size=(size, 3)), 64)
    for row in range(2):
        full = np.zeros(size)
        full[x.words[x.bounds[row] : x.bounds[row + 1]]] = x.weights[x.bounds[row] : x.bounds[row + 1]]
        full[64:] = x.dense[row]
        value = full @ machine.linear + sum(
            full[i] * full[j] * (machine.vectors[i] @ machine.vectors[j]) for i in range(size) for j in range(i)
        )
        assert abs(machine.score(x)[row] - 1 / (1 + math.exp(-value))) < 1e-4


def test_page_languages_weigh_text_and_address(spark):
    # Made-up languages: one of the letters a to e, one of f to j.
    speak = lambda seed, letters: _prose(seed, 200).translate(str.maketrans(LETTERS, letters * 2))
    known = [(speak(i, "abcde"), "xx") for i in range(5)] + [(speak(i, "fghij"), "yy") for i in range(5)] + [(None, "xx"), ("q", None)]
    model = language.text_model(spark.createDataFrame(known, "text string, lang string"))
    page = lambda text, lang: f"<html lang='{lang}'><script>{speak(9, 'abcde')}</script><p>{text}</p></html>"
    rows = [(i, f"https://a.site.xx/{i}", page(speak(20 + i, "abcde"), "xx")) for i in range(6)]
    rows += [(10 + i, f"https://b.other.yy/{i}", page(speak(40 + i, "fghij"), "yy")) for i in range(6)]
    # Wrongly declared; no text at all; nothing known.
    rows += [(20, "https://b.other.yy/z", page(speak(60, "fghij"), "xx")), (21, "https://b.other.yy/", None), (22, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("lang", F.lit("clash"))
    got = {r.page_id: r for r in language.identify(pages, model).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang == "xx" for i in range(6))
    assert all(got[i].lang == "yy" for i in [*range(10, 16), 20, 21])
    assert got[22].lang in ("xx", "yy") and got[22].host is None


def test_empty_tables(spark, docs, labels, vocabulary):
    none = docs.where("doc_id < 0")
    tables = [
        bpe.decode(bpe.encode(none, vocabulary), vocabulary),
        language_model.score_texts(none, F.lit(False)),
        rules.quality_rules(none, labels),
        recipes.exact_duplicates(none),
        near_duplicates.near_duplicates(none),
        repeats.remove_repeats(none),
        sharding.assign_shards(none),
        mixing.words_taken(mixing.mix_sources(none)),
        none.select(quality.quality_score(quality.fit_quality(none, labels))),
        language.identify(
            spark.createDataFrame([], "page_id long, url string, html string"),
            language.text_model(spark.createDataFrame([], "text string, lang string")),
        ),
    ]
    assert [t.count() for t in tables] == [0] * len(tables)


def test_repeated_stretches_fill_all_parts_evenly():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 123, 300_000, np.uint8).tobytes()
    names = repeats._Block.read([text], 200).name
    filled = np.bincount((names >> np.uint64(58)).astype(int), minlength=64)
    assert filled.min() > 0 and filled.max() < 3 * filled.mean()


def test_sample_by_hash_is_the_same_however_ids_repeat(spark):
    columns = "doc_id long, " + ", ".join(f"{c} long" for c in rules.STATISTICS)
    for ids in (range(3000), [None] * 300, [i % 3 for i in range(300)]):
        rows = spark.createDataFrame([(x, *[i] * len(rules.STATISTICS)) for i, x in enumerate(ids)], columns)
        whole = rows.orderBy(F.xxhash64("doc_id"), *rules.STATISTICS).limit(50).toPandas()
        assert rules._first_by_hash(rows, "doc_id", 50).equals(whole)
