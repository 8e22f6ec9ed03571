"""Corpus operators against plain Python on small texts made up for these tests."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import decontaminate, language, near_dedup, personal_data, pieces, quality, repeats, sharding, topk, toxicity
from tidewater.llm.components import component_roots

DOCS = "doc_id bigint, text string, lang string, score double"
ODD = [(90, None, None, 1.0), (91, "", "en", None), (92, " \n ", "en", 0.0), (None, "a text without an id", "en", 0.0), (93, "é漢😀" * 40, None, 0.0)]


def _words(seed: int, number: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(number)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies and near copies, a shared passage, repeated rows, and odd rows."""
    base, shared = _words(1, 120), _words(2, 30)
    rows = [(i, " ".join(base[:i * 7] + ["new"] + base[i * 7 + 1:]), "en", 0.5) for i in range(12)]
    rows += [(20 + i, " ".join(_words(30 + i, 50) + shared + _words(60 + i, 50)), "fr", 0.5) for i in range(6)]
    rows += [(40, rows[3][1], "en", 0.1), (41, "ab " * 200, "en", 0.1), rows[0]]
    return spark.createDataFrame(rows + ODD, DOCS).repartition(3).persist()


def test_near_duplicate_groups(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))} if (w := t.split()) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert len(found) == docs.count()
    assert {r.id: (r.n_shingles, r.component_id) for r in found if r.id is not None} == {i: (len(sets[i]), group[i]) for i in sets}


def test_copies_of_copies_form_one_group(spark):
    rng = random.Random(0)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(200)]]
    while len(texts) < 800:
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(3, 4)):
            copy[rng.randrange(200)] = f"w{rng.randrange(5000)}"
        texts.append(copy)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(rows, 3, 85).collect()} == {0}


def test_union_find(spark):
    chain = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (50, 60), (7, 7), (None, 3)]
    roots = dict(component_roots(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert roots == {**{i: 1 for i in range(2, 31)}, 50: 40, 60: 40}


def test_repeated_passages(docs):
    rows = docs.where("doc_id <> 0").collect()
    seen, removed = set(), {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        removed[row.doc_id] = len({k + j for k, w in enumerate(windows) if w in seen for j in range(50)})
        seen.update(windows)
    found = repeats.repeated_passages(docs.where("doc_id <> 0")).collect()
    assert {r.id: r.n_removed for r in found} == removed


@pytest.mark.parametrize("block", [400_000, 60])
def test_benchmark_passages(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [(1, " ".join(_words(2, 30)[3:18]).upper()), (2, "new"), (3, None), (4, "!?"), (5, "absent words")]
    found = decontaminate.mark_benchmark_passages(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(found) == docs.count()
    for row in found:
        want = (15, ["1"]) if row.doc_id in range(20, 26) else (1, ["2"]) if row.doc_id in (*range(12), 40) else (0, [])
        assert (row.n_hit, row.hit_items) == want
        assert all(row.text[s.begin:s.end].split() for s in row.hit_spans)


def test_languages(spark, docs):
    texts = [(i, " ".join(_words(i % 20, 60)) + (" the of and" if i % 2 else " der und ist"), "en" if i % 2 else "de", 0.0) for i in range(80)]
    model = language.learn_languages(spark.createDataFrame(texts, DOCS))
    ask = spark.createDataFrame([(1, "the and of", None, 0.0), (2, "und der", None, 0.0), *ODD], DOCS)
    found = {r.doc_id: r.lang_pred for r in language.identify_language(ask, model).collect()}
    assert (found[1], found[2], found[90], found[91], found[92]) == ("en", "de", "und", "und", "und")


def test_personal_data():
    # Identifiers made up for this test.
    text = "x a.b@c.de_f@g.h.i 1.2.3.4.5.6.7.8 256.1.1.1 or 4111 1111 1111 1111, +1 (555) 010-9999 or " + "1" * 5000
    found = [(k, text[b:e]) for k, b, e in personal_data.direct_identifiers(text)]
    assert found == [("email", "a.b@c.de"), ("email", "_f@g.h.i"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_revealing_terms(spark):
    # People and numbers made up for this test.
    rows = [(i, f"{' '.join(_words(i, 9))} zorblax +1 555 010 1234 {' '.join(_words(i + 500, 9))}", "en", 0.0) for i in range(6)]
    rows += [(i, " ".join(_words(i, 30)), "en", 0.0) for i in range(10, 60)] + [(70, "only zorblax here", "en", 0.0), *ODD]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS))
    clean = {r.doc_id: r.text for r in personal_data.generalise(found).collect()}
    assert clean[70] == "only [TERM] here" and "[PHONE]" in clean[0] and "1234" not in clean[0] and clean[90] is None


def test_toxicity(spark):
    # Harmless stand-ins for insults.
    texts = [(i, " ".join(_words(i, 40) + (["zonkhead", "plurgwit"] if i % 4 == 0 else []) + _words(i + 900, 5)), "en", 0.0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(spark.createDataFrame(texts, DOCS), labels)
    scores = model.score(pa.array(["you zonkhead", "you z-o-n-k-h-e-a-d!", "you zonkkhead", "abcd efgh", "", None]))
    assert (scores[:3] >= 0.7).all() and (scores[3:] < 0.7).all()


def test_quality_model(spark):
    texts = spark.createDataFrame([(" ".join(_words(i % 7, 60)),) for i in range(20)], "text string")
    words = np.unique(np.concatenate([quality._words(pa.array([r.text]))[0] for r in texts.collect()]))
    model = quality.smooth(quality.count_pairs(texts, words), words, 0, np.array([9, 5, 3, 2]))
    counts = {r.pair: r.n for r in quality.count_pairs(texts, words).collect()}
    size = len(words) + quality.FIRST_WORD
    pairs = np.arange(size)[:, None] << quality.WORD_BITS | np.arange(size)
    n = np.array([counts.get(p, 0) for p in pairs.ravel().tolist()])
    assert np.allclose(np.exp(model.log_chance(pairs.ravel(), n)).reshape(size, size).sum(axis=1), 1, atol=1e-9)


def _plain_perplexities(rows: list[tuple], trusted: set[int], vocabulary: int) -> dict[int, float]:
    """Perplexity by dictionaries: pairs that a trusted text alone has are unseen for it."""
    split = {i: re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", t.lower()) for i, t in rows if t}
    seen = Counter(w for i in split if i in trusted for w in split[i])
    least = next(k for k in itertools.count(1) if sum(n >= k for n in seen.values()) <= vocabulary)
    known = {w for w, n in seen.items() if n >= least}
    lines = {i: ["<edge>", *[w if w in known else "<other>" for w in t], "<edge>"] for i, t in split.items()}
    pairs, texts = Counter(), Counter()
    for i in trusted & lines.keys():
        pairs.update(zip(lines[i], lines[i][1:]))
        texts.update(set(zip(lines[i], lines[i][1:])))
    before = Counter(w for _, w in pairs)

    def cuts(counts: Counter) -> list[float]:
        a, b, c, d = (max(sum(n == k for n in counts.values()), 1) for k in (1, 2, 3, 4))
        y = a / (a + 2 * b)
        return [0, *[min(max(x, 0), top) for x, top in ((1 - 2 * y * b / a, 0.95), (2 - 3 * y * c / b, 1.95), (3 - 4 * y * d / c, 2.95))]]

    high, low = cuts(pairs), cuts(before)
    free = sum(low[min(n, 3)] for n in before.values()) / len(pairs)
    total, spare = Counter(), Counter()
    for (v, _), n in pairs.items():
        total[v] += n
        spare[v] += high[min(n, 3)]

    def chance(v: str, w: str, n: int) -> float:
        p = (before[w] - low[min(before[w], 3)]) / len(pairs) + free / (len(known) + 2)
        p = (n - high[min(n, 3)] + spare[v] * p) / total[v] if total[v] else p
        return p / max(len(seen) - len(known), 1) if w == "<other>" else p

    return {i: math.exp(-sum(math.log(chance(v, w, pairs[v, w] if i not in trusted or texts[v, w] > 1 else 0)) for v, w in zip(t, t[1:])) / (len(t) - 1))
            for i, t in lines.items()}


@pytest.mark.parametrize(("vocabulary", "held"), [(1000, 1000), (40, 0), (40, 25)])
def test_quality_of_texts(spark, vocabulary, held):
    rng, words = random.Random(5), _words(5, 60)
    rows = [(i, " ".join(rng.choices(words, range(60, 0, -1), k=rng.randint(1, 50))) + rng.choice([".", " !?", ""])) for i in range(80)]
    rows += [(80, rows[0][1]), (81, "Never, seen: WORDS"), (82, ""), (83, None), (84, " \n ")]
    trusted = {*range(0, 80, 2), 82, 83, 999}
    docs = spark.createDataFrame([(i, t, "en" if (i or 1) % 3 else "fr") for i, t in [*rows, rows[1], (None, rows[1][1])]], "doc_id bigint, text string, lang string").repartition(3)
    found = quality.judge_quality(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id bigint"), 0.9, most_words=vocabulary, most_held=held).collect()
    want = _plain_perplexities(rows, trusted, vocabulary)
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i in [*range(85), 1, None])
    for r in found:
        i = 1 if r.doc_id is None else r.doc_id
        assert r.perplexity == (pytest.approx(want[i], rel=1e-5) if i in want else None)
        same = sorted(want[j] for j in trusted & want.keys() if bool(j % 3) == (r.lang == "en"))
        assert r.threshold == pytest.approx(same[math.ceil(0.9 * len(same)) - 1], rel=1e-5)
        assert r.good == (i in want and r.perplexity <= r.threshold)


def test_quality_frees_its_disk_step_by_step(spark):
    """Of its shuffles, only that of the kept pair counts may still have files in the end."""
    folders = [str(d) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffles() -> set[str]:
        return {f.name.split("_")[1] for d in folders for f in Path(d).rglob("shuffle_*.data")}

    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffles(), spark.conf.get(name)
    texts = spark.createDataFrame([(i, " ".join(_words(i % 9, 40))) for i in range(40)], "doc_id bigint, text string")
    scored = quality.score_texts(texts, spark.range(20).toDF("doc_id"), most_held=0)
    end = time.monotonic() + 10
    while len(shuffles() - before) > 1 and time.monotonic() < end:
        time.sleep(0.1)
    assert len(shuffles() - before) <= 1
    assert spark.conf.get(name) == setting and scored.where("perplexity > 0").count() == 40


def test_shuffled_words_are_poor_text(spark):
    sentences = [_words(i, 12) for i in range(30)]
    rng = random.Random(3)
    texts = [[w for s in rng.sample(sentences, 6) for w in s] for _ in range(120)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(1000 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id bigint, text string, lang string")
    found = quality.judge_quality(docs, spark.range(60).toDF("doc_id")).where("good").select("doc_id").collect()
    assert len(found) > 110 and all(r.doc_id < 1000 for r in found)


def test_pieces_match_the_library(docs):
    serialized = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    for row in pieces.add_pieces(docs, serialized).collect():
        assert row.round_trip and row.piece_ids == (None if row.text is None else library.encode(row.text))


def test_top_products(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-3, 4, (700, 6))
    vectors = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(None, [1.0]), (900, None)], "vec_id bigint, x array<double>")
    found = topk.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect()
    want = [(q, n + 1, i, s) for q in range(0, 700, 100) for n, (s, i) in enumerate(
        [(-a, b) for a, b in sorted((-int(x[q] @ x[i]), i) for i in range(700) if i != q)[:5]])]
    assert [tuple(r) for r in found] == want


def test_shards(spark, docs):
    rows = docs.select("doc_id", F.length("text").alias("size"))
    found = sharding.shuffle_into_shards(rows, 7).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(found) == docs.count()
    assert sharding.shuffle_into_shards(rows.limit(0), 7).count() == 0


def test_hypergeometric_draws():
    rng = random.Random(4)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3


def test_stages_keep_columns(spark, docs, tables):
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, tables).columns == docs.columns, name
    assert corpus_pipeline.keep_one_per_group(spark, docs, tables).where("doc_id < 12").count() == 1


def test_one_per_group_loses_no_other_text(spark):
    one, two, three = (" ".join(_words(seed, 40)) for seed in (100, 101, 102))
    rows = [(1, one), (7, one), (7, two), (7, two), (None, one), (None, three), (None, three)]
    found = corpus_pipeline.keep_one_per_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, one), (7, two), (None, three)], key=str)


def test_short_answers_drop_only_their_copies(spark, tmp_path):
    passage = " ".join(_words(110, 12))
    spark.createDataFrame([(1, "Paris"), (2, passage), (3, None), (4, "!?")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "We went to Paris in spring."), (2, "paris!"), (3, f"so {passage} then"), (4, None), (5, "?"), (6, "Paris " + "and more " * 20)]
    found = corpus_pipeline.drop_benchmark_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path))
    assert sorted(r.doc_id for r in found.collect()) == [1, 4, 5, 6]


def test_benchmark_copies_take_one_pass(spark, docs, tmp_path):
    spark.createDataFrame([(1, "new"), (2, " ".join(_words(2, 30)))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_letters_of_every_plane_are_words(spark):
    """Languages of made-up words, one of them in letters beyond 16 bits; a column has a name the library uses."""
    rows = [(i, text, lang, i) for i, (text, lang) in enumerate([("𠮷𠮷 𠮷野", "ja"), ("some plain words", "en")] * 5)]
    rows += [(100, "𠮷𠮷", None, 1), (101, "plain", None, 1), (102, "12 😀 ?!", None, 1), (103, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, __text long")
    model = language.learn_languages(docs.where("lang IS NOT NULL"))
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, model).collect()}
    assert [found[i] for i in (100, 101, 102, 103)] == ["ja", "en", "und", "und"]
