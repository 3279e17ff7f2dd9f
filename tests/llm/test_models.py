"""Trained models on held-out rows, and exact vector search. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framewise.llm import pseudo_likelihood, quality_model, similarity_search, toxicity
from framewise.llm.text_arrays import blocks


@pytest.fixture(scope="module")
def corpus(spark):
    """Good texts, shouting ones of low quality, and ones with made-up rude words in many spellings."""
    random.seed(1)
    rows = []
    for i in range(900):
        words = [random.choice(["ta", "ri", "mo", "lu"]) + random.choice(["ren", "sil", "dok", "vam"]) for _ in range(random.randint(20, 80))]
        if i % 3 == 1:
            words = [w.upper() + "!!" for w in words]
        if i % 3 == 2:
            words[5] = "grobnak" + random.choice(["", "s", "ish", "ness", "et"])
        rows.append((i, " ".join(words), int(i % 3 != 1), int(i % 3 == 2)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize("module, label", [(quality_model, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, corpus, module, label):
    docs = corpus.select("doc_id", "text")
    model = module.fit(docs, corpus.drop("text"))
    scored = module.score(docs, model).join(corpus, "doc_id").where("held_out").collect()
    assert len(scored) > 100 and np.mean([r["predicted"] == r[label] for r in scored]) > 0.95
    odd = module.score(spark.createDataFrame([(1, None), (None, ""), (3, "x" * 100_000)], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and all(0 <= r["score"] <= 1 for r in odd)
    one_kind = module.fit(docs, corpus.where(f"{label} = 1"))
    assert module.score(docs.limit(5), one_kind).count() == 5 and module.score(docs.limit(0), model).count() == 0


def test_words_that_follow_from_their_neighbours_score_higher(spark):
    rng = random.Random(5)
    cycle = [f"w{i}" for i in range(20)]
    text = lambda: " ".join(cycle[(s + k) % 20] for s in [rng.randrange(20)] for k in range(200))
    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string").coalesce(2)
    number, model = pseudo_likelihood.fit(docs)
    shuffled = " ".join(rng.choices(cycle, k=200))
    odd = spark.createDataFrame([(1, text()), (2, shuffled), (3, None), (4, " ")], "doc_id long, text string")
    got = {r["doc_id"]: r["mean_log_probability"] for r in pseudo_likelihood.score(odd, number, model).collect()}
    assert got[1] > got[2] + 1 and got[1] > np.log(1 / 20) + 1 and got[3] is None and got[4] is None


def test_probabilities_of_a_hidden_word_add_up():
    model = pseudo_likelihood.Network.new()
    words = np.arange(pseudo_likelihood.WORDS)
    near = np.tile([1, 2, 3, 4], (len(words), 1))
    assert np.exp(model.log_probabilities(near, words)).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("sent", [1_000_000, 1500])
def test_probabilities_of_all_words_of_the_corpus_add_up(spark, monkeypatch, sent):
    monkeypatch.setattr(pseudo_likelihood, "_SENT", sent)
    words = [f"w{i}" for i in range(4000) for _ in range(1 + 4000 // (i + 1) + (i < 3000))]
    random.Random(3).shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i::50])) for i in range(50)], "doc_id long, text string").coalesce(2)
    vocabulary, model = pseudo_likelihood.fit(docs)
    alone = spark.createDataFrame([(i, f"w{i}") for i in range(4000)] + [(4000, "xqzvkj")], "doc_id long, text string")
    got = {r["doc_id"]: r["log_probability"] for r in pseudo_likelihood.score(alone, vocabulary, model).collect()}
    assert sum(np.exp(got[i]) for i in range(4000)) == pytest.approx(1, abs=1e-3)
    assert got[4000] < np.mean([got[i] for i in range(1000, 2000)]) - 0.5 and got[4000] < got[0] - 3


def test_search_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(0)
    middle = rng.normal(0, 1, (12, 6))
    points = np.concatenate([middle[rng.integers(0, 12, 900)] + rng.normal(0, 0.05, (900, 6)), np.tile(middle[:1], (300, 1))])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * 6), (5003, [1e8, 0.0]), (5004, []), (5050, [-4e9, 1e12])]
    vectors = similarity_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    monkeypatch.setattr(similarity_search, "_CANDIDATES", 400)
    got = sorted(tuple(r) for r in similarity_search.top_k(vectors, vectors.where("id % 50 = 0")).collect())
    known = {r["id"]: np.array(list(r["vector"]) + [0] * (6 - len(r["vector"])), object) for r in vectors.collect()}
    assert set(known) == set(range(1200)) | {5003, 5004, 5050}
    want = []
    for q in [i for i in known if i % 50 == 0]:
        scores = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)
        want += [(q, n + 1, i, -s if -2**63 <= -s < 2**63 else None) for n, (s, i) in enumerate(scores[:5])]
    assert got == sorted(want) and None not in [g[3] for g in got[:-5]]
    assert similarity_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_has_a_task_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(similarity_search, "_CANDIDATES", 10)
    vectors = spark.range(1, 201).selectExpr("id", "array(id, -id) as vector")
    found = similarity_search.top_k(vectors, vectors.where("id = 50"), 3)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(50, 1, 200, 20000), (50, 2, 199, 19900), (50, 3, 198, 19800)]


def test_hashes_do_not_depend_on_the_block():
    texts = pa.array(["alpha beta", None, "beta", "", "gamma alpha"])
    whole = [b.hashes(*b.words()[:2]).tolist() for b in blocks(texts)]
    parts = [b.hashes(*b.words()[:2]).tolist() for b in blocks(texts, most=6)]
    assert sum(whole, []) == sum(parts, []) and len(parts) > 2 and whole[0][0] == whole[0][-1]
