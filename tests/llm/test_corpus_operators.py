"""Corpus operators against plain brute force. All texts and vectors are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from specmart.llm import  mixing, near_vectors, nearest, passage_dedup, shingle_join

SCHEMA = "doc_id long, text string, source string, lang string, place int, n int, id int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    made = [None, "", " \n ", "one two", "one two", "la " * 3000, "ONE two"]
    for _ in range(12):
        long = rng.choices(words, k=120)
        made.append(" ".join(long))
        long[rng.randrange(120)] = "changed"
        made.append(" ".join(long[:60]) + "\n" + " ".join(long[60:]))
    made += [" ".join(rng.choices(words, k=9)) + "\n" + passage + "\n" + words[i] for i in range(5)]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "en", 1, 2, 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def components(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i]] + [label[j] for j in ids if i != j and linked(i, j)]) for i in ids}
        if new == label:
            return label
        label = new


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = words_of(text)
        stays = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                stays[at:at + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), stays.count(False), b" ".join(w for w, s in zip(words, stays) if s).decode())
    found = passage_dedup.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected


def test_passage_shared_by_many_documents_spreads_over_indexes(spark):
    shared = [f"s{i}" for i in range(24)]
    rows = [(i, " ".join([f"b{i}-{j}" for j in range(30)] + shared + [f"e{i}-{j}" for j in range(30)]))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    dealt = passage_dedup.deal_stretches(docs, index_symbols=4000).where("symbols is not null")
    held = [r["n"] for r in dealt.groupBy("index").agg(F.sum(F.length("symbols") / 4).alias("n")).collect()]
    assert max(held) <= 2 * 4000
    found = {}
    for r in passage_dedup.repeated_passages(docs, index_symbols=4000).collect():
        found.setdefault(r["doc"], set()).update(range(r["low"], r["high"]))
    assert found == {i: set(range(30, 54)) for i in range(1, 400)}


def test_similar_documents(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = words_of((text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    expected = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = shingle_join.similar_documents(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_mixture_meets_its_targets(docs):
    docs = docs.where("doc_id != 5")  # a text longer than the share of its source cannot be taken in part
    rows = mixing.mix_sources(docs).collect()
    assert all(r["taken"] <= 3 * r["size"] and len(r["shards"]) <= 3 for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= 60
    assert sorted(mixing.mix_sources(docs.repartition(5)).collect()) == sorted(rows)
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns and taken.count() == sum(len(r["shards"]) for r in rows)


def test_targets_are_met_as_nearly_as_whole_documents_allow(spark):
    # One document a source: taken if that is nearer to the target than leaving it out.
    sizes = [340, 100, 700, 90, 5]
    docs = spark.createDataFrame([(i, "w " * n, f"s{i}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    for r in mixing.mix_sources(docs).collect():
        assert r["taken"] == min((k * r["size"] for k in range(4)), key=lambda n: abs(n - r["target"]))


def test_long_documents_leave_no_share_unfilled(spark):
    # Two sources of weights 1 and 2: the first one's share is less than its words, and one text exceeds it.
    texts = [(i, "w " * (50_000 if i in (3, 400) else 100), "a") for i in range(1000)]
    texts += [(1000 + i, "w " * 100, "b") for i in range(300)]
    rows = mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"),
                              weights=(1, 3)).collect()
    for low, high in ((0, 1000), (1000, 1300)):
        own = [r for r in rows if low <= r["doc_id"] < high]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 100
    small = mixing.fill_rest(
        spark.createDataFrame([(None, i // 250, 50_000 if i == 3 else 100, i) for i in range(1000)],
                              "source string, block long, size long, id long"),
        spark.createDataFrame([(None, 45_000.0)], "own string, rest double"))
    spans, picked = small[0].first()["spans"], small[1].collect()
    assert (spans[0]["low"], spans[0]["high"]) == (-1, 1) and sum(len(r["picked"]) for r in picked) == 201


def test_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=16) for _ in range(150)]
    rows += [r + 0.05 * rng.normal(size=16) for r in rows[:40]] + [rows[0]] * 3
    rows = [(i, [float(x) for x in r], i % 2 if i != 149 else None) for i, r in enumerate(rows)]
    odd = [(1000, None, 0), (1020, [0.0] * 16, 0), (1040, [float("nan")] * 16, 0), (1060, [None] * 16, 0), (1080, [], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    table = np.array([r[1] for r in rows])
    units = table / np.linalg.norm(table, axis=1, keepdims=True)
    cosine = units @ units.T
    near = lambda a, b: rows[a][2] is not None and rows[a][2] == rows[b][2] and cosine[a, b] >= 0.93
    found = {r["vec_id"]: r for r in near_vectors.near_duplicates(vectors).collect()}
    ids = range(len(rows))
    assert {i: found[i]["component_id"] for i in ids} == components(list(ids), near)
    assert all(found[i]["n_links"] == sum(near(i, j) for j in ids if i != j) for i in ids)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _, _ in odd)

    best = nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    products = table @ table.T
    hits = 0
    for query in range(0, len(rows), 20):
        true = sorted((i for i in ids if i != query), key=lambda i: (-products[query, i], i))[:5]
        hits += len(set(true) & {r["vec_id"] for r in best if r["query_id"] == query})
    assert hits >= 0.9 * len(best) and len(best) == 5 * len(range(0, len(rows), 20))


@pytest.mark.parametrize("count", [1000, 60_000])
def test_near_vectors_share_a_bucket_and_few_others_do(count):
    rng = np.random.default_rng(2)
    one, other = rng.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    tables, projections = near_vectors.choose_tables(count)
    keys = near_vectors.bucket_keys(one, tables, projections)
    near = near_vectors.bucket_keys(0.93 * one + np.sqrt(1 - 0.93**2) * other, tables, projections)
    assert (keys == near).any(axis=1).mean() >= 0.99
    met = (keys == near_vectors.bucket_keys(other, tables, projections)).any(axis=1).mean() * count
    assert met <= 2 * near_vectors.UNRELATED


def test_neighbours_of_vectors_with_unequal_norms(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(size=(400, 16))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    table[7] *= 10
    table[300:] *= rng.uniform(0.1, 3, size=(100, 1))
    vectors = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(table)],
                                    "vec_id long, embedding array<double>")
    best = nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    products = table @ table.T
    true = {(q, int(i)) for q in range(0, 400, 20) for i in [i for i in np.argsort(-products[q]) if i != q][:5]}
    hits = len(true & {(r["query_id"], r["vec_id"]) for r in best})
    assert len(best) == len(true) and hits >= 0.95 * len(true)


def test_hashing_finds_neighbours_among_few_vectors(spark):
    # Random directions of 64 dimensions, in which no vector is near.
    table = np.random.default_rng(9).normal(size=(4000, 64))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    queries = range(0, 4000, 40)
    asked = nearest.nearest_axes(table[::40], nearest.PROBES, nearest.TABLES)
    own = nearest.nearest_axes(table, 1, nearest.TABLES)
    met = [np.isin(own, axes).any(axis=1).mean() for axes in asked]
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(table)], "vec_id long, embedding array<double>")
    best = nearest.nearest_neighbours(vectors, F.col("vec_id") % 40 == 0).collect()
    products = table @ table.T
    true = {(q, int(i)) for q in queries for i in [i for i in np.argsort(-products[q]) if i != q][:20]}
    assert np.mean(met) < 0.42 and len(best) == len(true)
    assert 0.9 * len(true) <= len(true & {(r["query_id"], r["vec_id"]) for r in best}) < len(true)


def test_few_vectors_are_all_neighbours(spark):
    vectors = spark.createDataFrame([(i, [(-1.0) ** i, 0.01 * i, 0.0, 0.0]) for i in range(12)],
                                    "vec_id long, embedding array<double>")
    best = nearest.nearest_neighbours(vectors, F.col("vec_id") < 2, probes=1).collect()
    assert {(r["query_id"], r["vec_id"]) for r in best} == {(q, i) for q in (0, 1) for i in range(12) if i != q}
