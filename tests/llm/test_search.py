"""Ranked search against scores computed for every pair."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
from sample_words import words

from marketlens.llm.search import Search, rank_documents

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(texts, ids, items, k):
    docs = [Counter(terms(t)) for t in texts]
    filled, total = sum(1 for d in docs if d), sum(sum(d.values()) for d in docs)
    df, out = Counter(t for d in docs for t in d), {}
    for item_id, text in items:
        scores = []
        for doc_id, d in zip(ids, docs):
            m = 100 - 25 + 25 * sum(d.values()) * filled // total
            score = sum(
                n * math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 12 * m))
                for t, n in Counter(terms(text)).items() if t in d
            )
            if score:
                scores.append((-score, doc_id))
        out[item_id] = [(rank, doc_id, -less) for rank, (less, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return {i: x for i, x in out.items() if x}


def test_ranks_match_scores_of_all_pairs(spark, make_docs, odd_texts):
    # Made-up texts and items: few different words, so that many scores are equal.
    few = [" ".join("ABCDEFGHIJKLMNOP"[(i * i + j * i) % 16] for j in range(1 + i % 9)) for i in range(400)]
    texts = [*odd_texts, *few, "é-x É_X 4", "same words here", "same words here"]
    ids = [1000 - i for i in range(len(texts))]
    items = [(1, "a b, B"), (2, None), (3, "--"), (4, "É x same HERE"), (5, words(2, 40)), (None, "one"), (7, "absent")]
    items += [(i, " ".join("ABCDEFGHIJKLMNOP"[(i + j) % 16] for j in range(i % 5))) for i in range(10, 40)]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumnRenamed("score", "doc_id")
    found = defaultdict(list)
    for row in rank_documents(make_docs(texts, ids).repartition(3), table, k=6).collect():
        found[row.item_id].append((row["rank"], row.doc_id, row.score))
    assert {i: sorted(x) for i, x in found.items()} == expected_ranks(texts, ids, items, 6)


def test_bounds_spare_most_pairs():
    r = np.random.default_rng(1)
    doc = np.repeat(np.arange(20_000), 5)
    value = r.integers(1, 1000, len(doc))
    topic = np.repeat(np.arange(20_000) // 100, 5)
    term = topic * 5 + np.tile(np.arange(5), 20_000)
    item = np.repeat(np.arange(100), 5)
    item_term = item * 10 + np.tile(np.arange(5), 100)
    search = Search((item, item_term, np.ones(500, np.int64)), (doc, term, value), np.arange(20_000), 10)
    assert search.scored < 100 * 20_000 / 10
    for i in (0, 57, 99):
        scores = np.bincount(doc, value * np.isin(term, item_term[item == i])).astype(np.int64)
        assert search.best[i][0].tolist() == sorted(scores.tolist(), reverse=True)[:10]


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(make_docs(["a"]), none).count() == 0
    assert rank_documents(make_docs([]), one).count() == 0
    assert [tuple(x) for x in rank_documents(make_docs(["a"]), one).select("item_id", "rank").collect()] == [(1, 1)]
