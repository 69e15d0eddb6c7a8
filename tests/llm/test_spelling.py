"""Spelling groups against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from marketlens.llm.spelling import frequent_words, latin_words, spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[at:] == b[at + 1 :] if len(a) < len(b) else a[at + 1 :] == b[at + 1 :]


def expected_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_groups_match_all_pairs(spark):
    r, counts = random.Random(5), {}
    for _ in range(60):
        word = "".join(r.choices("abé", k=r.randint(4, 13)))
        for _ in range(12):
            counts.setdefault(word, r.choice([5, 5, 7, 30, 180, 5000, 26_000]))
            at = r.randrange(len(word))
            word = r.choice([word[:at] + word[at + 1 :], word[:at] + r.choice("abé") + word[at:], word[:at] + "c" + word[at + 1 :]])
            if len(word) < 4:
                break
    words = spark.createDataFrame([*counts.items()], "word string, n long").withColumn("key", F.lit(0))
    rows = [tuple(x) for x in spelling_groups(words.union(spark.sql("SELECT null, 9L, 1"))).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_groups(counts)


def test_words_are_counted_over_all_texts(make_docs, odd_texts):
    # Made-up texts; only A-Z change case, and a word may touch marks and digits.
    docs = make_docs([*odd_texts, "Éclairs éclairs ÉCLAIRS", "éclairs9éclairs-éclairs", "cake " * 9, "éclairs"])
    counts = {x.word: x.n for x in frequent_words(latin_words(docs), 4, 4).where("word rlike 'clairs|cake'").collect()}
    assert counts == {"éclairs": 5, "cake": 9}


def test_no_words(make_docs):
    assert spelling_groups(frequent_words(latin_words(make_docs([None, ""])))).count() == 0
