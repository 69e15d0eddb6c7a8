"""Text operators against brute force, on small made-up rows with odd cases."""

import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sample_words import words
from marketlens.llm import contamination, language_id, language_model, mixing, quality_rules
from marketlens.llm import repeated_text, similar_documents, similar_sets, toxicity, warc
from marketlens.llm.components import components
from marketlens.llm.words import Words, hash_words
from pyspark.sql import functions as F

BLANKS = "[^\x20\x09-\x0d]+"


def split(text):
    return re.findall(BLANKS, text or "")


def edited(text, *places):
    parts = text.split()
    for p in places:
        parts[p] = "changed"
    return " ".join(parts)


def shingle_set(text):
    w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_words_are_split_and_hashed_like_the_pattern(odd_texts):
    found = Words(pa.array(odd_texts))
    expected = [split(t) for t in odd_texts]
    assert found.counts.tolist() == [len(x) for x in expected]
    flat = [w for x in expected for w in x]
    assert len(np.unique(found.hashes)) == len(set(flat))


def test_repeats_match_brute_force(make_docs, odd_texts):
    base = words(3, 300)
    texts = [*odd_texts, base, "x " + " ".join(base.split()[40:95]) + " y", " ".join(base.split()[10:59]), base]
    rows = repeated_text.remove_repeats(make_docs(texts)).collect()
    all_words, first = [split(t) for t in texts], {}
    for i, w in enumerate(all_words):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    assert len(rows) == len(texts)
    for row in rows:
        w = all_words[row.doc_id]
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < row.doc_id for k in range(j, j + 50)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_similar_documents_match_brute_force(make_docs, odd_texts):
    base = words(4, 200)
    copies = [edited(base, i) for i in range(5, 195, 10)] + [edited(base, 20, 60, 100, 140, 180), edited(base, *range(0, 200, 9))]
    texts = [*odd_texts, base, base.upper(), *copies, words(5, 60) + " " + " ".join(base.split()[:60])]
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = similar_documents.group_similar(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


def test_one_document_of_each_group_stays(make_docs):
    base = words(6, 100)
    docs = make_docs([base, base, edited(base, 50), words(7, 50), None, None, ""], [3, 2, None, 5, None, None, 6])
    kept = similar_documents.keep_one_of_each(docs).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(["2", "5", "None", "None", "6"])


def test_signature_tree_in_blocks_finds_every_group():
    random = np.random.default_rng(1)
    sets = []
    for _ in range(60):
        whole = random.integers(0, 1 << 62, 100, dtype=np.uint64)
        sets += [np.unique(np.append(whole[5 * (k % 2) :], random.integers(0, 1 << 62, k % 4, dtype=np.uint64))) for k in range(5)]
    groups = similar_documents.SignatureTree(sets, 80).groups()
    assert len(np.unique(groups)) == 60
    assert all(len(set(groups[i : i + 5])) == 1 for i in range(0, 300, 5))


def test_only_lines_that_may_have_a_partner_are_described(make_docs):
    texts = [words(1, 20), f"{words(2, 20)}\n{words(3, 20)}\none", f"{edited(words(1, 20), 3)}\n{words(2, 20)}", words(4, 20)]
    docs = make_docs(texts).withColumn("text_key", similar_sets.text_key())
    found = similar_sets.text_sets(docs, by_line=True).select("doc_id", "line", F.col("item").isNull()).collect()
    # A line equal to an earlier one of its chunk has no item, and the earlier one needs no other partner.
    # Sets as small as that of the line "one" have no keys, so it may have an equal one in another chunk.
    assert sorted(map(tuple, found)) == [(0, 0, False), (1, 2, False), (2, 0, False), (2, 1, True)]


def test_sets_with_a_common_token_are_connected(spark):
    tokens = {1: [7, -5], 2: [7, 9], 3: [9], 4: [11], 5: [-5, 12], 6: [13], 8: [13]}
    rows = [*tokens.items(), *((100 + i, [14]) for i in range(500))]
    sets = spark.createDataFrame(rows, "item long, tokens array<long>").repartition(3, "item")
    pairs = similar_sets.sharing(sets)
    groups = {}
    for node, root in components(pairs).distinct().collect():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3, 5], [6, 8], list(range(100, 600))]
    assert pairs.count() < 600


def test_values_that_differ_in_their_last_bit_are_sorted():
    owner = np.array([1, 0, 1, 0, 1], dtype=np.int64) << 30
    values = np.array([9, 5, 8, 4, 9], dtype=np.uint64)
    order = similar_sets.arranged(owner, values)
    assert values[order].tolist() == [4, 5, 8, 9, 9] and (np.diff(owner[order]) >= 0).all()


def test_long_words_and_those_with_zero_bytes_have_their_own_hashes():
    texts = [c * n for c in ("a", "\0", "b") for n in (1, 7, 8, 9, 16, 17, 255, 256, 257, 600)]
    found = Words(pa.array(texts), hashed=hash_words).hashes
    assert len(set(found.tolist())) == len(texts)
    assert (Words(pa.array([t.upper() for t in texts]), lower=True, hashed=hash_words).hashes == found).all()


def test_leaks_are_found_in_any_order(spark, make_docs, odd_texts):
    item = words(10, 40).split()
    turned = " ".join([*item[20:], "between", *item[:20]])
    part = " ".join(item[:12])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, words(11, 30)), (9, None), (10, "too short")], "item_id long, text string")
    docs = make_docs([*odd_texts, f"{words(12, 50)} {turned.upper()} end", f"{words(13, 50)} {part}"])
    found = {r.doc_id: r.leaks for r in contamination.find_leaks(docs, benchmark).collect()}
    assert [i for i, x in found.items() if x] == [len(odd_texts)]
    assert found[len(odd_texts)][0].asDict() == {"item_id": 7, "item_words": 40, "covered_words": 40, "longest": 20}


def test_tiles_never_overlap_and_the_longest_comes_first():
    a, b = np.arange(30, dtype=np.uint64), np.concatenate([np.arange(10, 30), [99], np.arange(12)]).astype(np.uint64)
    assert contamination.tiles(a, b, 5) == [(10, 0, 20), (0, 21, 10)]


def plain_tiles(item, text, least):
    """Greedy tiling by trying every length and every pair of places."""
    item, text, out = list(item), list(text), []
    for size in range(min(len(item), len(text)), least - 1, -1):
        for a in range(len(item) - size + 1):
            for b in range(len(text) - size + 1):
                if item[a : a + size] == text[b : b + size] and None not in item[a : a + size]:
                    item[a : a + size] = text[b : b + size] = [None] * size
                    out.append((a, b, size))
                    break
    return out


def test_tiles_match_plain_tiling():
    random = np.random.default_rng(5)
    for _ in range(60):
        item = random.integers(0, 4, random.integers(1, 40)).astype(np.uint64)
        text = np.concatenate([item[len(item) // 2 :], random.integers(0, 4, 20).astype(np.uint64), item[: len(item) // 2]])
        assert contamination.tiles(item, text, 3) == plain_tiles(item.tolist(), text.tolist(), 3)


def test_a_long_item_with_one_changed_word_is_tiled_quickly():
    item = np.arange(200_000, dtype=np.uint64)
    text = item.copy()
    text[120_000] = 999_999
    start = time.monotonic()
    assert contamination.tiles(item, text, 5) == [(0, 0, 120_000), (120_001, 120_001, 79_999)]
    assert time.monotonic() - start < 60


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "x" * 200
    rows = [(1, "http://a.example/ b", long), (2, None, long), (3, "c", "short"), (4, "d", "short"), (5, "e", None), (6, "f", "é\r\n\r\n" * 40)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w")).cache()
    assert {r.page_id: (r.record_type, r.refers_to) for r in index.collect()}[2] == ("revisit", 1)
    found = {r.page_id: bytes(r.payload) for r in warc.read_records(index).collect()}
    assert found == {i: b"" if i == 2 else (html or "").encode() for i, _, html in rows}
    in_small_tasks = warc.read_records(index, task_bytes=100)
    assert in_small_tasks.rdd.getNumPartitions() > 3
    assert {r.page_id: bytes(r.payload) for r in in_small_tasks.collect()} == found
    some = warc.read_records(index.where("page_id IN (3, 6)"), gap=0).collect()
    assert sorted(r.page_id for r in some) == [3, 6]


def test_pages_with_one_id_keep_their_own_payloads(spark, tmp_path):
    copy, other = "<p>" + "x" * 200, "<p>" + "y" * 300
    pages = spark.createDataFrame([(1, "a", copy), (2, "b", copy), (2, "c", other)], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = warc.archived_pages(spark, str(tmp_path), str(tmp_path / "w")).collect()
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows)
    assert found == [(1, 203, "response", None), (2, 203, "revisit", 1), (2, 303, "response", None)]


def test_mix_meets_targets_and_repeats(make_docs):
    texts = [words(i, 60 + i) for i in range(80)] + [None, "", words(99, 9_000)]
    source = [["a", "b", None][i % 3] for i in range(80)] + ["a", "e", "d"]
    mix = mixing.Mix(make_docs(texts, source=source), block_words=16, bucket_words=500)
    rows = mix.taken().collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    taken, targets = defaultdict(int), {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(taken[s] == pytest.approx(t, abs=40, rel=0.03) for s, t in targets.items())
    again = mixing.Mix(make_docs(texts, source=source), block_words=16, bucket_words=500)
    assert sorted(again.taken().collect()) == sorted(rows)
    pieces = again.texts().collect()
    assert sum(len(r.text.split(" ")) for r in pieces) == sum(taken.values())
    assert all(r.text in " ".join(split(texts[r.doc_id])) for r in pieces)


@pytest.mark.parametrize("slots", [4095, 4096, 15_100])
def test_each_shard_is_a_draw_from_all_sources(spark, slots):
    shares = [0.1, 0.25, 0.4, 0.25]
    counts = [(i, 100, round(slots * x)) for i, x in enumerate(shares)]
    table = spark.createDataFrame(counts, "source_no int, blocks long, slots long")
    rows = mixing.drawn_slots(table, slots_per_task=1000).toPandas()
    assert sorted(rows.slot) == list(range(sum(n for _, _, n in counts)))
    for number, blocks, n in counts:
        used = rows.block[rows.source_no == number].value_counts()
        assert used.sum() == n and used.max() - used.reindex(range(blocks), fill_value=0).min() <= 1
    for _, shard in rows.groupby(rows.slot // 1024):
        spread = [abs((shard.source_no == i).sum() - len(shard) * x) / np.sqrt(len(shard) * x * (1 - x)) for i, x in enumerate(shares)]
        assert max(spread) < 4.5
    again = mixing.drawn_slots(table, slots_per_task=1000).toPandas()
    assert sorted(again.to_numpy().tolist()) == sorted(rows.to_numpy().tolist())


def test_language_model_matches_a_plain_count(make_docs):
    texts = ["the cat sat on the cat", "the cat ran", "The dog", "", "the cat sat", None, "unseen words the cat", "a the cat ran on"]
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 4, priors=(2.0, 3.0)).collect()}
    tokens = [["<s>", *split((t or "").lower()), "</s>"] for t in texts]
    grams = defaultdict(int)
    for t in tokens[:4]:
        for n in (1, 2, 3):
            for i in range(len(t) - n + 1):
                grams[tuple(t[i : i + n])] += 1
    train = [w for t in tokens[:4] for w in t[1:]]

    def probability(history, word):
        if not history:
            return (train.count(word) + 0.1) / (len(train) + 0.1 * (len(set(train)) + 1))
        prior = 1 + len(history)
        return (grams[(*history, word)] + prior * probability(history[1:], word)) / (grams[history] + prior)

    for i, t in enumerate(tokens):
        assert rows[i].base_score == pytest.approx(sum(np.log10(probability((), w)) for w in t[1:]))
        assert rows[i].score == pytest.approx(sum(np.log10(probability(tuple(t[max(0, k - 2) : k]), t[k])) for k in range(1, len(t))))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(t) - 1, sum(w in train for w in t[1:]))


def test_quality_statistics_match_brute_force(make_docs, odd_texts):
    texts = [*odd_texts, "a b c a b c x\na b c x\n\na b c x\n# $ done"]
    rows = {r.doc_id: r for r in quality_rules.text_statistics(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        w, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        times = defaultdict(int)
        for x in windows:
            times[x] += 1
        again = {k + d for k, x in enumerate(windows) if times[x] > 1 for d in range(3)}
        expected = (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(rows[i][c] for c in quality_rules.COUNTS[:5]) == expected


def test_rules_describe_bad_rows():
    random = np.random.default_rng(2)
    values = {k: random.random(900) for k in quality_rules.FEATURES}
    bad = (values["upper_share"] > 0.8) | ((values["digit_share"] > 0.7) & (values["marks_per_word"] < 0.3))
    rules = quality_rules.learn_rules(values, bad)
    found = np.zeros(900, dtype=bool)
    for rule in rules:
        found |= quality_rules._covers(rule, values, 900)
    assert (found == bad).mean() > 0.95


def test_language_is_recognised(make_docs):
    # Two made-up languages with letters of their own.
    texts = [words(i, 40) if i % 2 else words(i, 40).translate(str.maketrans("abcdefghij", "klmnopqrst")) for i in range(40)]
    docs = make_docs([*texts, None, "123 !", "ABC DEF"], lang=["y" if i % 2 else "x" for i in range(40)] + [None] * 3)
    rows = {r.doc_id: r for r in language_id.identify(docs, language_id.fit_languages(docs)).collect()}
    assert all(rows[i].lang_pred == ("y" if i % 2 else "x") for i in range(40))
    assert [rows[i].lang_pred for i in (40, 41, 42)] == ["und", "und", "y"]


def test_toxicity_learns_a_word(spark, make_docs):
    # "scoundrel" stands for an insult in made-up texts.
    texts = [words(i, 30) + (" Scoundrel! " if i % 4 == 0 else " ") + words(i + 500, 30) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(180)], "doc_id long, toxic int")
    docs = make_docs([*texts, None, ""])
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all(rows[i].predicted == int(i % 4 == 0) for i in range(180, 240))
    assert rows[240].score == rows[241].score and 0 <= rows[240].score < 0.5


def test_components_follow_long_paths(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (100, 60), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 100: 50}
