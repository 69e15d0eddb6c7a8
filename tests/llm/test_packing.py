"""Packed sequences hold every token of every document once."""

import os
from collections import defaultdict

import numpy as np
import pytest
from sample_words import words
from tokenizers import Tokenizer

from marketlens.llm.packing import balanced, pack, rooms

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("group_tokens", [1 << 20, 3000])
def test_sequences_hold_each_token_once(make_docs, odd_texts, group_tokens):
    # Made-up texts: one with the strings of special tokens, one with letters that change when composed.
    texts = [*odd_texts, "A<|endoftext|>b, it's 'd 42nd é x", words(3, 700), *(words(i, i) for i in range(90))]
    ids = [None, *range(1, len(texts))]
    docs = make_docs(texts, ids).withColumnRenamed("source", "offset").repartition(2)
    tokenizer, found = Tokenizer.from_file(PATH), defaultdict(list)
    sequences = defaultdict(list)
    for row in pack(docs, PATH, group_tokens=group_tokens).collect():
        tokens = np.frombuffer(row.ids, "<u4").tolist()
        assert len(tokens) == row.length
        found[row.doc_id].append((row.start, tokens, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in zip(ids, texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(found.pop(doc_id))
        assert [x for _, piece, _ in pieces for x in piece] == expected
        assert [start for start, _, _ in pieces] == np.cumsum([0, *(len(p) for _, p, _ in pieces[:-1])]).tolist()
        assert {n for _, _, n in pieces} == {len(expected)}
    assert not found
    for parts in sequences.values():
        parts.sort()
        lengths = [n for _, n in parts]
        assert [at for at, _ in parts] == np.cumsum([0, *lengths[:-1]]).tolist()
        assert sum(lengths) <= 2048 and sum(lengths).bit_count() == 1


def test_costs_are_balanced_and_few_pieces_are_cut():
    lengths = np.random.default_rng(1).integers(1, 1500, 2000).tolist()
    room = rooms(sum(lengths), 2048)
    cost, parts = np.zeros(len(room)), 0
    for _, _, part, sequence in balanced(lengths, room, 1 / 500):
        cost[sequence] += part + part * part / 500
        parts += 1
    full = cost[room == 2048]
    in_order = np.add.reduceat(np.array(lengths) ** 2 / 500, np.arange(0, 2000, 3)) + 2048
    assert full.std() < in_order.std() / 2
    assert parts < 2000 + len(room)


def test_empty_table(make_docs):
    assert pack(make_docs([]), PATH).count() == 0
