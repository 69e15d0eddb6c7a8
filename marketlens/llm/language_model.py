"""Score texts with a weighted backoff automaton learnt from the corpus.

The model is a smoothed trigram model written as an automaton. Its states are
the root, the single words of the training texts (and the beginning of a text), and their
bigrams. An arc leads from a state to the one that the next word makes: single words leave
the root, bigrams the one-word states and trigrams the two-word states. Each state also has a failure arc to the state
without its first word. A text is read from left to right: the automaton
takes the next word's arc if the state has one, else the failure arc, after which it tries again.
The logarithms of the weights on the way add up.

Weights interpolate with the shorter state, as under a Dirichlet prior of strength
``d``: an arc ``uv -> w`` weighs ``(c(uvw) + d * P(w|v)) / (c(uv) + d)``
and a failure arc ``d / (c(uv) + d)``, so each state's weights add up to 1. One-word and two-word
states have a strength each: many words can follow one word by chance, but few follow two.

The automaton of the whole corpus is never held in one place. Each chunk of
documents gets the counts of exactly those states and arcs that its texts can
visit (see :mod:`marketlens.llm.lookup`), which gives the same scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import lookup
from marketlens.llm.samples import remainder
from marketlens.llm.words import Words, mixed

END, BEGIN = np.uint64(0x452821E638D01376), np.uint64(0x13198A2E03707344)
_STEP = np.uint64(0x9E3779B97F4A7C15)
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class Paths:
    """The states and arcs that the texts of one chunk can visit, as keys at each token.

    ``word``, ``pair`` and ``triple`` stand for the last one, two and three tokens; the beginning counts as a token, and
    a text's first token has no triple. Keys of pairs and triples keep as many bits as ``chunks`` chunks need for an unseen
    one to be taken for another in about one of 10,000 cases, which halves what is sent.
    """

    def __init__(self, column: pa.Array, chunks: int):
        words = Words(column, lower=True)
        self.lengths = words.counts + 1
        self.firsts = np.cumsum(self.lengths) - self.lengths
        tokens = np.full(int(self.lengths.sum()), END, dtype=np.uint64)
        tokens[np.arange(len(words.hashes)) + words.rows()] = words.hashes
        spare = max(1, 29 - chunks.bit_length())
        # This bit tells pairs, triples and the beginning from words; the bits below are 0.
        self.kind = np.uint64(1 << min(16, spare))
        before = np.roll(tokens, 1)
        before[self.firsts] = BEGIN
        pair = mixed(before * _STEP + tokens)
        triple = mixed(np.roll(pair, 1) * _STEP + tokens)
        high = ~np.uint64((2 << spare) - 1)
        self.word = tokens & ~(self.kind * np.uint64(2) - np.uint64(1))
        self.pair, self.triple, self.begin = pair & high | self.kind, triple & high | self.kind, BEGIN & high | self.kind
        self.later = np.ones(len(tokens), dtype=bool)
        self.later[self.firsts] = False

    def question(self, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys, and how often each occurs in the training texts of the chunk."""
        used, one = np.repeat(train, self.lengths).astype(np.uint64), np.uint64(1)
        # The lowest bit marks training tokens, so that one plain sort brings all of a key together.
        begins = self.begin | train.astype(np.uint64)
        visited = np.sort(np.concatenate([self.word | used, self.pair | used, (self.triple | used)[self.later], begins]))
        keys = visited & ~one
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[starts], np.add.reduceat(visited & one, starts).astype(np.uint32)


    def spread(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """The value of each distinct key, given in their order, at every token's word, pair and triple, and at the beginning."""
        begins = np.array([self.begin], dtype=np.uint64)
        visited = np.concatenate([self.word, self.pair, np.where(self.later, self.triple, self.begin), begins])
        # One sort of all keys is several times faster than a binary search for each.
        order = np.argsort(visited)
        visited = visited[order]
        out = np.empty(len(visited))
        out[order] = seen[np.cumsum(np.concatenate([[False], visited[1:] != visited[:-1]]))]
        word, pair, triple = out[:-1].reshape(3, -1)
        return word, pair, triple, out[-1]


def walk(paths: Paths, counts: tuple, root: np.ndarray, priors: tuple[float, float]) -> np.ndarray:
    """Log10 weight of the way that the automaton takes at each token.

    ``counts`` are the training counts from :meth:`Paths.spread`, and ``root`` the weight of the root's arc at each token. The state
    before a token is fixed by the two tokens before it, so the ways of all texts of a chunk are found at once.
    An arc that isn't there has count 0, which leaves the failure arc's weight times that of the shorter state's arc.
    """
    word, pair, triple, begin = counts
    state, longer = np.roll(word, 1), np.roll(pair, 1)
    state[paths.firsts] = begin
    # The beginning is a one-word state, from which no trigram leads on.
    triple, longer = np.where(paths.later, triple, 0), np.where(paths.later, longer, 0)
    weight = (pair + priors[0] * root) / (state + priors[0])
    return np.log10((triple + priors[1] * weight) / (longer + priors[1]))


def score_texts(docs: DataFrame, train: Column, priors: tuple[float, float] = (200.0, 3.0), smoothing: float = 0.1) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learnt from the rows where ``train`` holds.

    Words are lower-cased in A-Z; each text ends with one end token. Returns per
    row ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (additively smoothed single words) and ``score`` (the
    automaton). A null text is an empty one; without training rows every word
    is unknown and equally likely. Repeated rows are scored one by one.
    """
    dealt, chunks = lookup.in_chunks(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")))

    def ask(table: pa.Table) -> pa.Table:
        keys, seen = Paths(table["text"], chunks).question(table["train"].to_numpy().astype(bool))
        return lookup.question(table["chunk"][0].as_py(), keys, seen, chunks)

    kind = Paths(pa.array([""]), chunks).kind

    def total(group: np.ndarray, seen: np.ndarray) -> np.ndarray:
        return np.bincount(group, weights=seen).astype(np.uint64)[group]

    def size(table: pa.Table) -> pa.Table:
        """Tokens and distinct tokens among a shard's keys; those of words lack the bit for other kinds."""
        keys = np.concatenate([lookup.unpacked_keys(x.as_py()) for x in table["keys"]])
        seen = np.concatenate([lookup.unpacked(x.as_py(), np.uint32) for x in table["data"]])
        known = (keys & kind == 0) & (seen > 0)
        return pa.table({"tokens": [int(seen[known].sum())], "types": [len(np.unique(keys[known]))]})

    asked = dealt.groupBy("chunk").applyInArrow(ask, lookup.ASKED)
    sizes = lookup.delivered(asked, chunks).groupBy("shard").applyInArrow(size, "tokens long, types long")
    sizes = sizes.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"))
    replies = lookup.answers(asked, total, np.uint32, chunks).crossJoin(F.broadcast(sizes))

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        paths, train = Paths(table["text"], chunks), table["train"].to_numpy().astype(bool)
        counts = paths.spread(lookup.answered(replies, np.uint64).astype(np.float64))
        n, types = replies["tokens"][0].as_py(), replies["types"][0].as_py()
        word = counts[0]
        root = (word + smoothing) / (n + smoothing * (types + 1))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": pa.array(~train),
                "n_tokens": paths.lengths.astype(np.int64),
                "n_known": np.add.reduceat(word > 0, paths.firsts, dtype=np.int64),
                "train_tokens": np.full(len(table), n, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(root), paths.firsts),
                "score": np.add.reduceat(walk(paths, counts, root, priors), paths.firsts),
            }
        )

    return dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(score, SCORES)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, remainder(F.col("doc_id"), 10) != 0)
