"""Exact search for similar sets of words or word shingles, up to the comparison itself.

Two sets link if their intersection has at least ``percent`` of their union.
Then they share at least a certain number of keys, which leaves few sets to compare:

1. Every distinct key's frequency is looked up (:mod:`marketlens.llm.lookup`).
   A set can only have a partner if that many of its keys occur elsewhere.
2. In order of rarity, two linked sets share one of their first keys, as many as
   they have beyond that number, and one more. Sets with such a key in common,
   directly or through others, form a cluster.
3. Clusters are compared by the operators that use this module, each in its own way. Large
   ones are dealt into blocks, and each task gets two blocks.

The keys of a set of shingles are the shingles. Single words are too frequent
for that, so the keys of a set of words are runs of up to three neighbours in the order of
the words' hashes. A word that only one of two sets has breaks three runs at
most, so similar sets still share some (:func:`least_runs`), and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import lookup
from marketlens.llm.components import components
from marketlens.llm.words import Words, hash_words, mixed, ranges, shingles, text_bytes

# Frequencies are looked up by the leading 40 bits of a key. Another key with the same ones can only add candidates.
_PROBE = ~np.uint64(0xFFFFFF)
# How many keys a task gets that looks for sets with a key in common.
_SHARED = 1 << 20
LAST = (1 << 63) - 1
SETS = "doc_id long, text_key long, line int, size int, item long, tokens array<long>, members binary"
_LONGEST = 3


def text_key() -> Column:
    """Tells rows apart even if ids are null or repeated; only equal rows share it."""
    return F.xxhash64("doc_id", "text")


def lines(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Each line as a text of its own, with its text's row and its number there."""
    flat, offsets = text_bytes(column)
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(flat == 10) + 1]))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    starts, rows = starts[rows < len(column)], rows[rows < len(column)]
    ends = np.append(starts, len(flat)).astype(np.int64)
    out = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(flat.tobytes())])
    return out, rows, np.arange(len(starts)) - np.searchsorted(rows, rows)


@lru_cache(1 << 16)
def least_runs(size: int, percent: int) -> tuple[int, ...]:
    """For runs of one word, two and so on: how many a set shares at least with a similar other one.

    Each size of the union has the longest runs of which one is sure to be shared; lengths that no union needs have 0.
    """
    union = np.arange(size, 100 * size // percent + 1)
    common = -(-percent * union // 100)
    out, left = [0] * _LONGEST, union > common
    for length in range(_LONGEST, 0, -1):
        shared = common - (length - 1) * (union - common + 1)
        if (left & (shared > 0)).any():
            out[length - 1] = int(shared[left & (shared > 0)].min())
        left &= shared <= 0
    return tuple(out)


def runs(found: np.ndarray, firsts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """The runs of sorted sets of words: key, set, place of the first word, length, and how many are shared at least."""
    sizes = np.diff(firsts)
    distinct, which = np.unique(sizes, return_inverse=True)
    needed = np.array([least_runs(n, percent) for n in distinct.tolist()], dtype=np.int64).reshape(-1, _LONGEST)[which]
    out = []
    for length in range(1, _LONGEST + 1):
        least = needed[:, length - 1]
        counts = np.where(least > 0, np.maximum(sizes - length + 1, 0), 0)
        owner, at = np.repeat(np.arange(len(sizes)), counts), ranges(firsts[:-1], counts)
        keys = found[at]
        for i in range(1, length):
            keys = mixed(keys) + found[at + i]
        out.append((keys, owner, at - firsts[owner], np.full(len(at), length), least[owner]))
    return tuple(np.concatenate(x) for x in zip(*out))


def arranged(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order by owner and then by value, from one sort on the bits of both that fit into one number."""
    bits = int(owner.max(initial=0)).bit_length()
    joint = (owner.astype(np.uint64) << np.uint64(64 - bits)) | (values >> np.uint64(bits)) if bits else values
    order = np.argsort(joint)
    falls = values[order[1:]] < values[order[:-1]]
    if (falls & (owner[order[1:]] == owner[order[:-1]])).any():
        order = np.lexsort((values, owner))
    return order


class Sets:
    """The distinct words of each line of a chunk, or the distinct shingles of each document, and their keys."""

    def __init__(self, table: pa.Table, by_line: bool, lower: bool, percent: int):
        column = table["text"]
        self.rows, self.line = np.arange(len(table)), np.zeros(len(table), dtype=np.int64)
        if by_line:
            column, self.rows, self.line = lines(column)
        words = Words(column, lower, hash_words)
        found, owner = (words.hashes, words.rows()) if by_line else shingles(words)
        order = arranged(owner, found)
        found, owner = found[order], owner[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        self.found, owner = found[new], owner[new]
        self.firsts = np.searchsorted(owner, np.arange(len(self.rows) + 1))
        self.sizes = np.diff(self.firsts)
        total = np.zeros(len(self.found) + 1, dtype=np.uint64)
        np.cumsum(mixed(self.found + np.uint64(1)), out=total[1:])
        self.item = mixed(total[self.firsts[1:]] - total[self.firsts[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)
        # Equal sets of a chunk count once, as the first of them.
        doc, text = table["doc_id"].cast(pa.int64()).fill_null(LAST).to_numpy()[self.rows], table["text_key"].to_numpy()[self.rows]
        order = np.lexsort((text, self.line, doc))
        _, once, equal = np.unique(self.item[order], return_index=True, return_inverse=True)
        self.first = np.empty_like(order)
        self.first[order] = order[once[equal]]
        counted = (self.first == np.arange(len(order))) & (self.sizes > 0)
        # The same line of a repeated row is no later one.
        self.later = (text != text[self.first]) | (self.line != self.line[self.first])
        if by_line:
            key, owner, _, length, least = runs(self.found, self.firsts, percent)
        else:
            key, length, least = self.found, np.ones(len(owner), dtype=np.int64), -(-percent * self.sizes // 100)[owner]
        kept = counted[owner]
        self.key, self.owner, self.length, self.least = key[kept], owner[kept], length[kept], least[kept]
        self.keys, self.times = np.unique(self.key & _PROBE, return_counts=True)

    def rarest(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key and set of those keys that a similar set must share one of, by set and rarest first.

        ``times`` tells how often each of ``keys`` occurs in all chunks.
        """
        seen = np.empty(len(self.key), dtype=times.dtype)
        seen[np.argsort(self.key & _PROBE)] = np.repeat(times, self.times)
        group = self.owner * (_LONGEST + 1) + self.length
        elsewhere = np.bincount(group[seen > 1], minlength=int(group.max(initial=0)) + 1)
        # Keys that occur nowhere else come first by rarity, so they only shorten the list of the others.
        kept = np.flatnonzero(seen > 1)
        left = elsewhere[group[kept]] - self.least[kept]
        kept, left = kept[left >= 0], left[left >= 0]
        key, owner, seen, group = (x[kept] for x in (self.key, self.owner, seen, group))
        order = arranged(group << 16 | seen, key)
        key, owner, left, group = (x[order] for x in (key, owner, left, group))
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        kept = np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group))) <= left
        return key[kept], owner[kept]


def text_sets(docs: DataFrame, by_line: bool = False, lower: bool = False, percent: int = 80) -> DataFrame:
    """The shingles of every document, or the words of lines, as ``item`` (equal for equal sets) and ``size``.

    Rows that can have a partner with another set also have their rarest keys as
    ``tokens`` and all ``members``; of equal sets in a chunk, the first has them. Of the lines, only those are
    returned that may have an equal or similar one; a line that equals an earlier one of its chunk has no ``item``.
    """
    dealt, chunks = lookup.in_chunks(docs.select("doc_id", "text", text_key().alias("text_key")))

    def ask(table: pa.Table) -> pa.Table:
        sets = Sets(table, by_line, lower, percent)
        times = np.minimum(sets.times, 65535).astype(np.uint16)
        return lookup.question(table["chunk"][0].as_py(), sets.keys, times, chunks)

    def total(group: np.ndarray, times: np.ndarray) -> np.ndarray:
        return np.minimum(np.bincount(group, weights=times), 65535).astype(np.uint16)[group]

    replies = lookup.answers(dealt.groupBy("chunk").applyInArrow(ask, lookup.ASKED), total, np.uint16, chunks)

    def describe(table: pa.Table, replies: pa.Table) -> pa.Table:
        sets = Sets(table, by_line, lower, percent)
        keys, owner = sets.rarest(lookup.answered(replies, np.uint16))
        counts = np.bincount(owner, minlength=len(sets.rows))
        able = counts > 0
        tokens = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(keys.view(np.int64)), mask=pa.array(~able)
        )
        ends = 8 * np.concatenate([[0], np.cumsum(np.where(able, sets.sizes, 0))]).astype(np.int32)
        members = sets.found[np.repeat(able, sets.sizes)]
        buffers = [pa.py_buffer(x) for x in (np.packbits(able, bitorder="little"), ends, members)]
        whole = pa.Array.from_buffers(pa.binary(), len(able), buffers)
        kept, repeated = np.ones(len(able), dtype=bool), np.zeros(len(able), dtype=bool)
        if by_line:
            repeated = sets.first != np.arange(len(able))
            # An equal set in another chunk has all keys of this one, unless sets of this size have none.
            keyless = np.bincount(sets.owner, minlength=len(able)) == 0
            kept = (sets.sizes > 0) & np.where(repeated, sets.later, able | keyless)
        out = pa.table(
            {
                "doc_id": table["doc_id"].combine_chunks().take(pa.array(sets.rows)),
                "text_key": table["text_key"].combine_chunks().take(pa.array(sets.rows)),
                "line": sets.line.astype(np.int32),
                "size": sets.sizes.astype(np.int32),
                "item": pa.array(sets.item, mask=repeated),
                "tokens": tokens,
                "members": whole,
            }
        )
        return out.filter(pa.array(kept))

    return dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(describe, SETS)


def stars(keys: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The distinct keys, the least item of each, and the pairs (a, b) of that item and another one with the key."""
    order = np.argsort(keys)
    keys, items = keys[order], items[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    least = np.minimum.reduceat(items, starts) if len(starts) else items
    a = np.repeat(least, np.diff(starts, append=len(keys)))
    pairs = pa.table({"a": a[a != items], "b": items[a != items]})
    return keys[starts], least, pairs.group_by(["a", "b"]).aggregate([])


def sharing(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of items that connect all ``sets`` (item, tokens) with a token in common, directly or through others."""
    shards = -(-(sets.agg(F.sum(F.size("tokens"))).first()[0] or 1) // _SHARED)

    def send(batches):
        # Each task sends a token once, however many of its sets have it. The pairs found here have keys of their own.
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        tokens = table["tokens"].combine_chunks()
        items = np.repeat(table["item"].to_numpy(), tokens.value_lengths().to_numpy())
        keys, least, pairs = stars(tokens.flatten().to_numpy().view(np.uint64), items)
        a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
        own = mixed(mixed(a.view(np.uint64)) + b.view(np.uint64))
        keys, items = np.concatenate([keys, own, own]), np.concatenate([least, a, b])
        order = np.argsort(keys)
        part = TaskContext.get().partitionId()
        yield from lookup.question(part, keys[order], items[order].view(np.uint64), shards).to_batches()

    def pair(table: pa.Table) -> pa.Table:
        keys = np.concatenate([lookup.unpacked_keys(x.as_py()) for x in table["keys"]])
        return stars(keys, np.concatenate([lookup.unpacked(x.as_py(), np.int64) for x in table["data"]]))[2]

    asked = sets.select("item", "tokens").mapInArrow(send, lookup.ASKED)
    return lookup.delivered(asked, shards).groupBy("shard").applyInArrow(pair, "a long, b long")


def compared(
    sets: DataFrame,
    tokens: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    block: int = 4096,
    together: bool = False,
) -> DataFrame:
    """Run ``compare`` on the sets of each cluster (item, size, tokens, members and any other columns).

    ``sets`` has one row per item; ``tokens`` has item and tokens of the same sets, and may repeat them.
    A cluster of more than ``block`` sets is dealt into blocks, and every pair of blocks is compared. With ``together``, ``compare`` gets many small clusters at once, about a
    block of sets; as clusters have no keys in common, it must only compare sets that share one.
    """
    clusters = components(sharing(tokens))
    counts = clusters.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = clusters.join(counts, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # Two sets of one block meet wherever that block is paired with another one.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).where("blocks = 1 OR own != other")
    placed = placed.select(
        F.col("node").alias("item"), "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    if together:
        bins = F.lit(-(-clusters.count() // block) or 1)
        placed = placed.select(
            "item", F.when(F.col("low") == F.col("high"), F.pmod(F.xxhash64("root"), bins)).otherwise(F.col("root")).alias("root"),
            "low", "high",
        )
    return sets.join(placed, "item").groupBy("root", "low", "high").applyInArrow(compare, schema)
