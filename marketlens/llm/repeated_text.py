"""Remove long word sequences that an earlier document already has.

Every document is cut into non-overlapping reference blocks of half the wanted
length, and each rolling window of that length in any document is looked up
among them. A repeat of the full length always contains a whole block of the
other document, so no repeat is missed. Around the hits, windows of the full
length are compared exactly, which extends each hit to its maximal repeat.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import lookup
from marketlens.llm.words import Words

_LAST = np.iinfo(np.int64).max
#: A probe only finds places to compare, so 48 bits of its hash will do.
_PROBE = ~np.uint64(0xFFFF)


class _Texts:
    """Probes of one chunk of documents, and its full windows around those that hit."""

    def __init__(self, table: pa.Table, length: int):
        self.words, self.length, self.block = Words(table["text"]), length, length // 2
        self.ids = table["doc_id"].fill_null(_LAST).to_numpy().astype(np.int64)
        self.rows = self.words.rows()
        probes, self.at = self.words.windows(self.block)
        self.probes = probes & _PROBE

    def question(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct probes; bit 0: one of them is a reference block, bit 1: several documents have it."""
        keys, group = np.unique(self.probes, return_inverse=True)
        ids = self.ids[self.rows[self.at]]
        low, high = np.full(len(keys), _LAST), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(low, group, ids)
        np.maximum.at(high, group, ids)
        blocks = np.zeros(len(keys), dtype=np.uint8)
        blocks[group[(self.at - self.words.firsts[self.rows[self.at]]) % self.block == 0]] = 1
        return keys, blocks | ((low < high).astype(np.uint8) << 1)

    def around(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of the full windows that contain a probe which hit."""
        places = np.zeros(len(self.rows) + 1, dtype=np.int64)
        if len(self.at):
            places[1:][self.at[hits[np.searchsorted(np.unique(self.probes), self.probes)] > 0]] = 1
        places = np.cumsum(places)
        found, at = self.words.windows(self.length)
        near = places[np.minimum(at + self.length - self.block + 1, len(self.rows))] > places[at]
        return found[near], at[near]


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words of repeats.

    A repeat is a window of ``length`` (an even number) consecutive words whose word sequence also
    starts in a document with a smaller id. All windows are judged on the
    input. Returns doc_id, n_words, n_removed and ``text``, the kept words
    joined by one space. Null and blank texts give an empty text; a null id
    counts as the greatest; rows with the same id don't remove each other's words.
    """
    dealt, chunks = lookup.in_chunks(docs.select("doc_id", "text"))

    def probe(table: pa.Table) -> pa.Table:
        return lookup.question(table["chunk"][0].as_py(), *_Texts(table, length).question(), chunks)

    def hit(group: np.ndarray, flags: np.ndarray) -> np.ndarray:
        senders = np.bincount(group)
        block, several = np.zeros(len(senders), dtype=bool), senders > 1
        block[group[flags & 1 > 0]] = True
        several[group[flags & 2 > 0]] = True
        return (block & several)[group].astype(np.uint8)

    hits = lookup.answers(dealt.groupBy("chunk").applyInArrow(probe, lookup.ASKED), hit, np.uint8, chunks)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        texts = _Texts(table, length) if len(table) else None
        found, at = texts.around(lookup.answered(hits, np.uint8))
        keys, group = np.unique(found, return_inverse=True)
        first = np.full(len(keys), _LAST)
        np.minimum.at(first, group, texts.ids[texts.rows[at]])
        return lookup.question(table["chunk"][0].as_py(), keys, first, chunks)

    def earliest(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
        first = np.full(int(group.max()) + 1, _LAST)
        np.minimum.at(first, group, ids)
        return first[group]

    asked = dealt.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(extend, lookup.ASKED)
    firsts = lookup.answers(asked, earliest, np.int64, chunks)
    replies = hits.withColumn("full", F.lit(False)).union(firsts.withColumn("full", F.lit(True)))

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts, full = _Texts(table, length), replies["full"]
        found, at = texts.around(lookup.answered(replies.filter(pa.compute.invert(full)), np.uint8))
        first = lookup.answered(replies.filter(full), np.int64)
        n = len(texts.rows)
        covered = np.zeros(n + 1, dtype=np.int64)
        if len(at):
            repeats = at[first[np.searchsorted(np.unique(found), found)] < texts.ids[texts.rows[at]]]
            np.add.at(covered, repeats, 1)
            np.add.at(covered, repeats + length, -1)
        kept = np.cumsum(covered)[:n] == 0
        firsts, out = texts.words.firsts, []
        removed = texts.words.counts - np.diff(np.concatenate([[0], np.cumsum(kept)])[firsts])
        for i, text in enumerate(table["text"]):
            words = (text.as_py() or "").encode().split()
            out.append(b" ".join(compress(words, kept[firsts[i] : firsts[i + 1]]) if removed[i] else words).decode())
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": texts.words.counts.astype(np.int64),
                "n_removed": removed.astype(np.int64),
                "text": pa.array(out, pa.string()),
            }
        )

    schema = "doc_id long, n_words long, n_removed long, text string"
    return dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 50 words or more from all documents; the kept text is returned as its digest."""
    docs = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
