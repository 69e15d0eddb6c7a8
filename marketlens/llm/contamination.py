"""Find benchmark items inside documents by greedy string tiling.

Tiling marks the longest word sequence that an item and a document share, then
the longest among what is left, and so on down to a least length; the matches
never overlap. Their share of the item's words shows a leak even if its
sentences come in another order or between other text. Matches of each length
are found by rolling (Karp-Rabin) hashes, and only for pairs that share
enough seeds, short word sequences, to reach the threshold.

The benchmark is the query side: it is sent to the tasks in parts, each of which is compared with all
documents. Every task holds all parts, so the benchmark must fit into a task's memory; the documents have no limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.samples import without
from marketlens.llm.words import Words, slices, windows

MATCHES = "item_id long, item_words int, covered_words int, longest int"


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs of two word sequences, longest first: place in each, and length.

    A free common run has free common runs of every smaller length, so the longest length is found by bisection.
    """
    free_item, free_text, out = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool), []

    def common(size: int) -> tuple[list[tuple[int, int]], dict[int, list[int]]]:
        """Free runs of the item that the text has too, with their hashes, and the text's places of each hash."""
        (found, at), (there, place) = (_free_windows(x, f, size) for x, f in ((item, free_item), (text, free_text)))
        mine, same = np.isin(found, there), np.isin(there, found)
        places: dict[int, list[int]] = {}
        for h, p in zip(there[same].tolist(), place[same].tolist()):
            places.setdefault(h, []).append(p)
        return list(zip(found[mine].tolist(), at[mine].tolist())), places

    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            size = (low + high + 1) // 2
            low, high = (size, high) if common(size)[0] else (low, size - 1)
        if low < least:
            break
        runs, places = common(low)
        for h, a in runs:
            if free_item[a : a + low].all():
                b = next((p for p in places[h] if free_text[p : p + low].all()), None)
                if b is not None:
                    free_item[a : a + low] = free_text[b : b + low] = False
                    out.append((a, b, low))
        most = low - 1
    return out


def _free_windows(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each run of ``size`` words that are all free."""
    found, at = windows(words, np.array([0, len(words)]), size)
    taken = np.concatenate([[0], np.cumsum(~free)])
    whole = taken[at + size] == taken[at]
    return found[whole], at[whole]


class Benchmark:
    """The seeds of some items, and which item and place each belongs to."""

    def __init__(self, ids: list[int], texts: pa.Array, least: int, percent: int):
        self.ids, self.least, self.percent = ids, least, percent
        self.words = Words(texts, lower=True)
        seeds, at = self.words.windows(least)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at = seeds[order], at[order]
        self.item = np.searchsorted(self.words.firsts, self.at, side="right") - 1

    def leaks(self, text: np.ndarray, hits: np.ndarray, seeds: np.ndarray) -> list[dict]:
        """Items that a text covers; ``hits`` are the places of its ``seeds`` that some item has."""
        low, high = (np.searchsorted(self.seeds, seeds, side=s) for s in ("left", "right"))
        entries = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(
            np.cumsum(high - low) - (high - low), high - low
        )
        places, out = np.repeat(hits, high - low), []
        for i in np.unique(self.item[entries]).tolist():
            own = self.words.hashes[self.words.firsts[i] : self.words.firsts[i + 1]]
            mine = self.item[entries] == i
            reach = np.zeros(len(own), dtype=bool)
            reach[(np.unique(self.at[entries[mine]]) - self.words.firsts[i])[:, None] + np.arange(self.least)] = True
            if 100 * reach.sum() < self.percent * len(own):
                continue
            near = np.zeros(len(text), dtype=bool)
            near[np.unique(places[mine])[:, None] + np.arange(self.least)] = True
            # Words outside shared seeds can't be in a match; one break stands for each gap.
            kept = near | np.concatenate([[False], near[:-1]])
            part = np.where(near, text, np.uint64(0))[kept]
            found = tiles(own, part, self.least)
            covered = sum(size for _, _, size in found)
            if 100 * covered >= self.percent * len(own):
                out.append(
                    {
                        "item_id": self.ids[i], "item_words": len(own),
                        "covered_words": covered, "longest": found[0][2],
                    }
                )
        return out


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least: int = 5, percent: int = 60, part_bytes: int = 16 << 20
) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) that each text covers.

    An item leaks if matches of at least ``least`` words cover ``percent`` of its words
    or more; A-Z are lower-cased. Null, blank and shorter texts and items have no leaks, and an
    empty benchmark leaves every list empty. An existing column ``leaks`` is replaced.
    """
    docs = without(docs, "leaks")
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    at = [c.lower() for c in docs.columns].index("text")
    out = docs.withColumn("leaks", F.expr("cast(array() AS array<struct<item_id: bigint, item_words: int, covered_words: int, longest: int>>)"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id").collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))

        def search(batches, shared=shared):
            ids, texts = shared.value
            known = Benchmark(ids, pa.array(texts, pa.string()), least, percent)
            for batch in batches:
                leaks: list[list[dict]] = []
                for low, high in slices(batch.column(at)):
                    words = Words(batch.column(at).slice(low, high - low), lower=True)
                    seeds, place = words.windows(least)
                    hit = np.isin(seeds, known.seeds)
                    seeds, place = seeds[hit], place[hit]
                    cuts = np.searchsorted(place, words.firsts)
                    for i in range(high - low):
                        a, b, first = cuts[i], cuts[i + 1], words.firsts[i]
                        text = words.hashes[first : words.firsts[i + 1]]
                        leaks.append(known.leaks(text, place[a:b] - first, seeds[a:b]) if b > a else [])
                old = batch.column(batch.num_columns - 1).to_pylist()
                column = pa.array([x + y for x, y in zip(old, leaks)], batch.schema.field("leaks").type)
                yield batch.set_column(batch.num_columns - 1, batch.schema.field("leaks"), column)

        out = out.mapInArrow(search, f"{names}, leaks array<struct<{MATCHES.replace(' ', ': ').replace(',:', ',')}>>")
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and benchmark item that it leaks, with the words covered; clean documents have no row."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
