"""Rank documents for each of many short texts, exactly.

Documents are read once, in chunks; a chunk keeps only what it says about the
terms of the items and meets the items by joins on the terms. Inside a chunk both
sides form a hierarchy: a node holds the largest value of each term among the
members below it. The product of two nodes bounds the scores of all pairs
below them. If it is less than the weakest kth score that the items of
the node have so far, none of the pairs is looked at.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.lookup import packed, unpacked
from marketlens.llm.words import hash_spans, slices, spans, text_bytes
from marketlens.session import materialize, release

# A term is a run of ASCII letters and digits and of any characters beyond ASCII.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_DOCUMENTS = 0
_NO_ID = -(1 << 63)
_FILTER_BITS = 1 << 24
_FAN = 8
_LEAF_DOCS = 64


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and occurrences of each distinct term of each text, sorted by term, and the number of terms of each text."""
    flat, offsets = text_bytes(texts)
    starts, ends, lengths = spans(flat, offsets, _BREAKS)
    terms = np.maximum(hash_spans(flat, starts, ends, lower=True), np.uint64(_DOCUMENTS + 1))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((rows, terms))
    terms, rows = terms[order], rows[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(terms)), bool), (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])]))
    return rows[first], terms[first].view(np.int64), np.diff(first, append=len(terms)), lengths


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``count``: repeated rows count once, and several texts of one id are one item."""
    key = items.schema["item_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                rows, terms, counts, _ = term_counts(batch.column(1)[low:high])
                ids = batch.column(0)[low:high].take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(terms), pa.array(counts)], ["item_id", "term", "count"])

    found = items.select("item_id", "text").distinct().mapInArrow(count, f"item_id {key}, term long, count long")
    return found.groupBy("item_id", "term").agg(F.sum("count").alias("count"))


def term_filter(terms: DataFrame) -> np.ndarray:
    """Which remainders of terms occur: 2 MB however many terms there are, so that it can travel with the tasks."""
    place = F.pmod("term", F.lit(_FILTER_BITS)) + 1
    maps = terms.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(_FILTER_BITS, dtype=bool).reshape(-1, 1 << 15)
    for row in maps.collect():
        out[row.bucket - 1] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return out.ravel()


def term_index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """For each chunk of documents and wanted term, the documents that have it and how often.

    Term 0 stands for the documents themselves: their ids and numbers of terms.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chunk = np.unpackbits(wanted.value).astype(bool), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for low, high in slices(batch.column(1)):
                rows, terms, counts, lengths = term_counts(batch.column(1)[low:high])
                kept = known[terms % _FILTER_BITS]
                rows, terms, counts = rows[kept].astype(np.uint32), terms[kept], counts[kept].astype(np.uint32)
                first = np.flatnonzero(np.diff(terms, prepend=_DOCUMENTS))
                ends = [*first[1:].tolist(), len(terms)]
                pairs = list(zip(first.tolist(), ends)) if len(first) else []
                columns = {
                    "chunk": [chunk] * (len(pairs) + 1),
                    "term": [_DOCUMENTS, *terms[first].tolist()],
                    "docs": [packed(ids[low:high]), *(packed(rows[a:b]) for a, b in pairs)],
                    "counts": [packed(lengths), *(packed(counts[a:b]) for a, b in pairs)],
                    "n_docs": [int((lengths > 0).sum()), *(b - a for a, b in pairs)],
                    "n_terms": [int(lengths.sum()), *(0 for _ in pairs)],
                }
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), types)], [*columns])
                chunk += 1

    schema = "chunk long, term long, docs binary, counts binary, n_docs long, n_terms long"
    return docs.select("doc_id", "text").mapInArrow(index, schema)


Levels = list[list[tuple[np.ndarray, np.ndarray]]]


def maxima(owner: np.ndarray, term: np.ndarray, value: np.ndarray, width: int) -> Levels:
    """The largest value of each term among every ``width`` owners, among eight such groups, and so on up to one root."""
    levels, owner = [], owner // width
    while True:
        order = np.lexsort((term, owner))
        owner, term, value = owner[order], term[order], value[order]
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
        owner, term, value = owner[first], term[first], np.maximum.reduceat(value, first)
        cuts = np.searchsorted(owner, np.arange(1, owner[-1] + 1))
        levels.append(list(zip(np.split(term, cuts), np.split(value, cuts))))
        if owner[-1] == 0:
            return levels
        owner = owner // _FAN


class Search:
    """The ``k`` best documents of each item, by the sum over terms of the item's value times the document's.

    Each side gives owner, term and value of its entries: owners and terms are numbered from 0, each owner has an
    entry, and entries are sorted by owner. Documents of equal score are ranked by ``ids``.
    """

    def __init__(self, items: tuple[np.ndarray, ...], docs: tuple[np.ndarray, ...], ids: np.ndarray, k: int):
        self.item, self.item_term, self.item_value = items
        self.doc, self.doc_term, self.doc_value = docs
        self.ids, self.k, self.terms = ids, k, 1 + max(self.item_term.max(), self.doc_term.max())
        self.item_levels, self.doc_levels = maxima(*items, _FAN), maxima(*docs, _LEAF_DOCS)
        n = int(self.item[-1]) + 1
        self.weakest = np.ones(n, dtype=np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(n)]
        self.scored = 0
        top = len(self.doc_levels) - 1
        self.descend(len(self.item_levels) - 1, 0, [(top, 0)])

    def below(self, levels: Levels, level: int, node: int) -> range:
        return range(node * _FAN, min((node + 1) * _FAN, len(levels[level - 1])))

    def descend(self, level: int, node: int, others: list[tuple[int, int]]) -> None:
        """Compare a node of items with nodes of documents that hold all candidates of its items."""
        terms, most = self.item_levels[level][node]
        item = np.zeros(self.terms, dtype=np.int64)
        item[terms] = most
        width = _FAN ** (level + 1)
        mine = slice(node * width, (node + 1) * width)

        def bound(other: tuple[int, int]) -> int:
            terms, most = self.doc_levels[other[0]][other[1]]
            return int((item[terms] * most).sum())

        waiting = [(-bound(x), x) for x in others]
        heapq.heapify(waiting)
        if level:
            # Documents are split one level further for the smaller groups of items below.
            weakest = self.weakest[mine].min()
            kept = [x for less, x in waiting if -less >= weakest]
            split = [(at - 1, i) for at, x in kept if at for i in self.below(self.doc_levels, at, x)]
            split += [x for x in kept if not x[0]]
            for child in self.below(self.item_levels, level, node):
                self.descend(level - 1, child, split)
            return
        low, high = np.searchsorted(self.item, [mine.start, mine.stop])
        items = np.zeros((min(mine.stop, len(self.best)) - mine.start, self.terms), dtype=np.int64)
        items[self.item[low:high] - mine.start, self.item_term[low:high]] = self.item_value[low:high]
        while waiting and -waiting[0][0] >= self.weakest[mine].min():
            _, (at, x) = heapq.heappop(waiting)
            if at:
                for i in self.below(self.doc_levels, at, x):
                    heapq.heappush(waiting, (-bound((at - 1, i)), (at - 1, i)))
            else:
                self.score(items, mine.start, x)

    def score(self, items: np.ndarray, first_item: int, leaf: int) -> None:
        """Compute the scores of a few items and the documents of a leaf, and keep the best."""
        low, high = np.searchsorted(self.doc, [leaf * _LEAF_DOCS, (leaf + 1) * _LEAF_DOCS])
        starts = np.flatnonzero(np.diff(self.doc[low:high], prepend=-1))
        scores = np.add.reduceat(items[:, self.doc_term[low:high]] * self.doc_value[low:high], starts, axis=1)
        ids = self.ids[self.doc[low:high][starts]]
        self.scored += scores.size
        for i, row in enumerate(scores, first_item):
            good = row >= self.weakest[i]
            if good.any():
                row, docs = np.concatenate([self.best[i][0], row[good]]), np.concatenate([self.best[i][1], ids[good]])
                order = np.lexsort((docs, -row))[: self.k]
                self.best[i] = row[order], docs[order]
                if len(order) == self.k:
                    self.weakest[i] = row[order[-1]]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text), by a BM25 score in whole numbers.

    Returns item_id, rank from 1, doc_id and score; only scores above 0 count, and equal ones are ranked by doc_id, null first. Each row
    of ``docs`` is a document of its own, also if it is repeated. Repeated items count once, and several texts of one
    id are one item. Null and blank texts match nothing. Other columns are left out. ``docs`` should be read from a table.
    """
    entries = materialize(item_terms(items), "item-terms")
    index = materialize(term_index(docs, term_filter(entries)), "term-index")
    found = index.groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms"))
    found = materialize(found, "term-documents")
    n_docs, n_terms = found.where(F.col("term") == _DOCUMENTS).select("n_docs", "n_terms").first() or (0, 0)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("n_docs") + 1))).alias("weight")
    # A block has at most some hundred items, and a bounded number of terms unless a single item has more.
    n_items, n_entries = entries.agg(F.count_distinct("item_id"), F.count("*")).first()
    blocks = max(1, -(-n_items // 256), -(-n_entries // (1 << 16)))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")
    wanted = entries.join(found.select("term", weight), "term").groupBy(block, "term", "weight")
    wanted = wanted.agg(F.collect_list(F.struct("item_id", "count")).alias("items"))
    documents = entries.select(
        block, F.lit(_DOCUMENTS).cast("long").alias("term"), F.lit(0).cast("long").alias("weight"),
        F.array().cast(wanted.schema["items"].dataType).alias("items"),
    ).distinct()
    wanted = materialize(wanted.unionByName(documents), "wanted-terms")
    key = items.schema["item_id"].dataType.simpleString()

    def search(table: pa.Table) -> pa.Table:
        rows = table.select(["term", "weight", "docs", "counts", "items"]).sort_by("term").to_pylist()
        head = next(r for r in rows if r["term"] == _DOCUMENTS)
        rows = [r for r in rows if r["term"] != _DOCUMENTS]
        out = {"item_id": [], "doc_id": [], "score": []}
        if rows:
            ids, lengths = unpacked(head["docs"], np.int64), unpacked(head["counts"], np.int64)
            length = 100 - 25 + (25 * lengths * n_docs) // n_terms
            names = list(dict.fromkeys(x["item_id"] for r in rows for x in r["items"]))
            number = {x: i for i, x in enumerate(names)}
            item = np.array([(number[x["item_id"]], t, x["count"]) for t, r in enumerate(rows) for x in r["items"]]).T
            item = item[:, np.lexsort((item[1], item[0]))]
            docs = [unpacked(r["docs"], np.uint32).astype(np.int64) for r in rows]
            doc, sizes = np.concatenate(docs), [len(x) for x in docs]
            count = np.concatenate([unpacked(r["counts"], np.uint32) for r in rows]).astype(np.int64)
            value = np.repeat([r["weight"] for r in rows], sizes) * ((10**9 * count) // (1000 * count + 12 * length[doc]))
            term = np.repeat(np.arange(len(rows)), sizes)
            # Documents with the same best term become neighbours, which keeps the maxima of their groups low.
            order = np.lexsort((-value, doc))
            firsts = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
            ranked = doc[firsts][np.lexsort((-value[firsts], term[firsts]))]
            place = np.zeros(len(ids), dtype=np.int64)
            place[ranked] = np.arange(len(ranked))
            order = np.lexsort((term, place[doc]))
            found = Search(tuple(item), (place[doc][order], term[order], value[order]), ids[ranked], k)
            for name, (scores, best) in zip(names, found.best):
                out["item_id"] += [name] * len(best)
                out["doc_id"] += [None if x == _NO_ID else x for x in best.tolist()]
                out["score"] += scores.tolist()
        types = [table.schema.field("items").type.value_type.field("item_id").type, pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(out.values(), types)], names=[*out])

    groups = index.join(wanted, "term").groupBy("chunk", "block")
    best = groups.applyInArrow(search, f"item_id {key}, doc_id long, score long")
    best = materialize(best, "best-documents")
    release(entries, index, found, wanted)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
