"""Groups of similar documents, by an exact Jaccard join with signature trees.

Within a cluster of candidates, sets are the leaves of a tree. Each node holds
the bits of all tokens below it and the range of set sizes. Two nodes are
compared from the root down; a pair is dropped as soon as the bits that both
have, or the sizes, rule out enough overlap for any two sets below, or if all these sets are
already known to be in one group. What is left at the leaves is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.similar_sets import compared, text_key, text_sets
from marketlens.session import materialize

LINKS = "a long, b long"
_FAN = 8
_PAIRS = 1 << 16


class SignatureTree:
    """A tree over sets of 64-bit tokens, in order of size."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(x) for x in sets])
        bits = 1 << int(np.clip(np.ceil(np.log2(2 * np.median(self.sizes) + 1)), 8, 14))
        leaves = np.zeros((len(sets), bits), dtype=bool)
        for row, tokens in zip(leaves, sets):
            row[(tokens & np.uint64(bits - 1)).astype(np.int64)] = True
        # Tokens that share a bit may overlap without showing.
        hidden = self.sizes - leaves.sum(axis=1)
        self.levels = [(np.packbits(leaves, axis=1).view(np.uint64), self.sizes, self.sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            masks, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(masks), _FAN)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(masks, cuts), np.minimum.reduceat(low, cuts),
                    np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts),
                )
            )

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any sets below the nodes ``a`` and ``b`` can be similar enough."""
        masks, low, high, hidden = self.levels[level]
        overlap = np.bitwise_count(masks[a] & masks[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return (100 + self.percent) * overlap >= self.percent * (low[a] + low[b])

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Whether each of the ``others`` is similar to ``one``, exactly."""
        own, flat = self.sets[one], np.concatenate([self.sets[i] for i in others])
        same = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
        overlap = np.add.reduceat(same, np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]]), dtype=np.int64)
        return 100 * overlap >= self.percent * (len(own) + self.sizes[others] - overlap)

    def groups(self) -> np.ndarray:
        """The number of the first set of each set's group of linked sets."""
        group = np.arange(len(self.sets))

        def link(one: int, others: np.ndarray) -> None:
            others = others[group[others] != group[one]]
            if len(others) and (found := others[self.similar(one, others)]).size:
                old = np.unique(np.append(group[found], group[one]))
                group[np.isin(group, old)] = old[0]

        # Many copies of one text mostly resemble the first, the middle or the last of them.
        everything = np.arange(len(self.sets))
        for pivot in {0, len(self.sets) // 2, len(self.sets) - 1}:
            link(pivot, everything)
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > _PAIRS:
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            width = _FAN**level
            cuts = np.arange(0, len(group), width)
            least, most = np.minimum.reduceat(group, cuts), np.maximum.reduceat(group, cuts)
            open_ = (least[a] != most[b]) | (most[a] != least[b])
            a, b = a[open_], b[open_]
            fits = self.possible(level, a, b)
            a, b = a[fits], b[fits]
            if not level:
                order = np.argsort(a, kind="stable")
                a, b = a[order], b[order]
                for one, start, end in zip(*(x.tolist() for x in _runs(a))):
                    link(one, b[start:end])
            elif len(a):
                below = len(self.levels[level - 1][0])
                step = np.arange(_FAN)
                a = np.repeat(a * _FAN, _FAN * _FAN) + np.tile(np.repeat(step, _FAN), len(a))
                b = np.repeat(b * _FAN, _FAN * _FAN) + np.tile(np.tile(step, _FAN), len(b))
                inside = (a < below) & (b < below) & ((a < b) | ((a == b) & (level > 1)))
                waiting.append((level - 1, a[inside], b[inside]))
        return group


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, start and end of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[starts], starts, np.append(starts[1:], len(values))


def _linked(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles and component (equal for linked documents) of every row."""
    all_sets = materialize(text_sets(docs, lower=True, percent=percent), "document-sets")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("item", "ascending")])
        items = table["item"].to_numpy()
        group = SignatureTree([np.frombuffer(x.as_py(), np.uint64) for x in table["members"]], percent).groups()
        linked = group != np.arange(len(group))
        return pa.table({"a": items[group[linked]], "b": items[linked]})

    # Equal sets from several chunks are compared once.
    whole = all_sets.where("size(tokens) > 0")
    holders = whole.groupBy("item").agg(F.min("text_key").alias("text_key"))
    distinct = whole.join(holders, ["item", "text_key"]).dropDuplicates(["item"])
    roots = components(compared(distinct.select("item", "size", "tokens", "members"), whole, compare, LINKS))
    named = all_sets.select("doc_id", "text_key", "size", "item").join(roots, F.col("item") == F.col("node"), "left")
    component = F.coalesce("root", "item").alias("component")
    return materialize(named.select("doc_id", "text_key", F.col("size").cast("long").alias("n_shingles"), component), "components")


def group_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), ``n_shingles`` and ``component_id``.

    Sets are the distinct five-word shingles of the text with A-Z lower-cased;
    a shorter text is one shingle. Documents link if their sets' intersection
    is at least ``percent`` of the union, and ``component_id`` is the smallest
    doc_id reachable by links (null if only null ids are). Null and blank texts link with nothing.
    """
    named = _linked(docs, percent)
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = named.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.where("n_shingles > 0").join(least, "component").select("doc_id", "n_shingles", "component_id").union(alone)


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest id (null last).

    Of equal rows one is left; null and blank texts all stay.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = _linked(docs, percent).where("n_shingles > 0").groupBy("component").agg(F.min_by("text_key", order).alias("_key"))
    worded = F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    ours = docs.where(worded).withColumn("_key", text_key()).join(kept.select("_key"), "_key").dropDuplicates(["_key"])
    return ours.select(*[F.col(f"`{c}`") for c in docs.columns]).union(docs.where(~worded))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles overlap by four fifths or more."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
