"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct lower-cased words and their beginnings, hashed to
a fixed number of slots. Besides a weight, each slot has a short vector; the
product of two vectors is the weight of the pair, so that an insult next to a
mention of a group can count for more than the two apart, which additive
weights can't express. Pair weights are averaged over a text's terms, so that
the length of a text doesn't decide.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.samples import at_most, fitted, remainder, without
from marketlens.llm.words import hash_spans, slices, spans, text_bytes

SLOTS = 1 << 18
_PREFIXES = (4, 5)
# Terms are runs of letters: ASCII letters and all bytes of other characters.
_BREAKS = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's distinct terms, text after text, and where each text's terms start."""
    flat, offsets = text_bytes(column)
    starts, ends, counts = spans(flat, offsets, _BREAKS)
    kinds = [hash_spans(flat, starts, ends, True)]
    for size in _PREFIXES:
        kinds.append(hash_spans(flat, starts, np.minimum(ends, starts + size), True))
    rows = np.tile(np.repeat(np.arange(len(counts)), counts), len(kinds))
    found = np.unique(rows * SLOTS + (np.concatenate(kinds) >> np.uint64(46)).astype(np.int64))
    return found % SLOTS, np.searchsorted(found, np.arange(len(column) + 1) * SLOTS)


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of each text's rows; 0 for a text without terms."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[firsts[1:]] - total[firsts[:-1]]


class Machine:
    """Bias, slot weights and slot vectors."""

    def __init__(self, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.bias, self.weights, self.vectors = bias, weights, vectors

    def margins(self, slots: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text, the sum of its vectors and its number of terms."""
        vectors, n = self.vectors[slots], np.maximum(np.diff(firsts), 1)
        both = _sums(vectors, firsts)
        pairs = ((both**2).sum(axis=1) - _sums((vectors**2).sum(axis=1), firsts)) / (2 * n)
        return self.bias + _sums(self.weights[slots], firsts) + pairs, both, n

    def saved(self) -> bytes:
        np.savez(out := io.BytesIO(), bias=self.bias, weights=self.weights, vectors=self.vectors)
        return out.getvalue()

    @classmethod
    def loaded(cls, data: bytes) -> Machine:
        x = np.load(io.BytesIO(data))
        return cls(float(x["bias"]), x["weights"], x["vectors"])


def train(
    column: pa.Array, toxic: np.ndarray, factors: int = 4,
    passes: int = 8, rate: float = 0.1, penalty: float = 0.01, least: int = 4, balance: float = 10.0
) -> Machine:
    """Fit a machine by adaptive gradient steps on small batches.

    Slots found in fewer than ``least`` texts keep no weight, and ``penalty`` pulls all others towards 0.
    A toxic text counts up to ``balance`` times, so that a rare class isn't scored too low.
    """
    random, batch = np.random.default_rng(7), 128
    share = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3))
    model = Machine(
        -1.0,
        np.zeros(SLOTS, dtype=np.float32),
        random.normal(0, 0.05, (SLOTS, factors)).astype(np.float32),
    )
    worth, slots = np.where(toxic > 0, min(balance, (1 - share) / share), 1.0), []
    for low, high in slices(column):
        found, starts = terms(column.slice(low, high - low))
        slots += np.split(found.astype(np.int32), starts[1:-1])
    common = np.bincount(np.concatenate(slots), minlength=SLOTS) >= least
    slots = [x[common[x]] for x in slots]
    table = np.concatenate([model.weights[:, None], model.vectors], axis=1)
    squares = np.full_like(table, 1e-3)
    # A small sample is gone through more often, for enough steps.
    for _ in range(max(passes, 400 * batch // len(slots))):
        order = random.permutation(len(slots))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            firsts = np.concatenate([[0], np.cumsum([len(slots[r]) for r in rows])])
            at = np.concatenate([slots[r] for r in rows])
            model.weights, model.vectors = table[:, 0], table[:, 1:]
            margin, both, n = model.margins(at, firsts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[rows]) * worth[rows] / len(rows)
            text = np.repeat(np.arange(len(rows)), np.diff(firsts))
            used, place = np.unique(at, return_inverse=True)
            step = np.empty((len(used), table.shape[1]))
            step[:, 0] = np.bincount(place, error[text])
            pull = (error / n)[text, None] * (both[text] - model.vectors[at])
            for f in range(factors):
                step[:, 1 + f] = np.bincount(place, pull[:, f])
            step += penalty * table[used]
            squares[used] += step**2
            table[used] -= rate * step / np.sqrt(squares[used])
            model.bias -= rate * float(error.sum())
    return Machine(model.bias, table[:, 0].copy(), table[:, 1:].copy())


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = 15_000) -> Machine | None:
    """Learn from at most ``sample_size`` labelled texts (labels: doc_id, toxic 0/1); None without any.

    Rows with a null id or label are left out; an id with several labels counts as toxic if one of them says so.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    sample = docs.select("doc_id", "text").join(F.broadcast(at_most(known, sample_size)), "doc_id")
    data = fitted(sample, lambda t: train(t["text"].combine_chunks(), t["toxic"].to_numpy().astype(float)).saved())
    return Machine.loaded(data) if data else None


def score_toxicity(docs: DataFrame, model: Machine | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on).

    Whole texts are read; null and empty texts get the score of a text without
    terms, and so does every text if there is no model. Columns of these names are replaced.
    """
    docs = without(docs, "score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(
        (model or Machine(-3.0, np.zeros(SLOTS, np.float32), np.zeros((SLOTS, 1), np.float32))).saved()
    )

    def score(batches):
        machine = Machine.loaded(shared.value)
        for batch in batches:
            column = batch["text"]
            margins = [machine.margins(*terms(column.slice(a, b - a)))[0] for a, b in slices(column)]
            out = 1 / (1 + np.exp(-np.clip(np.concatenate([*margins, np.zeros(0)]), -500, 500)))
            yield batch.append_column("score", pa.array(out)).append_column(
                "predicted", pa.array((out >= 0.5).astype(np.int32))
            )

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{names}, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(remainder(F.col("doc_id"), 5) != 0)
    held_out = (remainder(F.col("doc_id"), 5) == 0).alias("held_out")
    return score_toxicity(docs, fit_toxicity(docs, labels)).select("doc_id", held_out, "score", "predicted")
