"""Quality verdicts from a learned decision list.

Sequential covering learns the list from labelled text statistics: a rule, a
conjunction of thresholds that describes bad texts, is grown on two thirds of
the rows, pruned on the rest, and the rows that it covers are taken out
before the next one. The ordered rules become one Spark conditional
expression over the statistics, which can be read and reviewed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.samples import at_most
from marketlens.llm.words import Words, hash_spans, mixed, slices, spans

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct",
)
_LINE_BREAK = np.arange(256) == 10
_SYMBOL, _MARK = (np.isin(np.arange(256), [*x]) for x in (b"#*$%&|<>", b"!?\"'()/\\:;=+_~^[]{}@"))
#: What the rules may test, each as a share so that the length of a text doesn't decide.
FEATURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
    "distinct_word_share": "try_divide(n_distinct, n_words)",
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _counts(column: pa.Array) -> dict[str, np.ndarray]:
    words, n = Words(column), len(column)
    flat, offsets, rows = words.flat, words.offsets, words.rows()
    inside = (flat & 0xC0) != 0x80
    inside &= ~np.isin(flat, [0x20, 9, 10, 11, 12, 13])
    salt = mixed(np.arange(1, n + 1, dtype=np.uint64))

    # Lines with a word, and how many of them are the first of their kind in the text.
    starts, ends, lines = spans(flat, offsets, _LINE_BREAK)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    line_rows = np.repeat(np.arange(n), lines)[worded]
    _, first = np.unique(hash_spans(flat, starts[worded], ends[worded]) ^ salt[line_rows], return_index=True)
    n_lines = np.bincount(line_rows, minlength=n)

    # Words in windows of three that occur again in the same text.
    found, at = words.windows(3)
    _, kind, times = np.unique(found ^ salt[rows[at]], return_inverse=True, return_counts=True)
    again, repeated = at[times[kind] > 1], np.zeros(len(rows), dtype=bool)
    for i in range(3):
        repeated[again + i] = True
    _, own = np.unique(words.hashes ^ salt[rows], return_index=True)
    values = (
        words.counts, _per_text(inside, offsets), _per_text(_SYMBOL[flat], offsets),
        n_lines - np.bincount(line_rows[first], minlength=n), np.bincount(rows[repeated], minlength=n),
        n_lines, _per_text((flat >= 65) & (flat <= 90), offsets), _per_text((flat >= 48) & (flat <= 57), offsets),
        _per_text(_MARK[flat], offsets), np.bincount(rows[own], minlength=n),
    )
    return dict(zip(COUNTS, values))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text (doc_id, text): one row per row; all 0 for a null or blank text."""

    def count(batches):
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                data = {k: pa.array(v.astype(np.int64)) for k, v in _counts(part["text"]).items()}
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **data})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


class Test(NamedTuple):
    """One threshold on a feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x >= self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


def _covers(rule: list[Test], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for test in rule:
        out &= test.holds(values)
    return out


def _grown(values: dict[str, np.ndarray], bad: np.ndarray, max_tests: int) -> list[Test]:
    """Add the test with the greatest information gain until only bad rows are left."""
    rule, left = [], np.ones(len(bad), dtype=bool)
    while len(rule) < max_tests and (left & ~bad).any():
        best, gain, before = None, 0.0, np.log2(max(bad[left].mean(), 1e-9))
        for name, x in values.items():
            for threshold in np.unique(np.quantile(x[left & bad], np.linspace(0, 1, 33))):
                for above in (True, False):
                    test = Test(name, above, float(threshold))
                    kept = left & test.holds(values)
                    hits = int((kept & bad).sum())
                    if hits and (new := hits * (np.log2(hits / kept.sum()) - before)) > gain:
                        best, gain = test, new
        if best is None:
            break
        rule.append(best)
        left &= best.holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_tests: int = 4, precision: float = 0.9
) -> list[list[Test]]:
    """An ordered list of rules for bad rows. A rule must be right for ``precision`` of what it covers in both parts."""
    order = np.random.default_rng(3).permutation(len(bad))
    rules: list[list[Test]] = []
    values, bad = {k: v[order] for k, v in values.items()}, bad[order]
    while len(rules) < max_rules and bad.sum() >= 5:
        aside = np.arange(len(bad)) % 3 == 0
        grow, prune = ({k: v[part] for k, v in values.items()} for part in (~aside, aside))
        if not bad[~aside].any():
            break
        rule = _grown(grow, bad[~aside], max_tests)

        def worth(tests: list[Test]) -> float:
            covered = _covers(tests, prune, int(aside.sum()))
            right = int((covered & bad[aside]).sum())
            return (2 * right - int(covered.sum())) / max(int(covered.sum()), 1)

        rule = max((rule[:i] for i in range(len(rule), 0, -1)), key=worth, default=[])
        covered = _covers(rule, values, len(bad))
        if not rule or bad[covered].mean() < precision or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        values, bad = {k: v[~covered] for k, v in values.items()}, bad[~covered]
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The rules as one conditional expression: false for the first that applies, else true."""
    out = None
    for rule in rules:
        applies = rule[0].column()
        for test in rule[1:]:
            applies = applies & test.column()
        out = F.when(applies, False) if out is None else out.when(applies, False)
    return F.lit(True) if out is None else out.otherwise(True)


def fit_rules(statistics: DataFrame, labels: DataFrame, sample_size: int = 50_000) -> list[list[Test]]:
    """Learn from the statistics of at most ``sample_size`` labelled texts (labels: doc_id, quality; 0 is bad).

    Texts that fail the base thresholds, null ids and null labels are left out.
    """
    known = at_most(labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna(), sample_size)
    rows = statistics.where(~base_failed()).join(F.broadcast(known), "doc_id")
    table = rows.select("quality", *[F.expr(x).alias(k) for k, x in FEATURES.items()]).toPandas()
    return learn_rules({k: table[k].to_numpy(float) for k in FEATURES}, table["quality"].to_numpy() == 0)


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of all documents, with rules learnt from the quality labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    known = docs.join(F.broadcast(at_most(labels.dropna(subset=["quality"]), 50_000).select("doc_id").distinct()), "doc_id")
    rules = fit_rules(text_statistics(known), labels)
    return text_statistics(docs).select(
        "doc_id", *COUNTS[:5], base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept")
    )
