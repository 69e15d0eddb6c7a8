"""Language identification by sparse multinomial logistic regression.

Features are a text's character n-grams (one to three letters, words bounded
by a blank), hashed to a fixed number of slots and weighted by TF-IDF with
relative frequencies. Weights are learnt with the follow-the-regularised-
leader rule, whose elastic-net penalty leaves most of them at 0, and a
temperature, fitted on texts that the training leaves aside, turns scores
into calibrated probabilities.
"""

from __future__ import annotations

import io
import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.samples import at_most, fitted, remainder, without

UNDETERMINED = "und"
SLOTS = 1 << 16
_SCALE = 30.0
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Each character's number if it is a letter, else that of a blank."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(sys.maxunicode + 1)], dtype=np.uint32)


def _grams(text: str) -> list[np.ndarray]:
    """Slots of a text's n-grams, piece by piece for long texts; empty without a letter."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    blank = codes == 32
    codes = codes[~blank | np.concatenate([[True], ~blank[:-1]])[: len(blank)]]
    if not (codes != 32).any():
        return []
    codes, out = np.concatenate([[32], codes, [32]]).astype(np.uint32), []
    for i in range(0, len(codes), _PIECE):
        one = codes[i : i + _PIECE + 2]
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + one[2:]
        kept = one[:_PIECE], two[:_PIECE] + np.uint32(1), three[:_PIECE] + np.uint32(2)
        out.append(np.concatenate([(x * np.uint32(0xC2B2AE35)) >> np.uint32(16) for x in kept]))
    return out


class Classifier:
    """Languages, slot weights already multiplied by inverse document frequency, biases and temperature."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def logits(self, grams: list[np.ndarray]) -> np.ndarray:
        total = sum(self.weights[g].sum(axis=0, dtype=np.float64) for g in grams)
        return self.bias + total * _SCALE / sum(map(len, grams))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        grams = _grams(text or "")
        if not grams or not self.languages:
            return UNDETERMINED, 0.0
        shares = _softmax(self.logits(grams) / self.temperature)
        return self.languages[int(shares.argmax())], float(shares.max())

    def saved(self) -> bytes:
        np.savez(
            out := io.BytesIO(),
            languages=np.array(self.languages, dtype=np.str_),
            weights=self.weights,
            bias=self.bias,
            temperature=self.temperature,
        )
        return out.getvalue()

    @classmethod
    def loaded(cls, data: bytes) -> Classifier:
        x = np.load(io.BytesIO(data))
        return cls(x["languages"].tolist(), x["weights"], x["bias"], float(x["temperature"]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str], languages: list[str], passes: int = 4, rate: float = 0.5, l1: float = 1e-3, l2: float = 1e-3
) -> Classifier:
    """Fit on four fifths of the texts and set the temperature on the rest."""
    names = sorted(set(languages))
    rows = []
    for text, language in zip(texts, languages):
        if grams := _grams(text):
            counts = np.bincount(np.concatenate(grams), minlength=SLOTS)
            used = np.flatnonzero(counts)
            rows.append((used, counts[used] / counts.sum() * _SCALE, names.index(language)))
    if not rows:
        return Classifier([], np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    found = np.zeros(SLOTS)
    for used, _, _ in rows:
        found[used] += 1
    rarity = np.log((1 + len(rows)) / (1 + found)) + 0.1
    # The last slot row is the bias.
    z, n = np.zeros((SLOTS + 1, len(names))), np.zeros((SLOTS + 1, len(names)))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((0.1 + np.sqrt(n[at])) / rate + l2)

    random = np.random.default_rng(11)
    learnt = [r for i, r in enumerate(rows) if i % 5 or len(rows) < 10]
    for _ in range(passes):
        for i in random.permutation(len(learnt)):
            used, shares, label = learnt[i]
            at, x = np.append(used, SLOTS), np.append(shares * rarity[used], 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            step = x[:, None] * error
            z[at] += step - (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / rate * w
            n[at] += step**2
    final = weights(np.arange(SLOTS + 1))
    model = Classifier(names, (final[:-1] * rarity[:, None]).astype(np.float32), final[-1])
    aside = [r for i, r in enumerate(rows) if not i % 5]
    logits = np.array([x @ model.weights[used] + model.bias for used, x, _ in aside])
    labels = np.array([label for _, _, label in aside])

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def fit_languages(docs: DataFrame, sample_size: int = 6_000) -> Classifier:
    """Learn from at most ``sample_size`` texts of ``docs`` (doc_id, text, lang) whose language is known."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sample = known.join(F.broadcast(at_most(known.select("doc_id"), sample_size).distinct()), "doc_id")
    data = fitted(sample.select("text", "lang"), lambda t: train(t["text"].to_pylist(), t["lang"].to_pylist()).saved())
    return Classifier.loaded(data) if data else Classifier([], np.zeros((SLOTS, 0), np.float32), np.zeros(0))


def identify(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Whole texts are read. A null text and one without a letter get ``und``
    and 0, as does every text if nothing was learnt. Columns of these names are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model.saved())

    def predict(batches):
        model = Classifier.loaded(shared.value)
        for batch in batches:
            found = [model.predict(x.as_py()) for x in batch["text"]]
            yield batch.append_column("lang_pred", pa.array([x for x, _ in found], pa.string())).append_column(
                "score", pa.array([x for _, x in found], pa.float64())
            )

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(predict, f"{names}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(remainder(F.col("doc_id"), 5) != 0))
    held_out = (remainder(F.col("doc_id"), 5) == 0).alias("held_out")
    return identify(docs.drop("lang"), model).select("doc_id", held_out, "lang_pred", "score")
