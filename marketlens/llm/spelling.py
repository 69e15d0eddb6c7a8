"""Group words with their spelling variants: words one edit apart.

Each word is cut into two chunks of half its length. One inserted, deleted or
replaced character leaves one of the chunks as it is, moved by at most one place,
so the other word has it among its positional grams. A chunk alone is shared by
too many words of a large vocabulary. Yet the edit also leaves one half of the
damaged chunk intact, by the same argument, and the join is on both. What
meets there is compared once more in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize, release

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "[A-Za-z\\u00C0-\\u00FF]+"


def latin_words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for each run of Latin letters in the texts (doc_id, text), with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"({RUN})"))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def frequent_words(found: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Each distinct ``word`` of at least ``min_length`` characters and ``min_count`` rows, with its number of rows ``n``."""
    counts = found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def pieces(length: Column) -> list[list[tuple[Column, Column]]]:
    """For words of some length, the four ways to keep one chunk and half of the other: start and size of both parts.

    Parts are given from left to right.
    """
    half = F.floor(length / 2)
    left, right = F.floor(half / 2), half + F.floor((length - half) / 2)
    zero = F.lit(0)
    return [
        [(zero, half), (half, right - half)],
        [(zero, half), (right, length - right)],
        [(zero, left), (half, length - half)],
        [(left, half - left), (half, length - half)],
    ]


# How many parts of each way lie before the edit.
_BEFORE_EDIT = (2, 1, 1, 0)


def keys(word: str, length: Column, moved: int) -> Column:
    """What a word of ``length`` characters keeps after one edit, read from ``word``, whose end has moved by ``moved``."""
    found = []
    for way, (parts, before) in enumerate(zip(pieces(length), _BEFORE_EDIT)):
        read = [
            F.substring(F.col(word), (start + (1 if i < before else 1 + moved)).cast("int"), size.cast("int"))
            for i, (start, size) in enumerate(parts)
        ]
        found.append(F.xxhash64(F.lit(way), length, *read))
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words (word, n) one inserted, deleted or replaced character apart, in both directions.

    Returns word, n, other and other_n, read from a table. ``words`` should be a table too, as it is scanned twice.
    """
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(keys("word", length, 0)).alias("key"))
    grams = [keys("word", length - moved, moved) for moved in (0, 1)]
    probes = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.concat(*grams)).alias("key"))
    same_length = F.length("a") == F.length("b")
    close = (F.levenshtein("a", "b", 1) == 1) & (~same_length | (F.col("a") < F.col("b")))
    pairs = materialize(chunks.join(probes, "key").where(close).select("a", "a_n", "b", "b_n").distinct(), "near-words")
    back = pairs.select("b", "b_n", "a", "a_n")
    return pairs.union(back).toDF("word", "n", "other", "other_n")


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """Each of the distinct ``words`` (word, n) with the form that it is probably a misspelling of.

    ``form`` is the most frequent word one edit away (the first of several in code-point order) if it occurs
    at least ``times`` as often (more than once), else null. ``root`` follows forms to the last one. ``n_near`` counts the words one edit
    away, ``form_n`` how often the form occurs. Words of fewer than four characters have no variants. Null words and other columns are left out.
    """
    words = materialize(words.where("word IS NOT NULL").select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    pairs = near_words(words.where(F.length("word") >= 4))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, "word-forms")
    release(words, pairs)
    # Every step doubles the distance covered, and a form is at least twice as frequent as the word: few steps suffice.
    steps = materialize(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(onward, "root", "left")
        moved = materialize(longer.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("on")), "word-roots")
        release(steps)
        steps = moved.select("word", "root")
        if moved.where("on").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
