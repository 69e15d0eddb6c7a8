"""Ask the whole corpus about the keys of each chunk of documents.

Some questions need a fact about every word window of every document: how
often does it occur, which is the first document that has it. A row for each
window would cost several times the text. Here documents are dealt into
chunks of a few megabytes, each chunk sends its distinct keys once, as packed
sorted arrays, one per range of keys ("shard"), and each shard sends back one
packed array of answers per chunk. The numbers of chunks and shards follow the
size of the text, so that no task's share grows with the corpus; a frequent key is one entry
per chunk however often it occurs.

A chunk sends at most ``WAYS`` rows, and a shard takes the keys of up to ``SHARE`` chunks' worth, which is enough for
60 GB of text. Beyond that, keys travel in several steps: each step joins the rows of neighbouring chunks and divides their
range of keys further, and the answers come back the same way. So the number of rows grows
with the text, and not with its square, and their size stays the same. As each step writes all keys
again, with the chunk that each comes from, a single step is used as long as possible.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASKED = "shard int, chunk int, keys binary, data binary, origin binary"
ANSWERED = "shard int, chunk int, data binary, origin binary"
WAYS, SHARE = 4096, 4


def route(shards: int, most: int = WAYS) -> tuple[int, int]:
    """How many steps lead the keys of ``shards`` chunks to their shards, and the ways out at each step.

    One step leads to fewer shards than chunks if there are many; several lead to as many or slightly more.
    """
    if shards <= SHARE * most:
        return 1, max(min(shards, most // SHARE), math.ceil(shards / SHARE))
    steps = 1
    while most**steps < shards:
        steps += 1
    ways = max(1, int(shards ** (1 / steps)))
    while ways**steps < shards:
        ways += 1
    return steps, ways


def in_chunks(docs: DataFrame, chunk_bytes: int = 4 << 20) -> tuple[DataFrame, int]:
    """``docs`` with the chunk of each row, and the number of chunks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(size / chunk_bytes))
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))
    return docs.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int")), chunks


def packed(values: np.ndarray) -> bytes:
    """Bytes of an integer array, ordered by significance, which compresses well for small numbers."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    """The array behind :func:`packed` bytes."""
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T).view(dtype).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as packed differences, of which the leading bytes are 0."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def planes(data: bytes, n: int) -> np.ndarray:
    """:func:`packed` bytes of ``n`` values as one row for each of their bytes."""
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, n)


def _joined(table: pa.Table, name: str, sizes: list[int]) -> np.ndarray:
    return np.concatenate([planes(x.as_py(), n) for x, n in zip(table[name], sizes)], axis=1)


def _origins(table: pa.Table, sizes: list[int]) -> np.ndarray:
    """The chunk that each entry comes from; a row without a list has entries of its own chunk only."""
    rows = zip(table["origin"].to_pylist(), table["chunk"].to_pylist(), sizes)
    return np.concatenate([np.full(n, c, dtype=np.uint32) if x is None else unpacked(x, np.uint32) for x, c, n in rows])


def _by_range(
    first: int, ways: int, shards: int, chunk: int, keys: np.ndarray, data: np.ndarray, origin: np.ndarray | None = None
) -> pa.Table:
    """Sorted keys, the planes of their data and their origins, as a row for each of ``ways`` ranges from ``first`` on."""
    edges = np.array([((first + i) << 64) // shards for i in range(1, ways)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    filled = [(first + i, slice(cuts[i], cuts[i + 1])) for i in range(ways) if cuts[i] < cuts[i + 1]]
    return pa.table(
        {
            "shard": pa.array([i for i, _ in filled], pa.int32()),
            "chunk": pa.array([chunk] * len(filled), pa.int32()),
            "keys": pa.array([packed_keys(keys[x]) for _, x in filled], pa.binary()),
            "data": pa.array([data[:, x].tobytes() for _, x in filled], pa.binary()),
            "origin": pa.array([None if origin is None else packed(origin[x]) for _, x in filled], pa.binary()),
        }
    )


def question(chunk: int, keys: np.ndarray, data: np.ndarray, shards: int, most: int = WAYS) -> pa.Table:
    """The rows that a chunk sends for its sorted distinct ``uint64`` keys with a value each."""
    ways = route(shards, most)[1]
    return _by_range(0, ways, ways, chunk, keys, planes(packed(data), len(keys)) if len(keys) else data.reshape(1, 0))


def delivered(asked: DataFrame, shards: int, most: int = WAYS) -> DataFrame:
    """Questions, brought to the shards of their keys."""
    steps, ways = route(shards, most)

    def divide(table: pa.Table) -> pa.Table:
        keys = [unpacked_keys(x.as_py()) for x in table["keys"]]
        sizes = [len(x) for x in keys]
        keys, data, origin = np.concatenate(keys), _joined(table, "data", sizes), _origins(table, sizes)
        order = np.argsort(keys, kind="stable")
        first, total = table["shard"][0].as_py() * ways, table["total"][0].as_py()
        return _by_range(first, ways, total, table["group"][0].as_py(), keys[order], data[:, order], origin[order])

    for step in range(2, steps + 1):
        asked = asked.withColumn("group", F.expr(f"int(chunk div {ways})")).withColumn("total", F.lit(ways**step))
        asked = asked.groupBy("shard", "group").applyInArrow(divide, ASKED)
    return asked


def returned(replies: DataFrame, shards: int, most: int = WAYS) -> DataFrame:
    """Answers, brought back to the chunks that asked."""
    steps, ways = route(shards, most)

    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        sizes = [len(x.as_py()) // 4 for x in table["origin"]]
        origin, data = _origins(table, sizes), _joined(table, "data", sizes)
        to = origin // np.uint32(table["width"][0].as_py())
        order = np.argsort(to, kind="stable")
        chunks, starts = np.unique(to[order], return_index=True)
        parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
        return pa.table(
            {
                "shard": pa.array([table["range"][0].as_py()] * len(parts), pa.int32()),
                "chunk": pa.array(chunks, pa.int32()),
                "data": pa.array([data[:, x].tobytes() for x in parts], pa.binary()),
                "origin": pa.array([packed(origin[x]) for x in parts], pa.binary()),
            }
        )

    for step in range(steps - 1, 0, -1):
        replies = replies.withColumn("range", F.expr(f"int(shard div {ways})")).withColumn("width", F.lit(ways ** (step - 1)))
        replies = replies.groupBy("range", "chunk").applyInArrow(divide, ANSWERED)
    return replies


def answers(
    asked: DataFrame, reply: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype: type, shards: int, most: int = WAYS
) -> DataFrame:
    """Answer the questions of all chunks.

    ``reply`` gets for all entries of a shard the number of the key among the
    distinct keys (0, 1, ...) and the value sent, and returns an answer for each entry.
    """

    def shard(table: pa.Table) -> pa.Table:
        keys = [unpacked_keys(x.as_py()) for x in table["keys"]]
        data = np.concatenate([unpacked(x.as_py(), dtype) for x in table["data"]])
        _, group = np.unique(np.concatenate(keys), return_inverse=True)
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        out = [packed(np.ascontiguousarray(x)) for x in np.split(reply(group, data), cuts)]
        return table.select(["shard", "chunk"]).append_column("data", pa.array(out, pa.binary())).append_column("origin", table["origin"])

    return returned(delivered(asked, shards, most).groupBy("shard").applyInArrow(shard, ANSWERED), shards, most)


def answered(table: pa.Table, dtype: type) -> np.ndarray:
    """All answers for a chunk, aligned with its sorted distinct keys."""
    rows = sorted(zip(table["shard"].to_pylist(), table["data"].to_pylist()))
    return np.concatenate([unpacked(x, dtype) for _, x in rows]) if rows else np.zeros(0, dtype=dtype)

