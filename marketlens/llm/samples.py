"""Folds and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """A stable fold number of a document: CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def at_most(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """A repeatable sample of at most ``size`` rows, small enough to broadcast."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def fitted(sample: DataFrame, fit: Callable[[pa.Table], bytes | None]) -> bytes | None:
    """Run ``fit`` on a bounded sample in one task and return the model it saves."""

    def whole(table: pa.Table) -> pa.Table:
        return pa.table({"model": pa.array([fit(table)], pa.binary())})

    row = sample.withColumn("one_task", F.lit(0)).groupBy("one_task").applyInArrow(whole, "model binary").first()
    return bytes(row[0]) if row and row[0] is not None else None


def without(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without the columns that an operator is about to add."""
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
