"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.schemas import RAW_SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of a raw table: Parquet files named ``<table>*.parquet``.

    ``files_per_batch`` caps each micro-batch, so files are consumed in
    arrival order a few at a time. Files of any age are read, also after a restart. Each file is read once:
    new rows must come in new files, not in a file replaced under its old name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def write_updates(path: str) -> Callable[[DataFrame, int], None]:
    """A sink for changed rows: each micro-batch fills a folder of its own, which it replaces when it is repeated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, schema: str, *keys: str) -> DataFrame:
    """The last row that :func:`write_updates` wrote for each key."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").option("basePath", path).parquet(f"{path}/batch_id=*")
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("row"))
    return last.select(*keys, "row.*")


def run_updates(changed: DataFrame, out: str, name: str) -> None:
    """Read all that has arrived and write the changed rows of an aggregate to ``<out>/<name>``, resuming where a run stopped."""
    query = (
        changed.writeStream.outputMode("update").foreachBatch(write_updates(f"{out}/{name}"))
        .option("checkpointLocation", f"{out}/_checkpoints/{name}").trigger(availableNow=True).start()
    )
    run_available(query)
