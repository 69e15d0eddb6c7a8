"""Table writers.

``write_table`` replaces a dataset with Spark's overwrite mode: a rerun after
an interrupted run leaves exactly one complete copy.

``publish_table`` additionally never exposes a half-written dataset: it
writes to a fresh staging folder next to the target and swaps it in with two
directory renames once Spark has committed every file, so readers see the
previous complete copy or the new complete copy. Renames go through the
Hadoop FileSystem of the target path, so the same code works on local disks
and on cluster file systems.

CSV output uses a header, doubled quotes, quoting only where needed and no
whitespace trimming, so free text (newlines, carriage returns, quotes,
Unicode) and NULLs survive a round trip through :func:`read_csv_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import COMPRESSION, hadoop_path

# Options that make header CSV round-trip exactly: NULL is an empty unquoted
# field, an empty string is a quoted empty field, quotes are doubled and
# surrounding spaces are kept.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
WRITE_OPTIONS: dict[str, dict[str, str]] = {"csv": CSV_OPTIONS, "parquet": {"compression": COMPRESSION}}

# On read, an unquoted empty field must become NULL and a quoted empty field
# an empty string. The parser substitutes ``nullValue`` for unquoted empty
# fields and Spark then maps that token to NULL; a token that never occurs in
# text keeps quoted empty strings apart.
NULL_TOKEN = "\u0000<null>\u0000"

CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` to ``path``, replacing any earlier output."""
    opts = dict(WRITE_OPTIONS.get(fmt, {}))
    opts.update(options)
    df.write.format(fmt).options(**opts).mode("overwrite").save(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Header CSV export, replacing earlier output.

    ``single_file`` coalesces to one task; only use it for small extracts.
    """
    write_table(df.coalesce(1) if single_file else df, path, fmt="csv")


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV written by :func:`write_csv` with a fixed schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def publish_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` beside ``path`` and swap it in, so that a complete copy exists at any time.

    A run that stops leaves at most one more copy or part of one beside ``path``. The next
    run writes over it, and removes only the copy that it moved aside itself.
    """
    spark = df.sparkSession
    opts = dict(WRITE_OPTIONS.get(fmt, {}))
    opts.update(options)
    restore_table(spark, path)
    files, target = hadoop_path(spark, path.rstrip("/"))
    new, old = target.suffix("._new"), target.suffix("._old")
    df.write.format(fmt).options(**opts).mode("overwrite").save(str(new))
    moved = files.exists(target)
    if moved and not files.rename(target, old):
        raise OSError(f"could not move previous output {path} aside")
    if not files.rename(new, target):
        restore_table(spark, path)
        raise OSError(f"could not publish {new} to {path}")
    if moved:
        files.delete(old, True)


def restore_table(spark: SparkSession, path: str) -> None:
    """Settle what a stopped publish left: its earlier copy comes back, or else waits to be written over."""
    files, target = hadoop_path(spark, path.rstrip("/"))
    old = target.suffix("._old")
    if files.exists(old):
        files.rename(old, target.suffix("._new") if files.exists(target) else target)


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = hadoop_path(spark, path)
    return bool(files.exists(place))


def mark_version(spark: SparkSession, path: str, version: str) -> None:
    """Note beside a complete table what it was made from."""
    spark.range(1).select(F.lit(version).alias("version")).write.mode("overwrite").parquet(f"{path.rstrip('/')}-version")


def noted_version(spark: SparkSession, path: str) -> str | None:
    """What :func:`mark_version` noted last for ``path``."""
    note = f"{path.rstrip('/')}-version"
    row = spark.read.schema("version string").parquet(note).first() if path_exists(spark, note) else None
    return row["version"] if row else None


def has_version(spark: SparkSession, path: str, version: str) -> bool:
    """Whether there is a complete table at ``path`` that was made from this version of its input."""
    restore_table(spark, path)
    return path_exists(spark, path) and noted_version(spark, path) == version
