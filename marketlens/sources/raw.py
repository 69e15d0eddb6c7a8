"""Readers for the raw marketplace exports.

Each raw table is one dataset named after the table (``<name>.parquet`` by
default, or a header CSV). Columns are matched by name and get the types of
:mod:`marketlens.sources.schemas`, so a drifting export fails loudly at the
column that changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.sinks import CSV_READ_OPTIONS

RAW_TABLES: tuple[str, ...] = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)


# File names of the public data set's CSV exports.
EXPORT_FILES: dict[str, str] = {
    "shop_customers": "olist_customers_dataset.csv",
    "geolocation": "olist_geolocation_dataset.csv",
    "order_items": "olist_order_items_dataset.csv",
    "order_payments": "olist_order_payments_dataset.csv",
    "order_reviews": "olist_order_reviews_dataset.csv",
    "shop_orders": "olist_orders_dataset.csv",
    "products": "olist_products_dataset.csv",
    "sellers": "olist_sellers_dataset.csv",
    "category_translation": "product_category_name_translation.csv",
}


class MissingTableError(FileNotFoundError):
    """A raw table needed by a job is not present in the input folder."""

    def __init__(self, table: str, path: str):
        super().__init__(f"raw table '{table}' not found at {path}")
        self.table = table
        self.path = path


class MissingColumnError(ValueError):
    """A raw table lacks a column that its schema names."""

    def __init__(self, table: str, column: str, found: Iterable[str]):
        super().__init__(f"raw table '{table}' has no column '{column}'; it has {', '.join(found)}")
        self.table = table
        self.column = column


def read_stored_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    fmt: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one raw table with the columns and types that its files have.

    ``fmt`` is ``parquet`` or ``csv``; without it the table's Parquet dataset is
    read, or else its CSV file, under the table's name or that of the public exports. CSV has a header, quoted fields that may span
    lines and doubled quotes; all its columns are text. One CSV file is read
    by one task, since a quoted field may span lines.
    Raises :class:`MissingTableError` naming the table when it is absent.
    """
    if fmt not in (None, "parquet", "csv"):
        raise ValueError(f"unsupported raw format: {fmt}")
    name = (file_names or {}).get(table)
    names = [name] if name else [f"{table}.parquet", f"{table}.csv", EXPORT_FILES[table]]
    if fmt and not name:
        names = [n for n in names if n.endswith(f".{fmt}")]
    for name in names:
        path = f"{data_dir.rstrip('/')}/{name}"
        kind = fmt or ("csv" if name.endswith(".csv") else "parquet")
        try:
            return spark.read.options(**(CSV_READ_OPTIONS if kind == "csv" else {})).format(kind).load(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = exc
    raise MissingTableError(table, f"{data_dir.rstrip('/')}/{names[0]}") from missing


def read_raw_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    fmt: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one raw table with its fixed schema, columns matched by name in any order.

    Raises :class:`MissingColumnError` naming a column that is absent or renamed.
    """
    stored = read_stored_table(spark, data_dir, table, fmt, file_names)
    for field in RAW_SCHEMAS[table]:
        if field.name not in stored.columns:
            raise MissingColumnError(table, field.name, stored.columns)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table]])


def read_raw_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = RAW_TABLES,
    fmt: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read the raw tables of a folder into a name -> DataFrame catalog.

    All tables are resolved before anything runs, so a missing table or
    column stops the job immediately with its name.
    """
    return {t: read_raw_table(spark, data_dir, t, fmt, file_names) for t in tables}
