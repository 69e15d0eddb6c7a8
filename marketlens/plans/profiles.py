"""Profiles of the nine raw tables, as jobs over a raw-data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators import profiling as P
from marketlens.plans.fact_sql import padded_zip, parsed_ts
from marketlens.sources.raw import RAW_TABLES, read_raw_table, read_raw_tables, read_stored_table
from marketlens.sources.schemas import RAW_KEYS, RAW_SCHEMAS
from marketlens.sources.sinks import publish_table


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every raw table with position and stored type."""
    return P.schema_profile({t: read_stored_table(spark, data_dir, t) for t in RAW_TABLES})


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share for every column of every raw table."""
    return P.null_counts(read_raw_tables(spark, data_dir))


def raw_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and conflicting keys per raw table."""
    return P.duplicate_report(read_raw_tables(spark, data_dir), RAW_KEYS)


def raw_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells and repeated rows per raw table."""
    return P.catalog_summary(read_raw_tables(spark, data_dir))


def raw_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric raw column."""
    return P.numeric_describe(read_raw_tables(spark, data_dir))


def raw_text_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct, top value and its frequency of every text raw column."""
    return P.text_describe(read_raw_tables(spark, data_dir))


# Child table and column, parent table and column.
RELATIONS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def raw_relationship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw tables that a join would leave without a match, and keys that nothing refers to."""
    return P.relationship_report(read_raw_tables(spark, data_dir), RELATIONS)


def load_csv_exports(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Load header CSV exports into typed Parquet tables that every job reads, and count their values.

    All files and columns are checked before anything is written; each table
    replaces its earlier copy.
    """
    for table, rows in read_raw_tables(spark, csv_dir, fmt="csv").items():
        publish_table(rows, f"{output_dir.rstrip('/')}/{table}.parquet")
    return P.value_counts(read_raw_tables(spark, output_dir))


def order_head_tail_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n earliest and n latest orders by parsed purchase time (then order id)."""
    orders = read_raw_table(spark, data_dir, "shop_orders")
    return P.preview_rows(orders, [parse_timestamp("order_purchase_timestamp"), F.col("order_id")], n)


def _columns(table: str, types) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if isinstance(f.dataType, types)]


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


RAW_SCHEMA_PROFILE_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
        f"'{f.dataType.simpleString()}' AS data_type, (SELECT count(*) FROM {t}) AS row_count, "
        f"CAST({len(RAW_SCHEMAS[t].fields)} AS INTEGER) AS column_count"
        for t in RAW_TABLES
        for i, f in enumerate(RAW_SCHEMAS[t].fields)
    ]
)


def _relation_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    a, b = (padded_zip(c) if c.endswith("zip_code_prefix") else c for c in (column, parent_column))
    return f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
  (SELECT count({column}) FROM {child}) AS child_rows,
  (SELECT count(*) FROM {child} WHERE {column} IS NOT NULL
     AND {a} NOT IN (SELECT {b} FROM {parent} WHERE {parent_column} IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT {a}) FROM {child}
     WHERE {a} NOT IN (SELECT {b} FROM {parent} WHERE {parent_column} IS NOT NULL)) AS orphan_keys,
  (SELECT count(DISTINCT {b}) FROM {parent}
     WHERE {b} NOT IN (SELECT {a} FROM {child} WHERE {column} IS NOT NULL)) AS unused_parent_keys"""


RAW_RELATIONSHIP_REPORT_SQL = _union_all([_relation_sql(*r) for r in RELATIONS])

RAW_NULL_COUNTS_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
        f"CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE {f.name} IS NULL) / count(*) ELSE 0.0 END "
        f"AS null_pct FROM {t}"
        for t in RAW_TABLES
        for f in RAW_SCHEMAS[t].fields
    ]
)


def _key_stats(t: str) -> str:
    key = RAW_KEYS[t]
    if not key:
        return "CAST(NULL AS BIGINT) AS distinct_keys, CAST(NULL AS BIGINT) AS conflicting_keys"
    k = ", ".join(key)
    return (
        f"(SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) d GROUP BY {k}) x) AS distinct_keys, "
        f"(SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) d GROUP BY {k} HAVING count(*) > 1) x) "
        "AS conflicting_keys"
    )


RAW_DUPLICATE_REPORT_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS duplicate_rows, "
        f"{_key_stats(t)}"
        for t in RAW_TABLES
    ]
)

RAW_CATALOG_SUMMARY_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"CAST({len(RAW_SCHEMAS[t].fields)} AS INTEGER) AS column_count, "
        f"(SELECT {' + '.join(f'count(*) FILTER (WHERE {f.name} IS NULL)' for f in RAW_SCHEMAS[t].fields)} FROM {t}) "
        f"AS missing_cells, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS duplicate_rows"
        for t in RAW_TABLES
    ]
)

RAW_NUMERIC_DESCRIBE_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
        f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
        for t in RAW_TABLES
        for c in _columns(t, (IntegerType, LongType, DoubleType))
    ]
)

RAW_TEXT_DESCRIBE_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"(SELECT count({c}) FROM {t}) AS count, (SELECT count(DISTINCT {c}) FROM {t}) AS distinct_values, "
        f"(SELECT arg_min(v, struct_pack(a := -n, b := v)) FROM (SELECT {c} AS v, count(*) AS n FROM {t} "
        f"WHERE {c} IS NOT NULL GROUP BY 1) x) AS top, "
        f"(SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) x) AS freq"
        for t in RAW_TABLES
        for c in _columns(t, (StringType,))
    ]
)

_ORDER_COLS = ", ".join(f.name for f in RAW_SCHEMAS["shop_orders"].fields)
_TS = parsed_ts("order_purchase_timestamp")
ORDER_HEAD_TAIL_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY {_TS} ASC NULLS LAST, order_id ASC NULLS LAST) AS INTEGER)
         AS rank, {_ORDER_COLS} FROM shop_orders QUALIFY rank <= 5)
UNION ALL
SELECT * FROM (
  SELECT 'tail', CAST(row_number() OVER (ORDER BY {_TS} DESC NULLS FIRST, order_id DESC NULLS FIRST) AS INTEGER)
         AS rank, {_ORDER_COLS} FROM shop_orders QUALIFY rank <= 5)
"""


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from sending the review survey to its answer, per month and score.

    A review is a distinct (review_id, order_id) pair of the raw reviews;
    reviews whose creation or answer time cannot be read are left out of the
    mean but counted in ``reviews``.
    """
    from marketlens.functions.timestamps import elapsed_seconds, month_start

    reviews = read_raw_table(spark, data_dir, "order_reviews")
    pairs = reviews.groupBy("review_id", "order_id").agg(
        F.max("review_score").alias("review_score"),
        F.max(parse_timestamp("review_creation_date")).alias("created"),
        F.max(parse_timestamp("review_answer_timestamp")).alias("answered"),
    ).where(F.col("created").isNotNull())
    return pairs.groupBy(month_start("created").alias("month"), "review_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(elapsed_seconds("answered", "created") / 3600.0).alias("mean_response_hours"),
    )


REVIEW_RESPONSE_TIME_SQL = f"""
SELECT CAST(date_trunc('month', created) AS DATE) AS month, review_score, count(*) AS reviews,
       avg((epoch(answered) - epoch(created)) / 3600.0) AS mean_response_hours
FROM (SELECT review_id, order_id, max(review_score) AS review_score,
             max({parsed_ts('review_creation_date')}) AS created,
             max({parsed_ts('review_answer_timestamp')}) AS answered
      FROM order_reviews GROUP BY 1, 2) r
WHERE created IS NOT NULL GROUP BY 1, 2
"""
