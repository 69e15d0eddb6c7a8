"""Readers and writers: missing tables, lossless CSV, atomic publish."""

import datetime as dt
import os
import tempfile

import pytest

from marketlens.sources.raw import MissingTableError, read_raw_tables
from marketlens.sources.sinks import publish_table, read_csv_table, write_csv


def test_missing_table_is_named(spark):
    empty = tempfile.mkdtemp(prefix="ml-empty-")
    with pytest.raises(MissingTableError) as err:
        read_raw_tables(spark, empty)
    assert err.value.table == "shop_orders"


def test_csv_round_trip_keeps_text_and_nulls(spark):
    # made-up review texts with the awkward characters free text can hold
    texts = ['line one\nline two', 'crlf\r\nend', 'say "hi", ok', '  padded  ', '', None, 'Ação ✓ 😀', 'NA']
    rows = [(i, t, float(i) / 3.0, dt.datetime(2020, 1, 1, 10, 0, i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, text string, x double, ts timestamp_ntz")
    path = os.path.join(tempfile.mkdtemp(prefix="ml-csv-"), "out")
    write_csv(df, path)
    back = sorted(read_csv_table(spark, path, df.schema).collect())
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect())]


def test_publish_replaces_whole_output(spark):
    base = tempfile.mkdtemp(prefix="ml-pub-")
    target = os.path.join(base, "table")
    publish_table(spark.range(5), target)
    publish_table(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3
    assert sorted(os.listdir(base)) == ["table"]


def test_failed_publish_keeps_previous_output(spark):
    from pyspark.sql import functions as F

    base = tempfile.mkdtemp(prefix="ml-pub-")
    target = os.path.join(base, "table")
    publish_table(spark.range(4), target)
    # a write that fails while running, standing in for an interrupted job
    failing = spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish_table(failing, target)
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [0, 1, 2, 3]


def test_fact_build_writes_validation_beside_the_table(spark, data_root):
    from marketlens.plans.fact_jobs import fact_table_build

    out = os.path.join(tempfile.mkdtemp(prefix="ml-fact-"), "fact")
    fact = fact_table_build(spark, f"{data_root}/sf0.001", output_path=out)
    report = read_csv_table(spark, out + "-validation", "check string, column_name string, value bigint, passed boolean")
    rows = {(r["check"], r["column_name"]): r for r in report.collect()}
    assert len(rows) == 19
    assert rows[("row_count", None)]["value"] == fact.count()


def test_csv_raw_tables_give_the_same_fact_table(spark, data_root):
    from marketlens.plans.fact import build_fact_stages
    from marketlens.sources.raw import RAW_TABLES, read_raw_table

    src = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="ml-csv-raw-")
    for t in RAW_TABLES:
        write_csv(read_raw_table(spark, src, t), os.path.join(folder, f"{t}.csv"))
    from_csv = build_fact_stages(read_raw_tables(spark, folder, fmt="csv"), checkpoint=False).fact
    from_parquet = build_fact_stages(read_raw_tables(spark, src), checkpoint=False).fact
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0


def test_csv_with_bom_crlf_and_quoted_newlines(spark):
    from marketlens.sources.raw import read_raw_table

    folder = tempfile.mkdtemp(prefix="ml-csv-bom-")
    os.makedirs(os.path.join(folder, "category_translation.csv"))
    # made-up lookup rows written the way spreadsheet exports look
    text = '\ufeffproduct_category_name,product_category_name_english\r\ncama,"bed ""king"""\r\n"mesa\nposta",NA\r\n'
    with open(os.path.join(folder, "category_translation.csv", "part-0.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = read_raw_table(spark, folder, "category_translation", fmt="csv").collect()
    assert [tuple(r) for r in rows] == [("cama", 'bed "king"'), ("mesa\nposta", "NA")]


def test_columns_are_matched_by_name(spark):
    from marketlens.sources.raw import MissingColumnError, read_raw_table

    folder = tempfile.mkdtemp(prefix="ml-columns-")
    lookup = spark.createDataFrame([("bed", "cama")], "product_category_name_english string, product_category_name string")
    for fmt in ("parquet", "csv"):
        lookup.write.format(fmt).option("header", True).save(f"{folder}/{fmt}/category_translation.{fmt}")
        assert tuple(read_raw_table(spark, f"{folder}/{fmt}", "category_translation").first()) == ("cama", "bed")
        renamed = lookup.withColumnRenamed("product_category_name", "category")
        renamed.write.format(fmt).option("header", True).save(f"{folder}/renamed-{fmt}/category_translation.{fmt}")
        with pytest.raises(MissingColumnError, match="product_category_name"):
            read_raw_table(spark, f"{folder}/renamed-{fmt}", "category_translation")


def test_loaded_csv_exports_give_the_same_tables_and_mart(spark, data_root):
    from marketlens.plans.marts import customer_mart_etl
    from marketlens.plans.profiles import load_csv_exports
    from marketlens.sources.raw import RAW_TABLES, read_raw_table

    src = f"{data_root}/odd"
    folder = tempfile.mkdtemp(prefix="ml-exports-")
    for t in RAW_TABLES:
        stored = spark.read.parquet(f"{src}/{t}.parquet")
        write_csv(stored.select(*reversed(stored.columns)), f"{folder}/in/{t}.csv")
    load_csv_exports(spark, f"{folder}/in", f"{folder}/out")
    for t in RAW_TABLES:
        a, b = read_raw_table(spark, src, t), spark.read.parquet(f"{folder}/out/{t}.parquet")
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    marts = [customer_mart_etl(spark, d, f"{folder}/mart-{i}") for i, d in enumerate((src, f"{folder}/in", f"{folder}/out"))]
    keys = [sorted((r["customer_unique_id"], r["total_orders"]) for r in m.collect()) for m in marts]
    assert keys[0] == keys[1] == keys[2]
