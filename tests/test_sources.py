"""Sources and sinks: round trips through a fresh folder keep quotes, newlines, Hangul and nulls."""

from __future__ import annotations

from pyspark.sql import functions as F

from ecoshelf.operators import catalog as cat
from ecoshelf.operators import points as pts
from ecoshelf.sources import activity as logs
from ecoshelf.sources import listings as io
from ecoshelf.sources import places as pl
from ecoshelf.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_listing_csv_round_trip(spark, tmp_path):
    # Made-up titles with a comma, a doubled quote, a newline, surrounding spaces and an empty value.
    rows = [
        ("1", '맑은샘, "특가"\n 2L', "식품", None, None, "1,000원", "", "https://n/1", None),
        ("2", "  spaced  ", None, None, None, None, "20220101", "https://n/2", "no image"),
    ]
    df = spark.createDataFrame(rows, io.string_schema(io.WIDE_COLUMNS))
    io.write_listings_csv(df, str(tmp_path / "naver"), "naver")
    io.write_listings_csv(df, str(tmp_path / "naver"), "naver")
    back = io.read_listings_csv(spark, str(tmp_path / "naver"), "naver")
    assert_same_rows(back, rows + rows)


def test_stage_replaces_only_the_shops_written(spark, sf001, tmp_path):
    raw = cat.union_sources(read_table(spark, sf001, "listings_wide"), read_table(spark, sf001, "listings_narrow"))
    clean = cat.clean_listings(raw)
    path = str(tmp_path / "stage")
    io.write_stage(clean, path)
    io.write_stage(clean.where(F.col("source") == "ssg").limit(3), path)
    back = io.read_stage(spark, path)
    assert back.where(F.col("source") == "ssg").count() == 3
    assert back.where(F.col("source") == "naver").count() == clean.where(F.col("source") == "naver").count()


def test_catalog_json_export_round_trip(spark, sf001, tmp_path):
    from ecoshelf.plans.catalog import catalog_frame

    catalog = catalog_frame(spark, sf001)
    io.export_catalog_json(catalog, str(tmp_path / "json"))
    back = spark.read.schema(catalog.schema).json(str(tmp_path / "json"))
    assert_same_rows(back, [tuple(r) for r in catalog.collect()])


def test_place_documents_round_trip(spark, sf001, tmp_path):
    places = read_table(spark, sf001, "places")
    boxes, shops = places.where(F.col("kind") == "recyclebox"), places.where(F.col("kind") == "zerowasteshop")
    pl.write_places(boxes.drop("kind").withColumn("kind", F.lit(None).cast("string")), str(tmp_path / "boxes"))
    pl.write_places(shops, str(tmp_path / "shops"))
    both = pl.union_places(pl.read_places(spark, str(tmp_path / "boxes"), "recyclebox"),
                           pl.read_places(spark, str(tmp_path / "shops")))
    assert_same_rows(both, [tuple(r) for r in places.collect()])


def test_log_files_parse_like_the_table(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "activity_log")
    table.select(F.col("line").alias("value")).where(F.col("value").isNotNull()).write.text(str(tmp_path / "logs"))
    files = logs.read_log_lines(spark, str(tmp_path / "logs"))
    got = logs.valid_events(files).select("log_tm", "member_id", "log_kb").distinct()
    expected = logs.valid_events(table).select("log_tm", "member_id", "log_kb").distinct()
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_member_rows_filter_reaches_the_scan(spark, sf001):
    ledger = pts.for_members(read_table(spark, sf001, "point_ledger"), "user_nb", [1, 2])
    plan = ledger._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(user_nb" in plan
    assert {r.user_nb for r in ledger.select("user_nb").distinct().collect()} <= {1, 2}
