"""Streams equal their batch counterparts, also when input lands in pieces and the job stops and restarts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ecoshelf.operators import activity as act
from ecoshelf.operators import catalog as cat
from ecoshelf.operators import points as pts
from ecoshelf.plans import catalog as catalog_jobs
from ecoshelf.plans import points as point_jobs
from ecoshelf.plans import search as search_jobs
from ecoshelf.sources.tables import read_table
from ecoshelf.streaming import activity as sa
from ecoshelf.streaming import ledger as sl
from ecoshelf.streaming import listings as ss
from ecoshelf.streaming.sinks import run_until_caught_up
from tests.conftest import assert_same_rows

PIECES = 4


def land(spark, tables_dir, name, order_by, folder, pieces=PIECES):
    """Split a table into ``pieces`` files in ``order_by`` order, each in its own landing folder."""
    df = read_table(spark, tables_dir, name)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(__import__("pyspark.sql").sql.Window.orderBy(order_by)))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"{name}_{i:02d}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(paths, landing, tag=""):
    """Link landed files into the watched folder (simulating arrival); ``tag`` names a repeated delivery."""
    os.makedirs(landing, exist_ok=True)
    for path in paths:
        for f in sorted(os.listdir(path)):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"{tag}{os.path.basename(path)}-{f}"))


def run_in_two_stops(spark, tmp_path, tables_dir, name, order_by, job, source_arg="source"):
    pieces = land(spark, tables_dir, name, order_by, str(tmp_path / f"pieces_{name}"))
    landing = str(tmp_path / f"landing_{name}")
    run_id = uuid.uuid4().hex
    feed(pieces[:2], landing)
    job(spark, tables_dir, run_id=run_id, max_files_per_trigger=1, **{source_arg: landing})
    feed(pieces[2:], landing)
    return job(spark, tables_dir, run_id=run_id, max_files_per_trigger=1, **{source_arg: landing})


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_windowed_activity_equals_batch(spark, request, tables, tmp_path):
    base = request.getfixturevalue(tables)
    got = run_in_two_stops(spark, tmp_path, base, "activity_log", "log_id", sa.windowed_activity)
    expected = act.windowed_counts(act.events_table(read_table(spark, base, "activity_log")))
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_sliding_activity_equals_batch(spark, sf001, tmp_path):
    got = run_in_two_stops(spark, tmp_path, sf001, "activity_log", "log_id", sa.sliding_activity)
    expected = act.sliding_counts(act.events_table(read_table(spark, sf001, "activity_log")))
    assert_same_rows(got.select("window_start", "window_end", "events", "members", "logins"),
                     [tuple(r) for r in expected.collect()])


def test_live_windows_keep_only_lines_as_state_and_on_disk(spark, sf001, monkeypatch):
    ended = []
    monkeypatch.setattr(sa, "run_until_caught_up", lambda *a, **k: ended.append(run_until_caught_up(*a, **k)))
    assert sa.sliding_activity(spark, sf001).count() > 0 and sa.windowed_activity(spark, sf001).count() > 0
    for query in ended:
        states = query.recentProgress[0]["stateOperators"]
        assert [state["operatorName"] for state in states] == ["dedupeWithinWatermark"]
        assert "rocksdbPutCount" in states[0]["customMetrics"]
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_publish_activity_equals_batch(spark, request, tables, tmp_path):
    base = request.getfixturevalue(tables)
    got = run_in_two_stops(spark, tmp_path, base, "activity_log", "log_id", sa.publish_activity)
    expected = act.published_events(act.events_table(read_table(spark, base, "activity_log")),
                                     read_table(spark, base, "members"))
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_member_totals_equal_batch(spark, request, tables, tmp_path):
    base = request.getfixturevalue(tables)
    got = run_in_two_stops(spark, tmp_path, base, "point_ledger", "row_id", sl.streaming_member_totals)
    totals = pts.total_points(read_table(spark, base, "point_ledger"))
    from ecoshelf.functions.rewards import eco_grade

    expected = totals.select("user_nb", "total_points", eco_grade(F.col("total_points")).alias("grade"))
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_settlement_stream_equals_batch_and_pays_once(spark, request, tables, tmp_path):
    sf001 = request.getfixturevalue(tables)
    photos = land(spark, sf001, "photo_results", "submitted_at", str(tmp_path / "p"))
    receipts = land(spark, sf001, "receipt_results", "submitted_at", str(tmp_path / "r"))
    lp, lr = str(tmp_path / "lp"), str(tmp_path / "lr")
    run_id = uuid.uuid4().hex
    feed(photos[:2], lp)
    feed(receipts[:3], lr)
    sl.settle_points_stream(spark, sf001, run_id=run_id, photo_source=lp, receipt_source=lr, max_files_per_trigger=1)
    feed(photos[2:], lp)
    feed(photos[:1], lp, tag="again-")
    feed(receipts[3:], lr)
    got = sl.settle_points_stream(spark, sf001, run_id=run_id, photo_source=lp, receipt_source=lr,
                                  max_files_per_trigger=1)
    expected = point_jobs.settle_points(spark, sf001)
    assert got.count() == got.select("row_id").distinct().count()
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_listing_ingest_equals_batch(spark, sf001, tmp_path):
    wide = land(spark, sf001, "listings_wide", "id", str(tmp_path / "w"))
    narrow = land(spark, sf001, "listings_narrow", "id", str(tmp_path / "n"))
    lw, ln = str(tmp_path / "lw"), str(tmp_path / "ln")
    run_id = uuid.uuid4().hex
    feed(wide[:1], lw)
    feed(narrow[:2], ln)
    ss.streaming_listing_ingest(spark, sf001, run_id=run_id, wide_source=lw, narrow_source=ln, max_files_per_trigger=1)
    feed(wide[1:], lw)
    feed(narrow[2:], ln)
    got = ss.streaming_listing_ingest(spark, sf001, run_id=run_id, wide_source=lw, narrow_source=ln,
                                      max_files_per_trigger=1)
    expected = cat.clean_listings(catalog_jobs.raw_listings(spark, sf001))
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_streaming_search_equals_batch(spark, sf001, tmp_path):
    got = run_in_two_stops(spark, tmp_path, sf001, "search_queries", "query_id", ss.streaming_search)
    expected = search_jobs.search_catalog(spark, sf001)
    assert_same_rows(got, [tuple(r) for r in expected.collect()], digits=9)


def test_listing_ingest_reads_landing_csv_files(spark, sf001, tmp_path):
    from ecoshelf.sources.listings import write_listings_csv

    wide = read_table(spark, sf001, "listings_wide")
    narrow = read_table(spark, sf001, "listings_narrow")
    lw, ln = str(tmp_path / "csv_wide"), str(tmp_path / "csv_narrow")
    wide.coalesce(2).write.option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(lw)
    write_listings_csv(narrow.coalesce(2), ln, "ssg")
    got = ss.streaming_listing_ingest(spark, sf001, wide_source=lw, narrow_source=ln, max_files_per_trigger=1,
                                      file_format="csv")
    expected = cat.clean_listings(catalog_jobs.raw_listings(spark, sf001))
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_rerun_without_new_input_returns_the_same_state(spark, sf001, tmp_path):
    pieces = land(spark, sf001, "point_ledger", "row_id", str(tmp_path / "pieces"), pieces=2)
    landing = str(tmp_path / "landing")
    feed(pieces, landing)
    run_id = uuid.uuid4().hex
    first = {tuple(r) for r in sl.streaming_member_totals(spark, sf001, run_id=run_id, source=landing).collect()}
    again = {tuple(r) for r in sl.streaming_member_totals(spark, sf001, run_id=run_id, source=landing).collect()}
    assert first == again and len(first) > 0


def test_long_batches_of_the_log_are_shuffled_into_more_parts(spark, sf001, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(sa, "parts_for", lambda batch, parts_for=sa.parts_for: parts_for(batch, 50))
    lines = read_table(spark, sf001, "activity_log").count()
    firsts = sa.first_deliveries

    def explained(batch):
        found = firsts(batch)
        found.explain()
        return found

    monkeypatch.setattr(sa, "first_deliveries", explained)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    sa.publish_activity(spark, sf001)
    assert f", {lines // 50 + 1}), ENSURE_REQUIREMENTS" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
