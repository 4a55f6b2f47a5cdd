"""Jobs that run again and again: later batches, first batches without rows, and odd arrivals."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from ecoshelf.operators.components import connected_components
from ecoshelf.plans import points as jobs
from ecoshelf.session import run_dir
from ecoshelf.sources.served import ServedCatalog
from ecoshelf.sources.tables import read_table
from ecoshelf.streaming import activity as live


def test_long_chain_is_one_component(spark):
    n = 300  # ids run against the chain
    edges = spark.range(n - 1).selectExpr("explode(array(id, id + 1)) as at", "id as product").selectExpr(f"{n} - at as link", "product")
    nodes = spark.range(1, n + 1).withColumnRenamed("id", "link")
    labels = connected_components(spark, nodes, edges, run_dir(spark, "test_chain"))
    assert labels.count() == n and [r[0] for r in labels.select("group_link").distinct().collect()] == [1]


def test_second_batch_of_sign_ups_gets_new_ids(spark, odd, tmp_path):
    members_dir = run_dir(spark, "test_members")
    members, signups = read_table(spark, odd, "members"), read_table(spark, odd, "signups")
    for name, part in (("a", signups.where("signup_id % 2 = 0")), ("b", signups.where("signup_id % 2 = 1"))):
        members.write.parquet(str(tmp_path / name / "members.parquet"))
        part.write.parquet(str(tmp_path / name / "signups.parquet"))
    jobs.register_members(spark, str(tmp_path / "a"), members_dir=members_dir)
    first = {r.user_id for r in spark.read.parquet(members_dir).collect()}
    second = jobs.register_members(spark, str(tmp_path / "b"), members_dir=members_dir)
    again = second.where(F.col("user_id").isin(list(first)) & F.col("outcome").isin("admitted", "repeated"))
    appended = spark.read.parquet(members_dir)
    assert appended.count() == appended.select("id").distinct().count() == appended.select("user_id").distinct().count()
    assert appended.count() > len(first) and again.count() == 0


def landed(spark, odd, lines, folder, name):
    """Made-up log lines (log_id, received_at, line) as one file in the watched folder."""
    rows = spark.createDataFrame(lines, "log_id long, received_at string, line string")
    rows = rows.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).coalesce(1)
    rows.write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.link(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def line(at, page="main"):
    return f"{at} 1 menu_log log_view {page} 1 30 W 서울"


def test_publishing_survives_a_first_batch_without_events(spark, odd, tmp_path):
    folder, run_id = str(tmp_path / "in"), uuid.uuid4().hex
    landed(spark, odd, [(1, "2022-10-01 10:00:00", "stray message")], folder, "a")
    assert live.publish_activity(spark, odd, run_id=run_id, source=folder).count() == 0
    landed(spark, odd, [(2, "2022-10-01 10:00:01", line("2022-10-01 10:00:00"))], folder, "b")
    assert live.publish_activity(spark, odd, run_id=run_id, source=folder).count() == 1
    archive = spark.read.text(f"{run_dir(spark, 'publish_activity', run_id)}/archive")
    assert [r.value.split(" ")[:3] for r in archive.collect()] == [["2022-10-01", "10:00:00", "1"]]


def test_a_future_dated_line_drops_no_other_event(spark, odd, tmp_path):
    folder, run_id = str(tmp_path / "in"), uuid.uuid4().hex
    for i, (received, at) in enumerate([("10:00:01", "2022-10-01 10:00:00"), ("10:00:02", "2023-10-01 10:00:00"), ("10:05:00", "2022-10-01 10:04:59"), ("10:20:00", "2022-10-01 10:19:00")]):
        landed(spark, odd, [(i, f"2022-10-01 {received}", line(at))], folder, f"f{i}")
        got = live.windowed_activity(spark, odd, run_id=run_id, source=folder, max_files_per_trigger=1)
    assert got.agg(F.sum("events")).first()[0] == 4


def test_served_catalog_after_merging_the_same_build_again(spark):
    served = ServedCatalog(spark, run_dir(spark, "test_served"))
    assert served.current_version() is None and served.read().count() == 0
    rows = served.read().schema
    build = spark.createDataFrame([tuple(1.0 if f.name == "price_unit" else f"{f.name}{i}" for f in rows) for i in range(3)], rows)
    served.merge(build.withColumn("action", F.lit("insert")))
    served.merge(build.withColumn("action", F.lit("same")))
    assert served.current_version() == 2 and sorted(served.read().collect()) == sorted(build.collect())
