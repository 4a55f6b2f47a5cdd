"""Live state that ends, a stage that is current after each batch, JSON records, and times in zones with clock changes."""

from __future__ import annotations

from datetime import datetime

import pytest

from ecoshelf.functions import wallclock
from ecoshelf.sources.activity import first_records, rejected_records, valid_events
from ecoshelf.sources.tables import SCHEMAS, stream_table
from ecoshelf.streaming.activity import live_counts, live_events, windowed_activity
from ecoshelf.streaming.sinks import newest_buckets, replace_rows, run_until_caught_up

# Made-up log lines around both clock changes of New York: 02:10 does not exist there, 01:30 happens twice.
TIMES = ["2022-03-13 01:50:00", "2022-03-13 02:10:00.250000", "2022-03-13 03:05:00", "2022-11-06 01:30:00", "2022-11-06 02:05:00"]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def lines_at(spark, times):
    rows = [(i, t, f"{t} 7 menu_log main main 7 30 W None") for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "log_id long, received_at string, line string").selectExpr(
        "log_id", "cast(received_at as timestamp_ntz) as received_at", "line"
    )


def test_sliding_windows_of_a_time(spark):
    row = spark.sql("SELECT timestamp_ntz'2022-09-01 10:07:30.5' AS t").select(
        wallclock.window_starts(wallclock.F.col("t"), "15 minutes", "5 minutes").alias("starts")
    ).first()
    assert sorted(row.starts) == [datetime(2022, 9, 1, 9, 55), datetime(2022, 9, 1, 10, 0), datetime(2022, 9, 1, 10, 5)]


def test_window_state_stays_level_over_a_long_stream(spark, tmp_path):
    landing, kept = str(tmp_path / "landing"), []
    for day in range(1, 7):  # a day of made-up events per file
        times = [f"2022-09-0{day} {h:02d}:{m:02d}:00" for h in range(24) for m in (0, 20, 40)]
        lines_at(spark, times).coalesce(1).write.mode("append").parquet(landing)
        events = live_events(stream_table(spark, landing, "activity_log", 1))
        query = run_until_caught_up(live_counts(events, "log_kb", "15 minutes"), lambda batch, _: batch.count(), str(tmp_path / "ck"), "level", "update")
        kept.append(max(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]))
    assert max(kept) < 72 and kept[-1] <= kept[1]


def test_replaced_rows_are_current_after_each_batch(spark, tmp_path):
    path, table = str(tmp_path / "stage"), {}
    batches = [[(f"k{i}", 0) for i in range(40)], [("k3", 1), ("new", 1)], [("k3", 2)]]
    for number, rows in enumerate(batches):
        table |= dict(rows)
        for _ in range(2):  # a replay changes nothing
            replace_rows(spark.createDataFrame(rows, "key string, value int"), path, number, ["key"], 8)
            assert {r.key: r.value for r in newest_buckets(spark, path).collect()} == table
            assert newest_buckets(spark, path).count() == len(table)


def test_json_records_and_their_faults(spark):
    # made-up records
    good = '{"log_tm": "2022-09-01 10:00:00", "row_id": 5, "message": "login_log", "funcName": "f", "log_kb": "login", "age_nb": null, "gender_kb ": "W", "region_kb": null}'
    same = '{ "row_id":5, "log_tm":"2022-09-01 10:00:00","message":"login_log","log_kb":"login","funcName":"f","gender_kb ":"W"}'
    bad = {
        "not_an_event": ["", "plain text", "[1]", "17", '{"row_id": 5', good.replace(": 5,", ': "x",'), None],
        "bad_time": [good.replace("10:00:00", "25:00:00"), "{}"],
        "bad_member_id": [good.replace(": 5,", ": null,")],
        "bad_message": [good.replace("login_log", "other")],
    }
    records = [same, good, *(r for group in bad.values() for r in group)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "log_id long, record string").selectExpr(
        "log_id", "timestamp_ntz'2022-09-01 10:00:01' as received_at", "record"
    )
    found = first_records(df).collect()
    assert [(r.log_id, r.member_id, r.gender_kb, r.age_nb, r.log_tm) for r in found] == [(0, 5, "W", None, datetime(2022, 9, 1, 10))]
    reasons = {r.log_id: r.reason for r in rejected_records(df).collect()}
    assert [reasons[i] for i in range(2, len(records))] == [name for name, group in bad.items() for _ in group]
