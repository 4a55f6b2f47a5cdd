"""Weeks and months from daily summaries against exact counts over the log."""

from __future__ import annotations

import pytest

from ecoshelf.operators.activity import events_table
from ecoshelf.operators.rollup import FILTERS, add_days, read_days, rollup
from ecoshelf.plans.activity import activity_rollup
from ecoshelf.plans.sqltext import compose
from ecoshelf.sources.tables import read_table
from tests.conftest import duck_over

EXACT = """
SELECT grain, date_trunc(grain, log_tm)::DATE AS period_start, log_kb, gender_kb, (age_nb // 10 * 10)::INTEGER AS age_band, region_kb,
    grouping(log_kb), grouping(gender_kb), grouping(age_band), grouping(region_kb), count(*), count(DISTINCT member_id)
FROM parsed, (VALUES ('week'), ('month')) AS grains(grain)
GROUP BY grain, period_start, CUBE (log_kb, gender_kb, age_band, region_kb)
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_rollup_is_close_to_the_exact_count(spark, request, tables):
    base = request.getfixturevalue(tables)
    text = compose("parse_activity_log")
    expected = {}
    for grain, start, *rest in duck_over(base).execute(f"WITH parsed AS (SELECT * FROM ({text})) {EXACT}").fetchall():
        dims = ",".join(name for name, left_out in zip(FILTERS, rest[4:8]) if not left_out)
        expected[(grain, start, dims, *rest[:4])] = rest[8:]
    got = {tuple(r)[:7]: (r.events, r.members) for r in activity_rollup(spark, base).collect()}
    assert got.keys() == expected.keys() and len(got) > 1000
    for key, (events, members) in expected.items():
        assert got[key][0] == events and abs(got[key][1] - members) <= 0.02 * members


def test_new_days_leave_stored_ones_alone(spark, odd, tmp_path):
    events = events_table(read_table(spark, odd, "activity_log"))
    path, cut = str(tmp_path / "daily"), "2022-12-01"
    add_days(events.where(f"log_tm < '{cut}'"), path)
    files = lambda: set(spark.read.parquet(path).where(f"day < '{cut}'").inputFiles())
    before = files()
    add_days(events.where(f"log_tm >= '{cut}'"), path)
    assert files() >= before and len(before) > 0
    totals = {r.events for r in rollup(read_days(spark, path)).where("grain = 'month'").groupBy("dims").sum("events").toDF("dims", "events").collect()}
    assert totals == {events.count()}
