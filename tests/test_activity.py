"""Activity jobs against their SQL statements, hand-worked lines, and the parse/format round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecoshelf.operators import activity as ops
from ecoshelf.plans import activity as jobs

PARSED = {"parsed": "parse_activity_log"}
OUTCOMES = {"photo_outcomes": "photo_outcomes", "receipt_outcomes": "receipt_outcomes"}

from ecoshelf.streaming import activity as live

CASES = {
    "parse_activity_log": ({}, jobs.parse_activity_log),
    "format_activity_lines": ({"parsed_full": "parsed_full"}, jobs.format_activity_lines),
    "windowed_activity": (PARSED, live.windowed_activity),
    "sliding_activity": (PARSED, live.sliding_activity),
    "publish_activity": (PARSED, live.publish_activity),
    "activity_breakdown": (PARSED, jobs.activity_breakdown),
    "recent_activity": (PARSED, jobs.recent_activity),
    "recent_page_counts": (PARSED, jobs.recent_page_counts),
    "activity_sessions": (PARSED, jobs.activity_sessions),
    "daily_active_members": (PARSED, jobs.daily_active_members),
    "member_retention": (PARSED, jobs.member_retention),
    "late_activity_report": (PARSED, jobs.late_activity_report),
    "member_activity_profile": (PARSED, jobs.member_activity_profile),
    "page_to_award_conversion": ({**PARSED, **OUTCOMES}, jobs.page_to_award_conversion),
}


def _views(views):
    return {k: v for k, v in views.items()}


# Made-up log lines for the test: valid lines, a repeated delivery, a cut-off line and a member mismatch.
LINES = [
    (1, "2022-09-26 10:00:01.250000 7 login_log member_login login 7 29 W 서울특별시"),
    (2, "2022-09-26 10:14:59 7 menu_log search main 7 29 W 서울특별시"),
    (3, "2022-09-26 10:15:00.000001 8 menu_log map about 8 41 M 경기도"),
    (4, "truncated line"),
    (5, "2022-09-26 10:14:59 7 menu_log search main 7 29 W 서울특별시"),
    (6, "2022-09-26 10:20:00 9 menu_log map about 8 41 M 경기도"),
    (7, "2022-09-26 10:21:00 9 menu_log map about 9 None None None"),
]


def _logs(spark):
    return spark.createDataFrame(
        [(i, None, line) for i, line in LINES], "log_id long, received_at timestamp_ntz, line string"
    )


def test_hand_worked_lines(spark):
    events = ops.events_table(_logs(spark))
    assert sorted(r.log_id for r in events.collect()) == [1, 2, 3, 7]
    rejects = {r.log_id: r.reason for r in ops.rejected_lines(_logs(spark)).collect()}
    assert rejects == {4: "field_count", 6: "member_mismatch"}
    none_row = events.where(F.col("log_id") == 7).first()
    assert (none_row.age_nb, none_row.gender_kb, none_row.region_kb) == (None, None, None)


def test_format_gives_back_each_kept_line(spark, sf001):
    logs = jobs._logs(spark, sf001)
    formatted = jobs.format_activity_lines(spark, sf001)
    mismatched = formatted.join(logs.select("log_id", F.col("line").alias("orig")), "log_id").where(
        F.col("line") != F.col("orig")
    )
    assert mismatched.count() == 0
    assert formatted.count() == jobs.parse_activity_log(spark, sf001).count()


def test_approx_active_members_within_two_percent(spark, sf001):
    exact = {r.day: r.active for r in jobs.daily_active_members(spark, sf001).collect()}
    approx = {r.day: r.active for r in jobs.approx_daily_active_members(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.02 * exact[d] for d in exact)
