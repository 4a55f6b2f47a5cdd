"""Reward and member jobs against their SQL statements, plus hand-worked decisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecoshelf.functions import rewards as rw
from ecoshelf.plans import points as jobs

OUTCOMES = {"photo_outcomes": "photo_outcomes", "receipt_outcomes": "receipt_outcomes"}

CASES = {
    "photo_outcomes": ({}, jobs.photo_outcomes),
    "receipt_outcomes": ({}, jobs.receipt_outcomes),
    "season_rewards": ({}, jobs.season_rewards),
    "confident_detections": ({}, jobs.confident_detections),
    "settle_points": (OUTCOMES, jobs.settle_points),
    "awards_without_member": (OUTCOMES, jobs.awards_without_member),
    "repeated_receipts": ({"receipt_outcomes": "receipt_outcomes"}, jobs.repeated_receipts),
    "award_outcome_rates": (OUTCOMES, jobs.award_outcome_rates),
    "member_summary": ({}, jobs.member_summary),
    "total_points": ({}, jobs.total_points),
    "daily_points": ({}, jobs.daily_points),
    "recent_points": ({}, jobs.recent_points),
    "grade_distribution": ({"member_summary": "member_summary"}, jobs.grade_distribution),
    "grade_changes": ({}, jobs.grade_changes),
    "points_by_region_month": ({}, jobs.points_by_region_month),
    "member_point_history": ({}, jobs.member_point_history),
    "register_members": ({}, jobs.register_members),
    "member_page_report": (
        {"member_summary": "member_summary", "recent_points": "recent_points", "daily_points": "daily_points"},
        jobs.member_page_report,
    ),
}


# Made-up detector replies for the test, including malformed ones.
PHOTO_CASES = [
    ('{"result": [{"name": "plastic", "confidence": 0.9}, {"name": "plastic", "confidence": 0.5}]}', "awarded", 20),
    ('{"result": [{"name": "plastic", "confidence": 0.9}, {"name": "label", "confidence": 0.49}]}', "awarded", 10),
    ('{"result": [{"name": "plastic", "confidence": 0.9}, {"name": "label", "confidence": 0.5}]}', "contaminated", 0),
    ('{"result": [{"name": "label", "confidence": 0.98}, {"name": "plastic", "confidence": 0.33}]}', "not_plastic", 0),
    ('{"result": [{"name": "Plastic", "confidence": 0.9}, {"name": "label ", "confidence": 0.9}]}', "not_plastic", 0),
    ('{"result": []}', "retry", 0),
    ('{"result": "no object detected"}', "retry", 0),
    ('{"result": [{"name": "plastic", "confidence": 0.9}', "retry", 0),
    (None, "retry", 0),
]


@pytest.mark.parametrize("payload,outcome,points", PHOTO_CASES)
def test_photo_decisions(spark, payload, outcome, points):
    df = spark.createDataFrame([(1, 7, None, payload)], "submission_id long, user_nb long, submitted_at timestamp_ntz, payload string")
    from ecoshelf.operators.points import photo_outcomes

    row = photo_outcomes(df).first()
    assert (row.outcome, row.points) == (outcome, points)


def receipt(texts_per_image):
    """A made-up text-recognition reply for the test, one field list per image."""
    import json

    return json.dumps({"images": [{"fields": [{"inferText": t} for t in texts]} for texts in texts_per_image]})


@pytest.mark.parametrize(
    "payload,outcome",
    [
        (receipt([["생수", "무라벨"]]), "awarded"),
        (receipt([["무라벨생수", "무라밸", "라벨X", " 무라벨", "무라벨!"]]), "not_qualified"),
        (receipt([["생수"], ["무라벨"]]), "not_qualified"),
        ('{"images": []}', "retry"),
        ('{"images": [{"uid": 1}]}', "retry"),
        ('{"images": [{"fields": [', "retry"),
    ],
)
def test_receipt_decisions(spark, payload, outcome):
    from ecoshelf.operators.points import receipt_outcomes

    df = spark.createDataFrame([(5, 7, None, payload)], "submission_id long, user_nb long, submitted_at timestamp_ntz, payload string")
    row = receipt_outcomes(df).first()
    assert row.outcome == outcome
    assert (row.points in (10, 20, 30, 40, 50)) if outcome == "awarded" else row.points == 0


def test_grade_bounds_and_temperature(spark):
    totals = [None, 10, 11, 50, 51, 100000, 100001, 0, -10]
    df = spark.createDataFrame([(t,) for t in totals], "t long")
    g = rw.eco_grade(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(g, rw.temperature(g)).collect()]
    assert [x[0] for x in got] == [0, 0, 1, 1, 2, 9, 10, 10, 10]
    assert got[0][1] == "14.5°C" and got[2][1] == "14.4°C" and got[6][1] == "13.5°C"


def test_settling_twice_appends_nothing(spark, sf001):
    import uuid

    from ecoshelf.session import run_dir

    ledger_dir = run_dir(spark, "test_ledger", uuid.uuid4().hex)
    first = jobs.settle_points(spark, sf001, ledger_dir=ledger_dir).count()
    second = jobs.settle_points(spark, sf001, ledger_dir=ledger_dir).count()
    assert first > 0 and second == 0


def test_daily_points_add_up_to_totals(spark, sf001):
    daily = jobs.daily_points(spark, sf001).groupBy("user_nb").agg(F.sum("ecopoint").alias("s"))
    totals = jobs.total_points(spark, sf001)
    assert daily.join(totals, "user_nb").where(F.col("s") != F.col("total_points")).count() == 0


def test_member_page_report_matches_its_parts(spark, sf001):
    report = {r.id: r for r in jobs.member_page_report(spark, sf001).collect()}
    summary = {r.id: r for r in jobs.member_summary(spark, sf001).collect()}
    assert report.keys() == summary.keys()
    recent, daily = {}, {}
    for r in jobs.recent_points(spark, sf001).collect():
        recent.setdefault(r.user_nb, []).append((r.rank, r.row_id, r.save_time, r.point_amt))
    for r in jobs.daily_points(spark, sf001).collect():
        daily.setdefault(r.user_nb, []).append((r.time, r.ecopoint))
    for member_id, row in report.items():
        s = summary[member_id]
        assert (row.total_points, row.grade, row.temperature) == (s.total_points, s.grade, s.temperature)
        assert [(x.row_id, x.save_time, x.point_amt) for x in row.recent] == [
            x[1:] for x in sorted(recent.get(member_id, []))]
        assert [(x.time, x.ecopoint) for x in row.daily] == sorted(daily.get(member_id, []))


def test_points_quantiles_within_bound(spark, sf001):
    import math

    totals = {}
    for r in jobs.member_summary(spark, sf001).where(F.col("total_points").isNotNull()).collect():
        totals.setdefault(r.region_kb, []).append(r.total_points)
    for r in jobs.approx_points_quantiles(spark, sf001).collect():
        values = sorted(totals[r.region_kb])
        assert r.members == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - math.ceil(q * len(values))) for p in positions) <= max(1, 0.01 * len(values))


def test_registering_twice_appends_members_once(spark, sf001):
    import uuid

    from ecoshelf.session import run_dir

    members_dir = run_dir(spark, "test_members", uuid.uuid4().hex)
    first = jobs.register_members(spark, sf001, members_dir=members_dir)
    jobs.register_members(spark, sf001, members_dir=members_dir)
    appended = spark.read.parquet(members_dir)
    assert appended.count() == first.where(F.col("outcome") == "admitted").count()
    assert appended.select("id").distinct().count() == appended.count()


def test_nonpositive_grade_option(spark):
    df = spark.createDataFrame([(0,), (-10,), (None,), (11,)], "t long")
    got = [r[0] for r in df.select(rw.eco_grade(F.col("t"), nonpositive_grade=0)).collect()]
    assert got == [0, 0, 0, 1]
