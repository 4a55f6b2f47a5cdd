"""Properties: bucketed running totals equal plain windows; catalog results ignore row order and partitioning."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ecoshelf.operators import catalog as cat
from ecoshelf.operators.sequence import global_position, running_sum
from ecoshelf.plans import catalog as jobs
from tests.conftest import assert_same_rows


def _ledger(spark):
    # Made-up ledger rows: one member holds a third of them, times tie, and rows span many days.
    rnd = random.Random(11)
    start = dt.datetime(2022, 9, 1)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rnd.randint(2, 60)
        ts = start + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 40) // 7 * 7)
        rows.append((i, user, ts, rnd.choice([-10, 0, 10, 20, 500])))
    return spark.createDataFrame(rows, "row_id long, user_nb long, save_tm timestamp_ntz, point_amt long")


def test_running_sum_equals_a_plain_window(spark):
    ledger = _ledger(spark).repartition(7)
    got = running_sum(ledger, ["user_nb"], F.to_date("save_tm"), ["save_tm", "row_id"], "point_amt")
    w = Window.partitionBy("user_nb").orderBy("save_tm", "row_id")
    expected = ledger.select(
        "row_id", "user_nb", "save_tm", "point_amt",
        F.sum("point_amt").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        (F.row_number().over(w) - 1).alias("rows_before"),
    )
    assert_same_rows(got.select(*expected.columns), [tuple(r) for r in expected.collect()])


def test_global_position_equals_row_number(spark):
    ledger = _ledger(spark).repartition(5)
    got = global_position(ledger, F.date_trunc("hour", "save_tm"), ["save_tm", "row_id"])
    expected = ledger.withColumn("position", F.row_number().over(Window.orderBy("save_tm", "row_id")))
    assert_same_rows(got.select("row_id", "position"), [tuple(r) for r in expected.select("row_id", "position").collect()])


def test_catalog_ignores_row_order_and_partitioning(spark, sf001):
    raw = jobs.raw_listings(spark, sf001)
    base = [tuple(r) for r in cat.build_catalog(cat.clean_listings(raw)).collect()]
    shuffled = raw.orderBy(F.rand(3)).repartition(13)
    again = [tuple(r) for r in cat.build_catalog(cat.clean_listings(shuffled)).collect()]
    assert again == base
