"""Catalog jobs: hand-worked titles and the whole job against its SQL statement of the rules."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ecoshelf.operators import catalog as ops
from ecoshelf.plans import catalog as jobs

PLANS = Path(jobs.__file__).parent
RAW = "source string, id string, title string, category1 string, category2 string, category3 string, " \
      "price string, upload_date string, link string, img_link string"


def raw_rows(spark, rows):
    full = [(s, i, t, None, None, None, p, None, f"l{i}", None) for s, i, t, p in rows]
    return spark.createDataFrame(full, RAW)


# Made-up raw listings for the test, one per cleaning rule or quirk.
HAND_WORKED = [
    ("naver", "1", "[본사직영] 맑은샘 무라벨 500ml x 20병", "9,900원"),
    ("naver", "2", "[본사직영] 맑은샘 무라벨 500ML X 20병", "10,900원"),
    ("ssg", "3", "맑은샘 맑은샘 500ML 40개", "18000"),
    ("kurly", "4", "[산들] 탄산수 1.5리터 6입", "7000"),
    ("naver", "5", "맑은샘 2L 6병 랜덤발송", "3,000원"),
    ("ssg", "6", "green tea 350ml 24캔", "12000"),
    ("ssg", "7", "깊은물 2L 2박스", "8000"),
    ("kurly", "8", "깊은물 2L 12병", "6000"),
    ("naver", "9", "맑은샘 500 ML 20병", "5,000원"),
    ("kurly", "10", "무라벨 2L 6개", "4000"),
    ("naver", "11", None, "1,000원"),
    ("naver", "12", "맑은샘 1L 0개", None),
]


def test_hand_worked_catalog(spark):
    catalog = ops.build_catalog(ops.clean_listings(raw_rows(spark, HAND_WORKED)))
    got = [(r.id, r.title, r.volume, r.quantity, r.price, r.price_unit) for r in catalog.collect()]
    assert got == [
        ("602", "GREEN T", "350ML", "24", "12000", 500.0),
        ("702", "깊은물", "2L", "2박스", "8000", None),
        ("1201", "맑은샘", "1L", "0", None, None),
        ("302", "맑은샘", "500ML", "40", "18000", 450.0),
        ("403", "산들 탄산수", "1.5L", "6", "7000", 1166.67),
    ]


def test_text_order_of_prices_decides_duplicates(spark):
    clean = ops.clean_listings(raw_rows(spark, HAND_WORKED[:2]))
    assert [r.price for r in clean.collect()] == ["10,900원"]


def test_null_unit_price_wins_and_rounding_is_half_up(spark):
    rows = [("ssg", "1", "물 1L 3병", "1000"), ("ssg", "2", "물 1L 200병", "201")]
    offers = ops.priced_offers(ops.clean_listings(raw_rows(spark, rows)))
    assert sorted(r.price_unit for r in offers.collect()) == [1.01, 333.33]


def test_named_options_correct_the_quirks(spark):
    clean_numeric = ops.clean_listings(raw_rows(spark, HAND_WORKED[:2]), numeric_price_order=True)
    assert [r.price for r in clean_numeric.collect()] == ["9,900원"]
    rows = [("ssg", "7", "깊은물 2L 2박스", "8000"), ("kurly", "8", "깊은물 2L 12병", "6000")]
    default = ops.build_catalog(ops.clean_listings(raw_rows(spark, rows)))
    priced_first = ops.build_catalog(ops.clean_listings(raw_rows(spark, rows)), nulls_last=True)
    assert [(r.id, r.price_unit) for r in default.collect()] == [("702", None)]
    assert [(r.id, r.price_unit) for r in priced_first.collect()] == [("803", 500.0)]


def test_whole_tokens_keeps_latin_words(spark):
    rows = [("ssg", "6", "green tea 350ml 24캔", "12000"), ("naver", "1", "TEA MAX 2L X 6병 2박스", "9000")]
    default = {r.id: r.title for r in ops.clean_listings(raw_rows(spark, rows)).collect()}
    whole = {r.id: r.title for r in ops.clean_listings(raw_rows(spark, rows), whole_tokens=True).collect()}
    assert default == {"602": "GREEN T", "101": "T MA"}
    assert whole == {"602": "GREEN TEA", "101": "TEA MAX"}
