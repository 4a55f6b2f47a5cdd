"""Column expressions for reward decisions: detector replies, receipt text, award draws and eco grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Detector reply: {"result": [{"name": ..., "confidence": ...}, ...]}; other keys are ignored.
DETECTION = T.StructType([T.StructField("name", T.StringType()), T.StructField("confidence", T.DoubleType())])
PHOTO_REPLY = T.StructType([T.StructField("result", T.ArrayType(DETECTION))])

# Receipt reply: {"images": [{"fields": [{"inferText": ...}, ...]}, ...]}; only the first image is read.
RECEIPT_REPLY = T.StructType([
    T.StructField("images", T.ArrayType(T.StructType([
        T.StructField("fields", T.ArrayType(T.StructType([T.StructField("inferText", T.StringType())]))),
    ]))),
])

# Detection classes that count, and the confidence a detection needs (the threshold itself counts).
PLASTIC = "plastic"
LABEL = "label"
CONFIDENCE_THRESHOLD = 0.5
POINTS_PER_BOTTLE = 10

# The receipt keyword that earns points: a whole token, case and spaces significant.
RECEIPT_KEYWORDS = ("무라벨",)
# Receipt awards are drawn from 10, 20, 30, 40 and 50 points.
RECEIPT_STEPS = 5
RECEIPT_STEP_POINTS = 10

# Inclusive upper bounds of eco grades 0 to 9; larger totals are grade 10, and so are totals of zero or less.
GRADE_BOUNDS = (10, 50, 100, 200, 500, 1000, 3000, 10000, 50000, 100000)
TOP_GRADE = 10
# Temperature shown with the grade: 14.5 degrees at grade 0, 0.1 lower per grade.
BASE_TEMPERATURE = 14.5
TEMPERATURE_STEP = 0.1


def detections(payload: Column) -> Column:
    """The reply's detection array; null when the payload is not JSON, is cut off or holds no array."""
    return F.from_json(payload, PHOTO_REPLY, {"mode": "PERMISSIVE"})["result"]


def count_class(items: Column, name: str) -> Column:
    """Confident detections whose name is exactly ``name``."""
    return F.size(F.filter(items, lambda d: (d["name"] == name) & (d["confidence"] >= CONFIDENCE_THRESHOLD)))


def photo_decision(items: Column) -> tuple[Column, Column, Column, Column]:
    """``(plastic, label, outcome, points)`` of a detection array, first matching rule wins."""
    usable = items.isNotNull() & (F.size(items) > 0)
    plastic = F.when(usable, count_class(items, PLASTIC)).otherwise(0)
    label = F.when(usable, count_class(items, LABEL)).otherwise(0)
    outcome = (
        F.when(~usable, "retry")
        .when(plastic == 0, "not_plastic")
        .when(label >= 1, "contaminated")
        .otherwise("awarded")
    )
    points = F.when(outcome == "awarded", plastic.cast("long") * POINTS_PER_BOTTLE).otherwise(F.lit(0).cast("long"))
    return plastic.cast("int"), label.cast("int"), outcome, points


def receipt_tokens(payload: Column) -> Column:
    """``inferText`` of every field of the first image, in order; null when that cannot be read."""
    images = F.from_json(payload, RECEIPT_REPLY, {"mode": "PERMISSIVE"})["images"]
    fields = F.get(images, 0)["fields"]
    return F.transform(fields, lambda f: f["inferText"])


def receipt_qualifies(tokens: Column, keywords=RECEIPT_KEYWORDS) -> Column:
    """Some token equals a keyword exactly; false when there are no tokens."""
    hit = F.exists(tokens, lambda t: t.isin(list(keywords)))
    return F.coalesce(hit, F.lit(False))


def award_draw(submission_id: Column, seed: int = 0) -> Column:
    """A repeatable draw of 10 to 50 points: the first 8 hex digits of md5('seed:id') modulo 5."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), submission_id.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (F.lit(1) + h % RECEIPT_STEPS) * RECEIPT_STEP_POINTS


def eco_grade(total: Column, nonpositive_grade: int = TOP_GRADE) -> Column:
    """Grade 0 for no points, else the first inclusive bound the total fits, 10 above the last.

    A total of zero or less falls through every bound check of the member page and gets the top grade; pass
    ``nonpositive_grade=0`` to grade such totals like members without points.
    """
    expr = F.when(total.isNull(), 0).when(total <= 0, nonpositive_grade)
    for grade, bound in enumerate(GRADE_BOUNDS):
        expr = expr.when(total <= bound, grade)
    return expr.otherwise(TOP_GRADE).cast("int")


def temperature(grade: Column) -> Column:
    """The grade's temperature text with one decimal, like ``14.5°C`` (exact decimal arithmetic)."""
    step = F.lit(TEMPERATURE_STEP).cast("decimal(4,1)")
    value = (F.lit(BASE_TEMPERATURE).cast("decimal(4,1)") - grade.cast("decimal(4,1)") * step).cast("decimal(4,1)")
    return F.concat(value.cast("string"), F.lit("°C"))
