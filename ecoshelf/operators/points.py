"""Reward settlement: submissions -> outcomes -> ledger rows, and member point reports.

Submissions arrive as detector or text-recognition replies. Each reply is decided with column expressions (JSON
parsed by ``from_json`` on the executors); settling is a pair of semi/anti joins against members and the ledger,
keyed by submission id so that replays add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoshelf.functions import rewards as rw
from ecoshelf.functions.wallclock import to_text
from ecoshelf.operators.sequence import running_sum

LEDGER_COLUMNS = ("row_id", "user_nb", "save_tm", "point_amt")


def for_members(df: DataFrame, key: str, ids) -> DataFrame:
    """Rows of the given members only; a literal ``IN`` list is pushed into the Parquet scan."""
    return df.where(F.col(key).isin(list(ids)))


def distinct_submissions(replies: DataFrame) -> DataFrame:
    """Retried deliveries repeat whole rows; keep one row per submission id."""
    return replies.dropDuplicates(["submission_id"])


def photo_outcomes(photos: DataFrame) -> DataFrame:
    items = rw.detections(F.col("payload"))
    plastic, label, outcome, points = rw.photo_decision(F.col("_items"))
    return (
        distinct_submissions(photos)
        .withColumn("_items", items)
        .select(
            "submission_id", "user_nb", "submitted_at",
            plastic.alias("plastic"), label.alias("label"), outcome.alias("outcome"), points.alias("points"),
        )
    )


def receipt_outcomes(receipts: DataFrame, keywords=rw.RECEIPT_KEYWORDS, seed: int = 0) -> DataFrame:
    tokens = F.col("tokens")
    qualifies = rw.receipt_qualifies(tokens, keywords)
    outcome = F.when(tokens.isNull(), "retry").when(qualifies, "awarded").otherwise("not_qualified")
    points = F.when(outcome == "awarded", rw.award_draw(F.col("submission_id"), seed)).otherwise(F.lit(0)).cast("long")
    return (
        distinct_submissions(receipts)
        .withColumn("tokens", rw.receipt_tokens(F.col("payload")))
        .select(
            "submission_id", "user_nb", "submitted_at", "tokens",
            qualifies.alias("qualifies"), outcome.alias("outcome"), points.alias("points"),
        )
    )


def confident_detections(photos: DataFrame) -> DataFrame:
    """One row per confident detection of every photo with a usable reply, with its 0-based position."""
    items = rw.detections(F.col("payload"))
    exploded = distinct_submissions(photos).select("submission_id", F.posexplode(items).alias("position", "d"))
    return exploded.where(F.col("d.confidence") >= rw.CONFIDENCE_THRESHOLD).select(
        "submission_id", F.col("position").cast("int"), F.col("d.name").alias("name"),
        F.col("d.confidence").alias("confidence"),
    )


def awarded(photo: DataFrame, receipt: DataFrame) -> DataFrame:
    """Awarded submissions of both kinds: ``submission_id, user_nb, submitted_at, kind, points``."""
    cols = ["submission_id", "user_nb", "submitted_at", "points"]
    p = photo.where(F.col("outcome") == "awarded").select(*cols, F.lit("photo").alias("kind"))
    r = receipt.where(F.col("outcome") == "awarded").select(*cols, F.lit("receipt").alias("kind"))
    return p.unionByName(r)


def awards_of_members(awards: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split awards into those of existing members and those whose user number matches no member."""
    ids = members.select(F.col("id").alias("user_nb"))
    return awards.join(ids, "user_nb", "left_semi"), awards.join(ids, "user_nb", "left_anti")


def new_ledger_rows(awards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for awards not yet in the ledger; the submission id is the row id, so replays add nothing."""
    rows = awards.select(
        F.col("submission_id").alias("row_id"), "user_nb", F.col("submitted_at").alias("save_tm"),
        F.col("points").alias("point_amt"),
    )
    return rows.join(ledger.select("row_id"), "row_id", "left_anti").select(*LEDGER_COLUMNS)


def repeated_receipts(receipt: DataFrame) -> DataFrame:
    """Receipts whose member sent the same token list before; names the earliest one and whether both earned.

    Equal token lists are keyed by their JSON text; the earliest receipt per (member, tokens) is a minimum
    aggregate, joined back on that key.
    """
    keyed = receipt.where(F.col("tokens").isNotNull()).withColumn("_tokens", F.to_json("tokens"))
    first = keyed.groupBy("user_nb", "_tokens").agg(
        F.min(F.struct("submitted_at", "submission_id", "outcome")).alias("_first")
    )
    joined = keyed.join(first, ["user_nb", "_tokens"])
    later = joined.where(F.col("submission_id") != F.col("_first.submission_id"))
    return later.select(
        "submission_id", "user_nb", F.col("_first.submission_id").alias("first_submission_id"),
        ((F.col("outcome") == "awarded") & (F.col("_first.outcome") == "awarded")).alias("both_awarded"),
    )


def award_outcome_rates(photo: DataFrame, receipt: DataFrame) -> DataFrame:
    cols = ["user_nb", "submitted_at", "outcome", "points"]
    both = photo.select(*cols, F.lit("photo").alias("kind")).unionByName(
        receipt.select(*cols, F.lit("receipt").alias("kind"))
    )
    return both.groupBy(F.to_date("submitted_at").alias("day"), "kind", "outcome").agg(
        F.count(F.lit(1)).alias("submissions"), F.countDistinct("user_nb").alias("members"),
        F.sum("points").alias("points"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Member reports over the ledger


def total_points(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("user_nb").agg(
        F.sum("point_amt").alias("total_points"), F.count(F.lit(1)).alias("rows"),
        F.max("save_tm").alias("last_save_tm"),
    )


def member_summary(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every member with total points (null without ledger rows), eco grade and temperature.

    The ledger is aggregated per member before the join, so the join sees one row per member.
    """
    totals = ledger.groupBy(F.col("user_nb").alias("id")).agg(F.sum("point_amt").alias("total_points"))
    grade = rw.eco_grade(F.col("total_points"))
    return members.join(totals, "id", "left").select(
        "id", "user_id", "user_nm", "age_nb", "gender_kb", "region_kb", "total_points",
        grade.alias("grade"), rw.temperature(grade).alias("temperature"),
    )


def season_rewards(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Members who saved points in a season (a calendar year), with the grade they had reached when it ended.

    A member needs more than zero points both in the season and in all seasons up to it. The ledger is reduced to one
    row per member and season before the running total, so a member's many rows never meet in one window.
    """
    per_season = ledger.groupBy(F.col("user_nb").alias("id"), F.year("save_tm").alias("season")).agg(
        F.sum("point_amt").alias("season_points")
    )
    so_far = F.sum("season_points").over(Window.partitionBy("id").orderBy("season"))
    earned = per_season.withColumn("total_points", so_far).where("season_points > 0 and total_points > 0")
    return earned.join(members.select("id", "user_id"), "id").select(
        "season", "id", "user_id", "season_points", "total_points", rw.eco_grade(F.col("total_points")).alias("grade")
    )


def daily_points(ledger: DataFrame) -> DataFrame:
    day = F.to_date("save_tm")
    per_day = ledger.groupBy("user_nb", day.alias("_day")).agg(F.sum("point_amt").alias("ecopoint"))
    return per_day.select("user_nb", F.date_format("_day", "yyyyMMdd").alias("time"), "ecopoint")


def recent_points(ledger: DataFrame, n: int = 9) -> DataFrame:
    """The ``n`` newest rows per member (ties by row id, newest first), with time to the minute.

    ``row_number() <= n`` plans as a window group limit, which trims each task's rows before the shuffle.
    """
    w = Window.partitionBy("user_nb").orderBy(F.col("save_tm").desc(), F.col("row_id").desc())
    ranked = ledger.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "user_nb", F.col("rank").cast("int"), "row_id",
        F.substring(to_text(F.col("save_tm")), 1, 16).alias("save_time"), "point_amt",
    )


def member_page_report(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Profile, total, grade, the newest nine rows and the daily series of every member, as one row each."""
    summary = member_summary(members, ledger)
    recent = recent_points(ledger).groupBy(F.col("user_nb").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "row_id", "save_time", "point_amt"))).alias("_recent")
    )
    daily = daily_points(ledger).groupBy(F.col("user_nb").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("time", "ecopoint"))).alias("daily")
    )
    empty_recent = F.array().cast("array<struct<row_id:bigint,save_time:string,point_amt:bigint>>")
    empty_daily = F.array().cast("array<struct<time:string,ecopoint:bigint>>")
    recent_list = F.transform(
        "_recent", lambda r: F.struct(r["row_id"].alias("row_id"), r["save_time"].alias("save_time"),
                                      r["point_amt"].alias("point_amt"))
    )
    return (
        summary.join(recent, "id", "left")
        .join(daily, "id", "left")
        .select(
            "id", "user_id", "user_nm", "total_points", "grade", "temperature",
            F.coalesce(recent_list, empty_recent).alias("recent"),
            F.coalesce(F.col("daily"), empty_daily).alias("daily"),
        )
    )


def grade_distribution(summary: DataFrame) -> DataFrame:
    return summary.groupBy("grade").agg(
        F.count(F.lit(1)).alias("members"), F.count("total_points").alias("with_points")
    )


def grade_changes(ledger: DataFrame) -> DataFrame:
    """Ledger rows after which a member's grade differs from before, with the running total.

    Running totals are computed per (member, day) and offset by earlier days' totals, so a member with a third of
    all rows is still spread over many tasks.
    """
    running = running_sum(ledger, ["user_nb"], F.to_date("save_tm"), ["save_tm", "row_id"], "point_amt")
    before = F.when(F.col("rows_before") == 0, F.lit(None)).otherwise(F.col("running_total") - F.col("point_amt"))
    graded = running.select(
        "user_nb", "row_id", "save_tm", "running_total",
        rw.eco_grade(before).alias("grade_before"), rw.eco_grade(F.col("running_total")).alias("grade"),
    )
    return graded.where(F.col("grade_before") != F.col("grade"))


def point_history(ledger: DataFrame) -> DataFrame:
    """Every ledger row with the member's running total, grade and temperature after it.

    Running totals use per-(member, day) windows plus day offsets, like :func:`grade_changes`.
    """
    running = running_sum(ledger, ["user_nb"], F.to_date("save_tm"), ["save_tm", "row_id"], "point_amt")
    grade = rw.eco_grade(F.col("running_total"))
    return running.select(
        "user_nb", "row_id", "save_tm", "point_amt", "running_total", grade.alias("grade"),
        rw.temperature(grade).alias("temperature"),
    )


def points_by_region_month(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Points, rows and members per member region and month; ledger rows are summed per member first."""
    month = F.substring(to_text(F.col("save_tm")), 1, 7)
    per_member = ledger.groupBy("user_nb", month.alias("month")).agg(
        F.sum("point_amt").alias("_points"), F.count(F.lit(1)).alias("_rows")
    )
    regions = members.select(F.col("id").alias("user_nb"), "region_kb")
    return per_member.join(regions, "user_nb").groupBy("region_kb", "month").agg(
        F.sum("_points").alias("points"), F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("members")
    )


def approx_points_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("total_points", [0.5, 0.9], accuracy)
    agg = summary.where(F.col("total_points").isNotNull()).groupBy("region_kb").agg(
        F.count(F.lit(1)).alias("members"), q.alias("_q")
    )
    return agg.select("region_kb", "members", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
