"""Member admission: validate sign-ups, refuse taken and repeated login ids, number new members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoshelf.operators.sequence import global_position

MEMBER_COLUMNS = ("id", "user_nm", "user_id", "age_nb", "gender_kb", "email_txt", "phone_nb", "region_kb", "reg_date")


def admit_signups(signups: DataFrame, members: DataFrame, max_member_id: int) -> DataFrame:
    """Every sign-up with its outcome and, when admitted, its new member id.

    Outcomes, first match: ``empty_user_id``, ``empty_user_nm``, ``taken`` (the exact login id exists),
    ``repeated`` (an earlier sign-up with that id passed the checks above), else ``admitted``. Admitted rows are
    numbered after ``max_member_id`` in (submitted_at, signup_id) order; the numbering orders only per-hour counts
    in one task, so it stays parallel for any volume of sign-ups.
    """
    taken_ids = members.select("user_id", F.lit(True).alias("_taken")).dropDuplicates(["user_id"])
    checked = signups.join(taken_ids, "user_id", "left").withColumn(
        "_early",
        F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), "empty_user_id")
        .when(F.col("user_nm").isNull() | (F.col("user_nm") == ""), "empty_user_nm")
        .when(F.col("_taken").isNotNull(), "taken"),
    )
    passed = checked.where(F.col("_early").isNull())
    firsts = passed.groupBy("user_id").agg(F.min(F.struct("submitted_at", "signup_id"))["signup_id"].alias("_first"))
    decided = checked.join(firsts, "user_id", "left").withColumn(
        "outcome",
        F.coalesce(F.col("_early"), F.when(F.col("signup_id") == F.col("_first"), "admitted").otherwise("repeated")),
    )
    admitted = decided.where(F.col("outcome") == "admitted")
    numbered = global_position(admitted, F.date_trunc("hour", "submitted_at"), ["submitted_at", "signup_id"])
    ids = numbered.select("signup_id", (F.lit(max_member_id) + F.col("position")).alias("member_id"))
    return decided.join(ids, "signup_id", "left").select(
        *signups.columns, "outcome", F.col("member_id").cast("long").alias("member_id")
    )


def new_members(decided: DataFrame) -> DataFrame:
    """Member rows for admitted sign-ups: the new id and ``reg_date`` = submission time."""
    return decided.where(F.col("outcome") == "admitted").select(
        F.col("member_id").alias("id"), "user_nm", "user_id", "age_nb", "gender_kb", "email_txt", "phone_nb",
        "region_kb", F.col("submitted_at").alias("reg_date"),
    )
