"""Reward and member jobs over submissions, members and the point ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.operators import members as mem
from ecoshelf.operators import points as ops
from ecoshelf.session import read_if_written, run_dir
from ecoshelf.sources.tables import SCHEMAS, read_table


def _photo(spark, tables_dir):
    return ops.photo_outcomes(read_table(spark, tables_dir, "photo_results"))


def _receipt(spark, tables_dir, seed=0):
    return ops.receipt_outcomes(read_table(spark, tables_dir, "receipt_results"), seed=seed)


def photo_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and points of every bottle-photo submission, decided from the detector reply."""
    return _photo(spark, tables_dir)


def receipt_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and points of every receipt submission, decided from the recognised text of its first image."""
    return _receipt(spark, tables_dir)


def confident_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.confident_detections(read_table(spark, tables_dir, "photo_results"))


def read_ledger(spark: SparkSession, tables_dir: str, appended_dir: str | None = None) -> DataFrame:
    """The point ledger: the stored table plus rows appended by settlement runs into ``appended_dir``."""
    ledger = read_table(spark, tables_dir, "point_ledger")
    if appended_dir:
        extra = read_if_written(spark, appended_dir, SCHEMAS["point_ledger"])
        if extra is not None:
            ledger = ledger.unionByName(extra)
    return ledger


def settle_points(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, run_id: str | None = None, seed: int = 0
) -> DataFrame:
    """Settle photo and receipt submissions into new ledger rows, once per submission, for existing members.

    Unusable replies are decided as ``retry`` and earn nothing. Rows whose submission id is already a ledger row
    id are skipped, so running again over the same replies appends nothing. New rows are appended to
    ``ledger_dir``; awards of unknown members go to a rejects table. Returns the rows this run appended.
    """
    out = run_dir(spark, "settle_points", run_id)
    ledger_dir = ledger_dir or f"{out}/ledger_appends"
    awards = ops.awarded(_photo(spark, tables_dir), _receipt(spark, tables_dir, seed))
    known, unknown = ops.awards_of_members(awards, read_table(spark, tables_dir, "members"))
    batch_dir = run_dir(spark, "settle_points_batches")
    ops.new_ledger_rows(known, read_ledger(spark, tables_dir, ledger_dir)).write.parquet(batch_dir)
    batch = spark.read.schema(SCHEMAS["point_ledger"]).parquet(batch_dir)
    batch.write.mode("append").parquet(ledger_dir)
    unknown.write.mode("append").parquet(f"{out}/rejects")
    return batch


def awards_without_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards = ops.awarded(_photo(spark, tables_dir), _receipt(spark, tables_dir))
    _, unknown = ops.awards_of_members(awards, read_table(spark, tables_dir, "members"))
    return unknown.select("submission_id", "user_nb", "kind", "points")


def repeated_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repeated_receipts(_receipt(spark, tables_dir))


def award_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.award_outcome_rates(_photo(spark, tables_dir), _receipt(spark, tables_dir))


def member_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member with total points, eco grade and temperature, as the member page shows them."""
    return ops.member_summary(read_table(spark, tables_dir, "members"), read_table(spark, tables_dir, "point_ledger"))


def season_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is due a reward at the end of each season, and the grade that decides it."""
    return ops.season_rewards(read_table(spark, tables_dir, "members"), read_table(spark, tables_dir, "point_ledger"))


def total_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.total_points(read_table(spark, tables_dir, "point_ledger"))


def daily_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_points(read_table(spark, tables_dir, "point_ledger"))


def recent_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.recent_points(read_table(spark, tables_dir, "point_ledger"))


def member_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.member_page_report(
        read_table(spark, tables_dir, "members"), read_table(spark, tables_dir, "point_ledger")
    )


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.grade_distribution(member_summary(spark, tables_dir))


def grade_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.grade_changes(read_table(spark, tables_dir, "point_ledger"))


def member_point_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's ledger rows with running total, grade and temperature after each row."""
    return ops.point_history(read_table(spark, tables_dir, "point_ledger"))


def points_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.points_by_region_month(
        read_table(spark, tables_dir, "point_ledger"), read_table(spark, tables_dir, "members")
    )


def approx_points_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_points_quantiles(member_summary(spark, tables_dir))


def register_members(spark: SparkSession, tables_dir: str, members_dir: str | None = None) -> DataFrame:
    """Admit sign-ups: refuse empty fields, taken and repeated login ids; number and append new members.

    Admitted sign-ups are appended to ``members_dir`` (the member table's new rows). Members appended there earlier
    count as members, so their login ids are taken and numbering goes on after them. Sign-ups that an earlier run
    admitted keep their id and are not appended again; refused ones go to a table with their reason. Returns one
    decided row per sign-up.
    """
    out = run_dir(spark, "register_members")
    members_dir = members_dir or f"{out}/members_appends"
    members = read_table(spark, tables_dir, "members")
    signups = read_table(spark, tables_dir, "signups")
    earlier = read_if_written(spark, members_dir)
    if earlier is not None:
        own = signups.select("user_id", F.col("submitted_at").alias("reg_date"))
        others = earlier.join(own, ["user_id", "reg_date"], "left_anti")
        taken = members.select("id", "user_id").unionByName(others.select("id", "user_id"))
        max_id = members.select("id").unionByName(earlier.select("id")).agg(F.max("id")).first()[0] or 0
        known = earlier.select("user_id", F.col("id").alias("_known"))
        decided = mem.admit_signups(signups, taken, max_id).join(known, "user_id", "left").withColumn(
            "member_id", F.when(F.col("outcome") == "admitted", F.coalesce("_known", "member_id"))
        )
    else:
        max_id = members.agg(F.max("id")).first()[0] or 0
        decided = mem.admit_signups(signups, members, max_id).withColumn("_known", F.lit(None).cast("long"))
    decided.write.parquet(f"{out}/decided")
    decided = spark.read.parquet(f"{out}/decided")
    admitted = mem.new_members(decided.where("_known is null"))
    admitted.write.mode("append").parquet(members_dir)
    decided.where(F.col("outcome") != "admitted").select("signup_id", "user_id", "outcome").write.mode(
        "append"
    ).parquet(f"{out}/refused")
    return decided.select("signup_id", "user_id", "outcome", "member_id")
