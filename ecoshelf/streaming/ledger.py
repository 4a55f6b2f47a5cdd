"""Ledger streams: live member totals and grades, and settlement of arriving submissions.

Member totals are Spark's stateful streaming sum per member in update mode; each micro-batch writes the members it
changed to a changelog sink. Settlement works per micro-batch: the batch's awards are matched against members and
against ledger rows already present (the stored ledger, pruned to the batch's id range, plus rows appended by earlier
batches), and written per batch, so a replayed batch or a resubmitted reply never pays twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.functions.rewards import eco_grade
from ecoshelf.operators import points as pts
from ecoshelf.session import run_dir
from ecoshelf.sources.tables import SCHEMAS, read_table, stream_path, stream_table
from ecoshelf.streaming.sinks import BATCH, current_state, read_sink, run_until_caught_up, write_batch


def streaming_member_totals(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every member's running point total and grade, updated per micro-batch of appended ledger rows."""
    out = run_dir(spark, "streaming_member_totals", run_id)
    ledger = stream_table(spark, source or stream_path(tables_dir, "point_ledger"), "point_ledger",
                          max_files_per_trigger)
    totals = ledger.groupBy("user_nb").agg(F.sum("point_amt").alias("total_points"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("grade", eco_grade(F.col("total_points"))), f"{out}/changes", batch_id)

    run_until_caught_up(totals, process, f"{out}/checkpoint", f"member_totals_{out[-8:]}", "update")
    state = current_state(spark, f"{out}/changes", f"{out}/snapshots", ["user_nb"])
    if state is None:
        return spark.createDataFrame([], "user_nb long, total_points long, grade int")
    return state.select("user_nb", "total_points", "grade")


def _replies(spark, tables_dir, name, source, max_files):
    return stream_table(spark, source or stream_path(tables_dir, name), name, max_files)


def settle_points_stream(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, photo_source: str | None = None,
    receipt_source: str | None = None, max_files_per_trigger: int | None = None, seed: int = 0,
) -> DataFrame:
    """Settle photo and receipt replies into ledger rows as they arrive, exactly once per submission.

    Returns every row appended to the ledger by this stream; awards of unknown members go to a rejects sink.
    """
    out = run_dir(spark, "settle_points_stream", run_id)
    members = read_table(spark, tables_dir, "members").select("id")
    stored_ledger = read_table(spark, tables_dir, "point_ledger")
    photos = _replies(spark, tables_dir, "photo_results", photo_source, max_files_per_trigger)
    receipts = _replies(spark, tables_dir, "receipt_results", receipt_source, max_files_per_trigger)
    replies = photos.withColumn("kind", F.lit("photo")).unionByName(receipts.withColumn("kind", F.lit("receipt")))
    appended_path, rejects_path = f"{out}/ledger_appends", f"{out}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        photo = pts.photo_outcomes(batch.where(F.col("kind") == "photo").drop("kind"))
        receipt = pts.receipt_outcomes(batch.where(F.col("kind") == "receipt").drop("kind"), seed=seed)
        awards = pts.awarded(photo, receipt)
        bounds = awards.agg(F.min("submission_id").alias("lo"), F.max("submission_id").alias("hi")).first()
        if bounds.lo is None:
            return
        known_rows = stored_ledger.where(F.col("row_id").between(bounds.lo, bounds.hi)).select("row_id")
        earlier = read_sink(spark, appended_path)
        if earlier is not None:
            known_rows = known_rows.unionByName(earlier.where(F.col(BATCH) < batch_id).select("row_id"))
        fresh = awards.join(known_rows.withColumnRenamed("row_id", "submission_id"), "submission_id", "left_anti")
        known, unknown = pts.awards_of_members(fresh, members)
        write_batch(pts.new_ledger_rows(known, spark.createDataFrame([], SCHEMAS["point_ledger"])), appended_path,
                    batch_id)
        rejected = read_sink(spark, rejects_path)
        if rejected is not None:
            unknown = unknown.join(rejected.where(F.col(BATCH) < batch_id).select("submission_id"), "submission_id",
                                   "left_anti")
        write_batch(unknown.select("submission_id", "user_nb", "kind", "points"), rejects_path, batch_id)

    run_until_caught_up(replies, process, f"{out}/checkpoint", f"settle_points_stream_{out[-8:]}")
    appended = read_sink(spark, appended_path)
    if appended is None:
        return spark.createDataFrame([], SCHEMAS["point_ledger"])
    return appended.select(*pts.LEDGER_COLUMNS)
