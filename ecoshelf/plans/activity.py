"""Activity jobs over the shipped log lines (and, for engagement, the other service tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecoshelf.operators import activity as ops
from ecoshelf.operators import points as pts
from ecoshelf.operators.rollup import add_days, read_days, rollup
from ecoshelf.session import run_dir
from ecoshelf.sources.activity import first_records, rejected_records, valid_events
from ecoshelf.sources.tables import read_table


def _logs(spark, tables_dir):
    return read_table(spark, tables_dir, "activity_log")


def _events(spark, tables_dir):
    return ops.events_table(_logs(spark, tables_dir))


def parse_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events, identical lines once; malformed lines are written to a rejects table with their reason."""
    out = run_dir(spark, "parse_activity_log")
    logs = _logs(spark, tables_dir)
    ops.rejected_lines(logs).write.parquet(f"{out}/rejects")
    ops.events_table(logs).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def parse_activity_records(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Typed events of JSON ``records`` (``log_id, received_at, record``), equal ones once.

    Malformed records are written to a rejects table with their ``log_id`` and reason.
    """
    out = run_dir(spark, "parse_activity_records")
    rejected_records(records).write.parquet(f"{out}/rejects")
    first_records(records).select(*ops.EVENT_COLUMNS).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def format_activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.formatted_lines(_events(spark, tables_dir))


def activity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.activity_breakdown(_events(spark, tables_dir))


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and members per week and month for every combination of filters, answered from stored daily summaries."""
    path = f"{run_dir(spark, 'activity_rollup')}/daily"
    add_days(_events(spark, tables_dir), path)
    return rollup(read_days(spark, path))


def recent_activity(spark: SparkSession, tables_dir: str, as_of=None, span: str = "15 minutes") -> DataFrame:
    """The events of a trailing time range. Copies are merged within the range only: they have the same time."""
    logs = _logs(spark, tables_dir)
    return ops.events_table(ops.recent_activity(valid_events(logs), as_of, span).select(*logs.columns))


def recent_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.page_counts(recent_activity(spark, tables_dir))


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sessions cut at 30 idle minutes.

    Sessions read the events in several branches (day windows, day offsets), so the deduplicated events are
    written once and read back rather than re-parsed per branch.
    """
    out = run_dir(spark, "activity_sessions")
    _events(spark, tables_dir).write.parquet(f"{out}/events")
    return ops.sessions(spark.read.parquet(f"{out}/events"))


def late_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_activity_report(ops.parsed_events(_logs(spark, tables_dir)))


def daily_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_active_members(_events(spark, tables_dir))


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the members first seen in a month come back in later months."""
    return ops.member_retention(valid_events(_logs(spark, tables_dir)))


def approx_daily_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_daily_active_members(_events(spark, tables_dir))


def member_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.member_activity_profile(
        read_table(spark, tables_dir, "members"), _events(spark, tables_dir),
        read_table(spark, tables_dir, "search_queries"), read_table(spark, tables_dir, "probes"),
        read_table(spark, tables_dir, "point_ledger"),
    )


def page_to_award_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    photo = pts.photo_outcomes(read_table(spark, tables_dir, "photo_results"))
    receipt = pts.receipt_outcomes(read_table(spark, tables_dir, "receipt_results"))
    return ops.page_to_award_conversion(_events(spark, tables_dir), pts.awarded(photo, receipt))
