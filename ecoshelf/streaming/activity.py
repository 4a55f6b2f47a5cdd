"""Live activity: windowed page counts, sliding activity and the enriched event feed.

Log lines arrive in ``log_id`` order. An event counts in the live windows only if it arrived at most the lateness
limit after it was logged; that per-row rule is applied first. A redelivered line is an exact copy and arrives
later, so among on-time copies the first is the one kept: ``dropDuplicatesWithinWatermark`` removes the rest while
the watermark bounds the dedupe state.

Every event leaves that step once, so each micro-batch counts its own events per window and readers add up the counts of
all batches. The stream's only state is thus the lines of the last hour or so, and of the batch at work. It is kept on the
executors' disks, as a stream that catches up may read a long log in one batch.

The enriched feed needs the first delivery of every line even when copies arrive days apart, so it works per
micro-batch: the batch's first deliveries are anti-joined with the events already published for the same days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.functions.wallclock import to_instant, window_starts
from ecoshelf.session import run_dir
from ecoshelf.sources.activity import (
    EVENT_COLUMNS, LOGIN, first_deliveries, first_of_equal, first_records, format_line, rejected, rejected_records, valid_events,
)
from ecoshelf.sources.tables import read_table, stream_path, stream_table
from ecoshelf.streaming.sinks import BATCH, parts_for, read_sink, run_until_caught_up, write_batch

LATENESS = "10 minutes"
WATERMARK_DELAY = "30 minutes"  # above the lateness limit, so that no on-time event is late for the watermark
WINDOW = "15 minutes"
SLIDE = "5 minutes"
SEEN_SPAN = "15 minutes"


def _log_stream(spark: SparkSession, tables_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    return stream_table(spark, source or stream_path(tables_dir, "activity_log"), "activity_log", max_files)


def live_events(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """On-time valid events of a line stream, copies dropped, with their log time as ``event_ts``.

    The watermark follows the earlier of log time and arrival, so a line dated in the future cannot push it ahead.
    """
    parsed = valid_events(lines)
    on_time = parsed.where(F.col("received_at") <= F.col("log_tm") + F.expr(f"INTERVAL {lateness}"))
    stamped = on_time.withColumn("seen_ts", to_instant(F.least("log_tm", "received_at")))
    return stamped.withWatermark("seen_ts", WATERMARK_DELAY).dropDuplicatesWithinWatermark(["line"])


def live_counts(events: DataFrame, key: str, window: str, slide: str | None = None) -> DataFrame:
    """``window_start, window_end, seen``, ``key``, events and logins, per window and span in which events were seen.

    On a stream the state of such a span is dropped once the watermark has passed it, as no more events can join it.
    """
    placed = events.select("seen_ts", key, "message", F.explode(window_starts(F.col("log_tm"), window, slide)).alias("window_start"))
    counts = placed.groupBy(F.window("seen_ts", SEEN_SPAN).alias("w"), "window_start", key).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("message") == LOGIN).alias("logins")
    )
    end = F.col("window_start") + F.expr(f"INTERVAL {window}")
    return counts.select("window_start", end.alias("window_end"), F.unix_seconds("w.start").alias("seen"), key, "events", "logins")


def windowed_activity(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None, window: str = WINDOW, lateness: str = LATENESS,
) -> DataFrame:
    """Page-view counts in tumbling windows per page, added to by each micro-batch; the final counts are returned."""
    out = run_dir(spark, "windowed_activity", run_id)
    events = live_events(_log_stream(spark, tables_dir, source, max_files_per_trigger), lateness)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(live_counts(batch, "log_kb", window), f"{out}/counts", batch_id)

    run_until_caught_up(events, process, f"{out}/checkpoint", f"windowed_activity_{out[-8:]}", state_on_disk=True)
    counts = read_sink(spark, f"{out}/counts")
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, log_kb string, events long")
    return counts.groupBy("window_start", "window_end", "log_kb").agg(F.sum("events").alias("events"))


def sliding_activity(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None, window: str = WINDOW, slide: str = SLIDE, lateness: str = LATENESS,
) -> DataFrame:
    """Events, distinct members and logins in sliding windows.

    Distinct counts do not merge across micro-batches, so each batch writes its counts per (window, member) and the result
    folds them per window.
    """
    out = run_dir(spark, "sliding_activity", run_id)
    events = live_events(_log_stream(spark, tables_dir, source, max_files_per_trigger), lateness)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(live_counts(batch, "member_id", window, slide), f"{out}/counts", batch_id)

    run_until_caught_up(events, process, f"{out}/checkpoint", f"sliding_activity_{out[-8:]}", state_on_disk=True)
    counts = read_sink(spark, f"{out}/counts")
    if counts is None:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, window_end timestamp_ntz, events long, members long, logins long"
        )
    return counts.groupBy("window_start", "window_end").agg(
        F.sum("events").alias("events"), F.countDistinct("member_id").alias("members"), F.sum("logins").alias("logins")
    )


def ingest_activity_records(spark: SparkSession, records: DataFrame, run_id: str | None = None) -> DataFrame:
    """Typed events of a stream of JSON records (``log_id, received_at, record``), equal ones once.

    Each batch writes its events and its malformed records with their reasons. Copies that arrive in different batches
    meet when the events are read, so the stream keeps no state, whatever the order and distance of its copies.
    """
    out = run_dir(spark, "ingest_activity_records", run_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(rejected_records(batch), f"{out}/rejects", batch_id)
        write_batch(first_records(batch), f"{out}/events", batch_id)

    run_until_caught_up(records, process, f"{out}/checkpoint", f"activity_records_{out[-8:]}")
    events = read_sink(spark, f"{out}/events")
    if events is None:
        events = first_records(spark.createDataFrame([], "log_id long, received_at timestamp_ntz, record string"))
    return first_of_equal(events).select(*EVENT_COLUMNS)


PUBLISHED = (
    "log_id", "log_tm", "member_id", "message", "log_kb", "age_nb", "gender_kb", "region_kb",
)


def publish_activity(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream log lines into member-enriched events: a queryable table and a text archive, both per batch.

    Unparsable lines go to a rejects sink with their reason. Events of member ids without a member are dropped;
    age, gender and region come from the member table.
    """
    out = run_dir(spark, "publish_activity", run_id)
    members = read_table(spark, tables_dir, "members").select(
        F.col("id").alias("member_id"), F.col("age_nb").alias("m_age"), F.col("gender_kb").alias("m_gender"),
        F.col("region_kb").alias("m_region"),
    )
    lines = _log_stream(spark, tables_dir, source, max_files_per_trigger)
    events_path, archive_path, rejects_path = f"{out}/events", f"{out}/archive", f"{out}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        with parts_for(batch):
            publish(batch, batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(rejected(batch).select("log_id", "line", "reason"), rejects_path, batch_id)
        firsts = first_deliveries(batch).withColumn("day", F.to_date("log_tm"))
        previous = read_sink(spark, events_path)
        if previous is not None:
            days = [r.day for r in firsts.select("day").distinct().collect()]
            seen = previous.where(F.col("day").isin(days) & (F.col(BATCH) < batch_id)).select("day", "line")
            firsts = firsts.join(seen, ["day", "line"], "left_anti")
        enriched = firsts.join(members, "member_id").select(
            "log_id", "log_tm", "member_id", "message", "funcName", "log_kb", F.col("m_age").alias("age_nb"),
            F.col("m_gender").alias("gender_kb"), F.col("m_region").alias("region_kb"), "line", "day",
        )
        write_batch(enriched, events_path, batch_id, extra_partitions=("day",))
        written = read_sink(spark, events_path)
        if written is None:  # no batch had an event to publish yet
            return
        written = written.where(F.col(BATCH) == batch_id)
        archive = written.select(format_line(written).alias("value"))
        archive.write.mode("overwrite").text(f"{archive_path}/batch={batch_id}")

    run_until_caught_up(lines, process, f"{out}/checkpoint", f"publish_activity_{out[-8:]}")
    published = read_sink(spark, events_path)
    if published is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(PUBLISHED, ("long", "timestamp_ntz", "long", "string", "string", "int",
                                                  "string", "string"))))
    return published.select(*PUBLISHED)
