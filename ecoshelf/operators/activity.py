"""Activity reports over parsed log events: breakdowns, trailing ranges, sessions and engagement.

Events come from :func:`ecoshelf.sources.activity.first_deliveries`. A heavy member writes a
tenth of all lines, so per-member orderings (sessions) work in (member, day) windows and stitch days together from a
small per-day table, instead of one window over each member's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoshelf.functions.wallclock import seconds_between, to_text
from ecoshelf.operators.sequence import running_sum
from ecoshelf.sources.activity import EVENT_COLUMNS, LOGIN, first_deliveries, format_line, rejected

LATENESS = "10 minutes"
SESSION_GAP_SECONDS = 30 * 60


def parsed_events(logs: DataFrame) -> DataFrame:
    """Valid events, identical lines once (smallest ``log_id``); keeps ``deliveries`` and ``line``."""
    return first_deliveries(logs)


def rejected_lines(logs: DataFrame) -> DataFrame:
    return rejected(logs)


def events_table(logs: DataFrame) -> DataFrame:
    return parsed_events(logs).select(*EVENT_COLUMNS)


def formatted_lines(events: DataFrame) -> DataFrame:
    return events.select("log_id", format_line(events).alias("line"))


def on_time(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Events that arrived at most ``lateness`` after they were logged."""
    return events.where(F.col("received_at") <= F.col("log_tm") + F.expr(f"INTERVAL {lateness}"))


def windowed_counts(events: DataFrame, window: str = "15 minutes", lateness: str = LATENESS) -> DataFrame:
    """Batch form of the live page counts: on-time events per tumbling window and page."""
    w = F.window("log_tm", window)
    return on_time(events, lateness).groupBy(w.alias("w"), "log_kb").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "log_kb", "events",
    )


def sliding_counts(
    events: DataFrame, window: str = "15 minutes", slide: str = "5 minutes", lateness: str = LATENESS
) -> DataFrame:
    """Batch form of the live sliding activity: on-time events, members and logins per sliding window."""
    w = F.window("log_tm", window, slide)
    return on_time(events, lateness).groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("member_id").alias("members"),
        F.count_if(F.col("message") == LOGIN).alias("logins"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "members", "logins",
    )


def published_events(events: DataFrame, members: DataFrame) -> DataFrame:
    """Batch form of the enriched feed: events of known members with the member's attributes."""
    m = members.select(F.col("id").alias("member_id"), "age_nb", "gender_kb", "region_kb")
    return events.drop("age_nb", "gender_kb", "region_kb").join(m, "member_id").select(
        "log_id", "log_tm", "member_id", "message", "log_kb", "age_nb", "gender_kb", "region_kb"
    )


def activity_breakdown(events: DataFrame) -> DataFrame:
    age_band = (F.floor(F.col("age_nb") / 10) * 10).cast("int")
    return events.groupBy(
        F.to_date("log_tm").alias("day"), "log_kb", "gender_kb", age_band.alias("age_band"), "region_kb"
    ).agg(F.count(F.lit(1)).alias("events"), F.countDistinct("member_id").alias("members"))


def recent_activity(events: DataFrame, as_of=None, span: str = "15 minutes") -> DataFrame:
    """Events logged in ``[as_of - span, as_of]``; ``as_of`` defaults to the latest logged time (one scalar)."""
    if as_of is None:
        # The latest log time travels as text, so no time zone is applied on its way through the driver.
        as_of = events.agg(to_text(F.max("log_tm"))).first()[0]
    if as_of is None:
        return events.limit(0)
    end = F.lit(str(as_of)).cast("timestamp_ntz")
    return events.where(F.col("log_tm").between(end - F.expr(f"INTERVAL {span}"), end))


def page_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("log_kb").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("member_id").alias("members"))


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Member visits cut at gaps longer than ``gap_seconds``.

    The previous event of a member is found inside (member, day) windows; the first event of a day looks at the
    member's last event of the previous active day through a small per-day table. Session numbers are running
    sums of session starts, computed per day and offset (see :func:`running_sum`).
    """
    day = F.to_date("log_tm")
    staged = events.withColumn("_day", day)
    w_day = Window.partitionBy("member_id", "_day").orderBy("log_tm", "log_id")
    local_prev = staged.withColumn("_prev", F.lag("log_tm").over(w_day))
    last_per_day = staged.groupBy("member_id", "_day").agg(F.max("log_tm").alias("_last"))
    prev_day = last_per_day.select(
        "member_id", "_day", F.lag("_last").over(Window.partitionBy("member_id").orderBy("_day")).alias("_prev_day")
    )
    joined = local_prev.join(prev_day, ["member_id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    gap = seconds_between(prev, F.col("log_tm"))
    flagged = joined.withColumn(
        "_start", F.when(prev.isNull() | (gap > gap_seconds), 1).otherwise(0)
    )
    numbered = running_sum(flagged, ["member_id"], F.col("_day"), ["log_tm", "log_id"], "_start", "_session")
    return numbered.groupBy("member_id", "_session").agg(
        F.min("log_tm").alias("session_start"), F.max("log_tm").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.countDistinct("log_kb").alias("pages"),
        F.count_if(F.col("message") == LOGIN).alias("logins"),
    ).drop("_session")


def late_activity_report(deliveries: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per day of log time: kept events, late arrivals, extra deliveries and the worst delay in seconds."""
    late = F.col("received_at") > F.col("log_tm") + F.expr(f"INTERVAL {lateness}")
    delay = seconds_between(F.col("log_tm"), F.col("received_at"))
    return deliveries.groupBy(F.to_date("log_tm").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late"),
        F.sum(F.col("deliveries") - 1).alias("duplicates"), F.max(delay).cast("double").alias("max_delay_s"),
    )


def daily_active_members(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("log_tm").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("member_id").alias("active"),
        F.countDistinct(F.when(F.col("message") == LOGIN, F.col("member_id"))).alias("logged_in"),
    )


def member_retention(deliveries: DataFrame) -> DataFrame:
    """Members first seen in each month, and how many of them were active in that and each later month.

    Each member is reduced to the set of months it was active in, which combines in the map tasks and stays as small as
    the log has months. Repeated deliveries cannot change that set, so they need not be merged first.
    """
    month = F.substring(to_text(F.col("log_tm")), 1, 7)
    seen = deliveries.groupBy("member_id").agg(F.collect_set(month).alias("months"))
    active = seen.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counted = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("members"))
    first = F.when(F.col("month") == F.col("cohort"), F.col("members"))
    sized = counted.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort")))
    return sized.select("cohort", "month", "members", "cohort_size", (F.col("members") / F.col("cohort_size")).alias("share"))


def approx_daily_active_members(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Daily events (exact) and a HyperLogLog++ estimate of active members: mergeable, no exact distinct sets."""
    return events.groupBy(F.to_date("log_tm").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("member_id", rsd).alias("active")
    )


def member_activity_profile(
    members: DataFrame, events: DataFrame, searches: DataFrame, probes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """One engagement row per member; every source is aggregated per member before the joins."""
    per_member = events.groupBy(F.col("member_id").alias("id")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("message") == LOGIN).alias("logins"),
        F.countDistinct("log_kb").alias("pages"), F.min("log_tm").alias("first_seen"),
        F.max("log_tm").alias("last_seen"),
    )
    searched = searches.groupBy(F.col("user_nb").alias("id")).agg(F.count(F.lit(1)).alias("searches"))
    looked = probes.groupBy(F.col("user_nb").alias("id")).agg(F.count(F.lit(1)).alias("lookups"))
    points = ledger.groupBy(F.col("user_nb").alias("id")).agg(F.sum("point_amt").alias("total_points"))
    joined = (
        members.select("id")
        .join(per_member, "id", "left")
        .join(searched, "id", "left")
        .join(looked, "id", "left")
        .join(points, "id", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "id", F.coalesce("events", zero).alias("events"), F.coalesce("logins", zero).alias("logins"),
        F.coalesce("pages", zero).alias("pages"), "first_seen", "last_seen",
        F.coalesce("searches", zero).alias("searches"), F.coalesce("lookups", zero).alias("lookups"), "total_points",
    )


POINTS_PAGES = ("ecopoint", "ecopoint2")


def page_to_award_conversion(events: DataFrame, awards: DataFrame) -> DataFrame:
    """Per day: members who opened a points page, and how many of them earned an award that same day."""
    visitors = (
        events.where(F.col("log_kb").isin(*POINTS_PAGES))
        .select(F.to_date("log_tm").alias("day"), F.col("member_id").alias("user_nb"))
        .distinct()
    )
    earned = awards.select(F.to_date("submitted_at").alias("day"), "user_nb", F.lit(1).alias("_earned")).distinct()
    joined = visitors.join(earned, ["day", "user_nb"], "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("_earned").alias("converted")
    ).withColumn("rate", F.col("converted") / F.col("visitors"))
