"""The service's activity log lines: parsing into typed events and rendering back.

A line is ten space-separated tokens: ``date time member_id message funcName log_kb member_id age gender region``.
The time drops its fraction when that is zero; missing attributes print as ``None``. Parsing is a chain of column
expressions (``split``, ``rlike``, ``try_cast``), so it runs inside whole-stage code generation for batch and
streaming reads alike; every malformed line keeps a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoshelf.functions.wallclock import to_text

# The two kinds of logged events.
MESSAGES = ("menu_log", "login_log")
LOGIN = "login_log"
NONE_TEXT = "None"

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
INTEGER_TEXT = r"^-?(0|[1-9][0-9]*)$"
# A whole valid line in one pattern: time, member, message, handler, page, the same member again, age, gender,
# region; single spaces between the ten tokens.
LINE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})? "
    r"(-?(?:0|[1-9][0-9]*)) (?:menu_log|login_log) [^ ]* [^ ]* \1 (?:None|-?(?:0|[1-9][0-9]*)) [^ ]* [^ ]*$"
)

EVENT_COLUMNS = (
    "log_id", "received_at", "log_tm", "member_id", "message", "funcName", "log_kb", "age_nb", "gender_kb",
    "region_kb",
)


def _none_to_null(c: Column) -> Column:
    return F.when(c != NONE_TEXT, c)


def token(line: Column, i: int) -> Column:
    """The ``i``-th (0-based) space-separated token of a line known to have ten tokens."""
    return F.substring_index(F.substring_index(line, " ", i + 1), " ", -1)


def line_is_valid(line: Column) -> Column:
    """One pattern match plus three casts: the line shape, a real calendar time, and numbers that fit."""
    time_ok = F.substring_index(line, " ", 2).try_cast("timestamp_ntz").isNotNull()
    member_ok = token(line, 2).try_cast("long").isNotNull()
    age = token(line, 7)
    age_ok = (age == NONE_TEXT) | age.try_cast("int").isNotNull()
    return F.coalesce(line.rlike(LINE_PATTERN) & time_ok & member_ok & age_ok, F.lit(False))


def typed_fields(line: Column) -> list[Column]:
    """The typed event columns of a valid line."""
    age = token(line, 7)
    return [
        F.substring_index(line, " ", 2).try_cast("timestamp_ntz").alias("log_tm"),
        token(line, 2).try_cast("long").alias("member_id"),
        token(line, 3).alias("message"),
        token(line, 4).alias("funcName"),
        token(line, 5).alias("log_kb"),
        F.when(age != NONE_TEXT, age.try_cast("int")).alias("age_nb"),
        _none_to_null(token(line, 8)).alias("gender_kb"),
        _none_to_null(token(line, 9)).alias("region_kb"),
    ]


def valid_events(logs: DataFrame) -> DataFrame:
    """Typed events of the valid lines (every delivery, copies included)."""
    line = F.col("line")
    return logs.where(line_is_valid(line)).select(*logs.columns, *typed_fields(line))


def parse_lines(logs: DataFrame) -> DataFrame:
    """Add the typed event columns and ``reason`` (null for a valid line) to rows holding ``line``.

    Meant for explaining rejects; :func:`valid_events` is the fast path for valid lines.
    """
    staged = logs.withColumn("_t", F.split(F.col("line"), " ", -1))
    t = F.col("_t")
    time_text = F.concat_ws(" ", F.get(t, 0), F.get(t, 1))
    age_text = F.get(t, 7)
    log_tm = F.when(time_text.rlike(TIME_TEXT), time_text.try_cast("timestamp_ntz"))
    member = F.when(F.get(t, 2).rlike(INTEGER_TEXT), F.get(t, 2).try_cast("long"))
    age = F.when(age_text == NONE_TEXT, F.lit(None)).when(age_text.rlike(INTEGER_TEXT), age_text.try_cast("int"))
    reason = (
        F.when(F.col("line").isNull() | (F.size(t) != 10), "field_count")
        .when(log_tm.isNull(), "bad_time")
        .when(member.isNull(), "bad_member_id")
        .when(~F.get(t, 3).isin(*MESSAGES), "bad_message")
        .when(F.get(t, 6) != F.get(t, 2), "member_mismatch")
        .when((age_text != NONE_TEXT) & age.isNull(), "bad_age")
    )
    return staged.select(
        *[c for c in logs.columns],
        log_tm.alias("log_tm"),
        member.alias("member_id"),
        F.get(t, 3).alias("message"),
        F.get(t, 4).alias("funcName"),
        F.get(t, 5).alias("log_kb"),
        age.alias("age_nb"),
        _none_to_null(F.get(t, 8)).alias("gender_kb"),
        _none_to_null(F.get(t, 9)).alias("region_kb"),
        reason.alias("reason"),
    )


def rejected(logs: DataFrame) -> DataFrame:
    """Invalid lines with the first rule they break."""
    invalid = logs.where(~line_is_valid(F.col("line")))
    return parse_lines(invalid).select("log_id", "received_at", "line", F.coalesce("reason", F.lit("other")).alias("reason"))


def first_deliveries(logs: DataFrame) -> DataFrame:
    """One event per distinct valid line: the delivery with the smallest ``log_id`` (and its arrival time).

    Identical lines parse identically, so copies are merged on the raw line first (a minimum aggregate that
    combines in the map tasks) and only the distinct lines are parsed.
    """
    first = logs.groupBy("line").agg(
        F.min(F.struct("log_id", "received_at")).alias("_first"), F.count(F.lit(1)).alias("deliveries")
    )
    line = F.col("line")
    return first.where(line_is_valid(line)).select(
        F.col("_first.log_id").alias("log_id"), F.col("_first.received_at").alias("received_at"),
        *typed_fields(line), "deliveries", "line",
    )


# One logged event as JSON. The key of the gender ends in a blank, as the service writes it.
RECORD_FIELDS = "log_tm string, row_id long, message string, funcName string, log_kb string, age_nb int, `gender_kb ` string, region_kb string"
BROKEN = "_broken"


def parse_records(records: DataFrame) -> DataFrame:
    """Add the typed event columns, ``time_text`` and ``reason`` (null if valid) to rows holding a JSON ``record``."""
    options = {"columnNameOfCorruptRecord": BROKEN}
    read = records.withColumn("_e", F.from_json("record", f"{RECORD_FIELDS}, {BROKEN} string", options))
    e = lambda name: F.col("_e").getField(name)
    log_tm = F.when(e("log_tm").rlike(TIME_TEXT), e("log_tm").try_cast("timestamp_ntz"))
    reason = (
        F.when(F.col("_e").isNull() | e(BROKEN).isNotNull(), "not_an_event")
        .when(log_tm.isNull(), "bad_time")
        .when(e("row_id").isNull(), "bad_member_id")
        .when(~F.coalesce(e("message").isin(*MESSAGES), F.lit(False)), "bad_message")
    )
    return read.select(
        *records.columns, log_tm.alias("log_tm"), e("row_id").alias("member_id"), e("message").alias("message"),
        e("funcName").alias("funcName"), e("log_kb").alias("log_kb"), e("age_nb").alias("age_nb"),
        e("gender_kb ").alias("gender_kb"), e("region_kb").alias("region_kb"), e("log_tm").alias("time_text"),
        reason.alias("reason"),
    )


def first_of_equal(events: DataFrame) -> DataFrame:
    """Of events with the same values, the one with the smallest ``log_id``; combines in the map tasks."""
    values = [c for c in (*EVENT_COLUMNS, "time_text") if c not in ("log_id", "received_at")]
    first = events.groupBy(*values).agg(F.min(F.struct("log_id", "received_at")).alias("_first"))
    return first.select("_first.*", *values)


def first_records(records: DataFrame) -> DataFrame:
    """One event per distinct valid record of ``log_id, received_at, record``, with the text of its time."""
    return first_of_equal(parse_records(records).where("reason is null"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that hold no valid event, with the first rule they break."""
    return parse_records(records).where("reason is not null").select("log_id", "received_at", "record", "reason")


def format_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` unless the fraction is zero."""
    text = to_text(ts)
    return F.when(F.length(text) == 19, text).otherwise(F.rpad(text, 26, "0"))


def format_line(events: DataFrame) -> Column:
    """The log line of an event: time, member, message, handler, page, member again, age, gender, region."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(NONE_TEXT))

    return F.concat_ws(
        " ", format_time(F.col("log_tm")), text("member_id"), text("message"), text("funcName"), text("log_kb"),
        text("member_id"), text("age_nb"), text("gender_kb"), text("region_kb"),
    )


def read_log_lines(spark, path: str, streaming: bool = False) -> DataFrame:
    """Shipped log files as rows of ``line`` (text, one line per row), as a batch or a stream.

    Files carry no ids or arrival times, so ``log_id`` is null and ``received_at`` is the file's modification
    time; parse them with :func:`valid_events` or :func:`first_deliveries`, which only need ``line``.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.format("text").load(path).select(
        F.lit(None).cast("long").alias("log_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("line"),
    )
    return lines
