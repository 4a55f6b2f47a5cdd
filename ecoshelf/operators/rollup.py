"""Activity figures for weeks and months from stored daily summaries, for every combination of the dashboard's filters.

Distinct members of days cannot be added up, so each summary holds a sketch of its members. Sketches merge over days and
groups alike: a month is answered from its days, however long the log is, and a new day touches no earlier one.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = ("log_kb", "gender_kb", "age_band", "region_kb")
# Sketches of 2**16 registers err by about 0.3 % (one standard error) and count up to some thousand members almost exactly.
SKETCH_BITS = 16


def add_days(events: DataFrame, path: str) -> None:
    """Store the summaries of all days in ``events``, which holds whole days; a day that was stored before is replaced."""
    age_band = (F.floor(F.col("age_nb") / 10) * 10).cast("int")
    daily = events.groupBy(F.to_date("log_tm").alias("day"), "log_kb", "gender_kb", age_band.alias("age_band"), "region_kb").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("member_id", SKETCH_BITS).alias("members")
    )
    daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "log_kb string, gender_kb string, age_band int, region_kb string, events long, members binary, day date"
    ).parquet(path)


def rollup(daily: DataFrame) -> DataFrame:
    """Events and estimated members per week and month for each subset of ``FILTERS``, from daily summaries alone.

    Days are merged first, so that only one row per period and group is spread over the sixteen subsets.
    """
    week = F.struct(F.lit("week").alias("grain"), F.date_sub(F.next_day("day", "Mon"), 7).alias("period_start"))
    month = F.struct(F.lit("month").alias("grain"), F.trunc("day", "month").alias("period_start"))
    merged = [F.sum("events").alias("events"), F.hll_union_agg("members").alias("members")]
    periods = daily.select("*", F.explode(F.array(week, month)).alias("p")).select("p.*", *FILTERS, "events", "members")
    periods = periods.groupBy("grain", "period_start", *FILTERS).agg(*merged)
    subsets = chain.from_iterable(combinations(FILTERS, n) for n in range(len(FILTERS) + 1))
    fixed = ("grain", "period_start")
    kept = F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in FILTERS))
    found = periods.groupingSets([[*fixed, *names] for names in subsets], *fixed, *FILTERS).agg(*merged, kept.alias("dims"))
    return found.select(*fixed, "dims", *FILTERS, "events", F.hll_sketch_estimate("members").alias("members"))
