"""URL filters: allow and block rules, and exact membership of a block list through a cascade of Bloom filters.

A single Bloom filter of the listed keys also lets through some keys that are not listed. As all keys that will ever be
asked for are known - they are the corpus's own - the next filter holds exactly those false positives, the one after it
the listed keys which that filter lets through, and so on until no key is misjudged. A lookup walks down the filters
while they match; the parity of the depth is the exact answer, with no join.

Keys are dealt to shards by hash, so that one shard's filters stay below a fixed size however many keys there are. The
filters of one shard travel to the tasks as scalar subqueries; a table is judged shard by shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import written
from ecoshelf.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY = 10
HASHES = 3
SHARD_KEYS = 2_000_000  # at most about 2.5 MB for a shard's first filter

# (verdict, host and its subdomains, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_host(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: str, path: str, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit("." + domain))) & F.startswith(
            F.col(path), F.lit(prefix)
        )
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(
            found
        )
    return found


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


class Cascade:
    """Exact membership of listed keys, for every key of a known universe."""

    def __init__(self, work_dir: str, shards: int):
        self.work_dir, self.shards = work_dir, shards
        self.levels: list[tuple[DataFrame, int]] = []

    def shard(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit("shard")), F.lit(self.shards))

    def add(self, keys: DataFrame, most_in_shard: int) -> None:
        """One more filter, for ``keys(key, shard)``: 64-bit words of each shard, those without a key being zero."""
        level, bits = len(self.levels), 64 * (most_in_shard * BITS_PER_KEY // 64 + 1)
        at = keys.select("shard", F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at"))
        words = at.groupBy("shard", F.floor(F.col("at") / 64).alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")
        )
        self.levels.append((written(words, f"{self.work_dir}/filter_{level}"), bits))

    def matches(self, level: int, shard: int, key: Column) -> Column:
        words, bits = self.levels[level]
        all_words = words.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        packed = (
            words.where(F.col("shard") == shard).select("word", "bits").unionByName(all_words)
            .groupBy("word").agg(F.bit_or("bits").alias("bits"))
            .agg(F.expr("transform(array_sort(collect_list(struct(word, bits))), w -> w.bits)").alias("words"))
        ).scalar()
        tests = [
            F.bit_get(F.get(packed, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
            for p in _positions(key, level, bits)
        ]
        return reduce(Column.__and__, tests)

    def contains(self, shard: int, key: Column, depth: int | None = None) -> Column:
        """Whether ``key``, of this shard, is listed: it is if the last filter in an unbroken row of matches is an even one."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels) if depth is None else depth)):
            answer = F.when(self.matches(level, shard, key), ~answer).otherwise(False)
        return answer

    def mark(self, df: DataFrame, key: Column, out: str) -> DataFrame:
        """``df`` with the boolean column ``out``, judged shard by shard."""
        if not self.levels:
            return df.withColumn(out, F.lit(False))
        parts = [
            (df if self.shards == 1 else df.where(self.shard(key) == s)).withColumn(out, self.contains(s, key))
            for s in range(self.shards)
        ]
        return reduce(DataFrame.unionAll, parts)


def build_cascade(universe: DataFrame, work_dir: str, shard_keys: int = SHARD_KEYS) -> Cascade:
    """The filters for ``universe(key, listed)``: every key that will be asked for, once, and whether it is listed."""
    listed = universe.where("listed").count()
    cascade = Cascade(work_dir, max(1, -(-listed // shard_keys)))
    keys = written(universe.withColumn("shard", cascade.shard(F.col("key"))), f"{work_dir}/keys_0")
    inside, outside = keys.where("listed"), keys.where("not listed")
    while most := inside.groupBy("shard").count().agg(F.max("count")).first()[0]:
        cascade.add(inside, most)
        level = len(cascade.levels) - 1
        passing = reduce(
            DataFrame.unionAll,
            [outside.where((F.col("shard") == s) & cascade.matches(level, s, F.col("key"))) for s in range(cascade.shards)],
        )
        inside, outside = written(passing, f"{work_dir}/keys_{level + 1}"), inside
    return cascade


def judge_urls(
    pages: DataFrame, work_dir: str, rules: Sequence[tuple[str, str, str]] = RULES, shard_keys: int = SHARD_KEYS
) -> DataFrame:
    """Host, path, rule and verdict for each row of ``pages(page_id, url)``.

    The block list is made of the keys which the rules block; a url that no rule fits is not on it, so it is allowed. A
    key is the host with as much of the path as the longest rule looks at, which is all that the rules can tell apart.
    A null url, or one without ``://``, has an empty host and path and is allowed. Repeated rows are judged alike.
    """
    looks_at = max([len(prefix) for _, _, prefix in rules], default=0)
    parsed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    key = F.concat_ws(" ", "host", F.substring("path", 1, looks_at))
    parsed = parsed.withColumn("key", key)
    blocked = F.coalesce(longest_rule("host", "path", rules)["verdict"] == "block", F.lit(False))
    universe = parsed.groupBy("key").agg(F.max(blocked).alias("listed"))
    cascade = build_cascade(written(universe, f"{work_dir}/universe"), work_dir, shard_keys)
    return cascade.mark(parsed, F.col("key"), "listed").select(
        "page_id", "host", "path", longest_rule("host", "path", rules)["rule"].alias("rule"),
        F.when(F.col("listed"), "block").otherwise("allow").alias("verdict"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of ``pages`` by its url."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), run_dir(spark, "url_verdicts"))
