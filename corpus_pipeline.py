"""From raw documents to packed training windows: language, exact and near duplicates, source mix, packing.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the columns of ``documents``; the last
one returns the packed pieces. Between stages the rows are written as Parquet, so a lost executor repeats one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import WORD, written
from ecoshelf.llm.exact_dedup import exact_groups
from ecoshelf.llm.language_id import languages_of
from ecoshelf.llm.mixing import mix
from ecoshelf.llm.near_dedup import near_groups
from ecoshelf.llm.packing import pack
from ecoshelf.session import run_dir


def with_key(docs: DataFrame) -> DataFrame:
    """``row``, all columns of ``docs`` in one, beside ``doc_id``, ``text`` and ``lang``.

    Here ``doc_id`` is a hash of id and text: never null, and different where texts are.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("doc_id"), "text", "lang")


def one_of_each(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame], group: str, last: bool) -> DataFrame:
    """One row of each ``group`` that ``find_groups`` makes: that with the largest doc_id if ``last``, else the smallest.

    A row with a doc_id goes before one without. Rows with the same id and text count once, whatever else they hold.
    """
    rows = with_key(docs).withColumn("id", F.coalesce("row.doc_id", F.lit(0)))
    groups = find_groups(rows.select("doc_id", "text")).select("doc_id", F.col(group).alias("group"))
    named = rows.select("doc_id", "id", F.col("row.doc_id").isNotNull().alias("has_id")).join(groups, "doc_id")
    rank = F.struct("has_id", "id", "doc_id") if last else F.struct(~F.col("has_id"), "id", "doc_id")
    best = (F.max_by if last else F.min_by)(F.struct("doc_id", "id"), rank)
    kept = named.groupBy("group").agg(best.alias("best")).select("best.*")
    return rows.select("row", "doc_id", "id").dropDuplicates(["doc_id", "id"]).join(kept, ["doc_id", "id"], "left_semi").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of every text in ``lang``, and drop texts in none: those that are null, empty or have no letter.

    Repeated rows all stay. Without a single labelled text no language is known, and nothing is kept.
    """
    found = languages_of(with_key(docs), run_dir(spark, "pipeline_language"), keep=("row",))
    return found.where("lang_pred <> 'und'").select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of identical texts."""
    out = run_dir(spark, "pipeline_exact")
    return one_of_each(docs, lambda rows: exact_groups(rows, out), "keep_id", last=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each class of nearly identical texts."""
    out = run_dir(spark, "pipeline_near")
    return one_of_each(docs, lambda rows: near_groups(rows, out), "class_id", last=False)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that every source has its share of the words.

    Texts without words have no share and go. Rows with the same id and text are taken alike.
    """
    rows = with_key(docs)
    sized = docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))
    taken = mix(sized, run_dir(spark, "pipeline_mix")).where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    times = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    copies = rows.select("row", "doc_id").join(taken, "doc_id").withColumn("copy", F.explode(times))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    words = F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    begin = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(begin)
    mixed = copies.select("row", text.alias("text"))
    return mixed.select(F.col("row").withField("text", F.col("text")).withField("n_chars", F.char_length("text").cast("long")).alias("row")).select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training windows; empty texts become a piece of one token, and repeated rows are packed as often."""
    return pack(docs, run_dir(spark, "pipeline_pack"))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from ``documents`` to packed windows."""
    docs, out = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, tables_dir), f"{out}/stage_{i}")
    return docs
