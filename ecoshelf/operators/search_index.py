"""The search index of the catalog, and the best rows for sets of search terms.

Rows with the same title, or the same volume, score alike in that field. So each distinct text is indexed and scored once,
and only the first rows that have it can become hits. The weights of a term lie in levels. How many rows each level holds
gives a lower bound for the k-th best score of a search, and levels from which no text can reach that bound are never
read. The hits are the same as if every row had been scored.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoshelf.functions.text import tokens
from ecoshelf.operators.joins import spread
from ecoshelf.session import read_if_written

FIELDS = ("title", "volume")
K1 = 1.2
B = 0.75
TOP_K = 30
SCORE_DIGITS = 6
LEVELS_PER_POINT = 10
CANDIDATES_PER_TASK = 500_000  # that a task finds, and that a task scores, about
CANDIDATES_PER_BLOCK = 10_000  # of one field of a search, which are scored and first ranked in the same task


class SearchIndex(NamedTuple):
    """The written tables of an index that serves the best ``k`` rows or fewer.

    ``text`` names a text of a field by the first ``doc`` that has it, so texts are in the order of their rows.
    """

    docs: DataFrame  # doc, title, volume, id: doc increases in (title, volume) order
    rows: DataFrame  # field, text, first: the first k rows of each text
    postings: DataFrame  # field, term, level, text, w: the term's BM25 weight in the text
    levels: DataFrame  # field, term, level, top: the largest weight in each level that has any
    terms: DataFrame  # field, term, top, reached: the largest weight of all, and one that at least k rows reach


def catalog_documents(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``doc``, a numeric id increasing in (title, volume) order.

    Ids come from a range-partitioned sort, so they are assigned in parallel; equal ids order equal to the rows'
    (title, volume), which lets ranking break ties on one number. Write the result before using it twice.
    """
    return catalog.select("title", "volume", "id").orderBy("title", "volume").withColumn(
        "doc", F.monotonically_increasing_id()
    )


def field_lengths(catalog: DataFrame, fields=FIELDS) -> DataFrame:
    """Rows and mean token count per field over the whole catalog (token-less rows count 0)."""
    parts = [catalog.select(F.lit(f).alias("field"), F.size(tokens(F.col(f))).alias("len")) for f in fields]
    return reduce(DataFrame.unionByName, parts).groupBy("field").agg(
        F.count(F.lit(1)).alias("docs"), F.avg("len").alias("avg_len")
    )


def weighted_texts(docs: DataFrame) -> DataFrame:
    """``field, term, text, n, w``: each term's BM25 weight in each distinct text, and how many rows have the text."""
    texts = reduce(DataFrame.unionByName, [
        docs.where(F.col(f).isNotNull()).groupBy(F.col(f).alias("value"))
        .agg(F.min("doc").alias("text"), F.count(F.lit(1)).alias("n")).withColumn("field", F.lit(f))
        for f in FIELDS
    ])
    found = texts.withColumn("tokens", tokens(F.col("value"))).select(
        "field", "text", "n", F.size("tokens").alias("len"), F.explode("tokens").alias("term")
    ).groupBy("field", "term", "text", "n", "len").agg(F.count(F.lit(1)).alias("tf"))
    spread_of = found.groupBy("field", "term").agg(F.sum("n").alias("df"))
    rarity = F.log(1 + (F.col("docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    often = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("len") / F.col("avg_len")))
    return found.join(spread_of, ["field", "term"]).join(F.broadcast(field_lengths(docs)), "field").select(
        "field", "term", "text", "n", (rarity * often).alias("w")
    )


def write_index(spark: SparkSession, catalog: DataFrame, path: str, k: int = TOP_K) -> SearchIndex:
    """Index ``catalog`` (``title, volume, id``) for the best ``k`` rows, in tables below ``path``."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    docs = stored(catalog_documents(catalog), "docs")
    first = []
    for f in FIELDS:
        place = F.row_number().over(Window.partitionBy(f).orderBy("doc"))
        kept = docs.where(F.col(f).isNotNull()).select(f, "doc").withColumn("place", place).where(F.col("place") <= k)
        first.append(kept.groupBy(f).agg(F.array_sort(F.collect_list("doc")).alias("first"))
                     .select(F.lit(f).alias("field"), F.col("first")[0].alias("text"), "first"))
    rows = stored(reduce(DataFrame.unionByName, first), "rows")
    weighted = weighted_texts(docs).withColumn("level", F.floor(F.col("w") * LEVELS_PER_POINT).cast("int"))
    weighted = stored(weighted, "postings")
    levels = stored(
        weighted.groupBy("field", "term", "level").agg(F.sum("n").alias("n"), F.min("w").alias("low"), F.max("w").alias("top")),
        "levels",
    )
    down = Window.partitionBy("field", "term").orderBy(F.desc("level"))
    enough = F.when(F.sum("n").over(down) >= k, F.col("low"))
    terms = levels.withColumn("enough", enough).groupBy("field", "term").agg(
        F.max("top").alias("top"), F.coalesce(F.max("enough"), F.lit(0.0)).alias("reached")
    )
    return SearchIndex(docs, rows, weighted, levels, stored(terms, "terms"))


def read_index(spark: SparkSession, path: str) -> SearchIndex | None:
    """The index below ``path``, or ``None`` if it was never finished."""
    if read_if_written(spark, f"{path}/terms") is None:
        return None
    return SearchIndex(*(spark.read.parquet(f"{path}/{name}") for name in SearchIndex._fields))


def reachable_levels(term_sets: DataFrame, index: SearchIndex) -> DataFrame:
    """``qkey, field, term, level, held, goal``: the levels whose texts may be among the best rows of a term set, and their rows.

    The best rows all score ``goal`` or more. A text that does has, for each of its terms, at least the weight that is missing
    when all other terms add their largest one.
    """
    wanted = term_sets.select("qkey", F.explode("terms").alias("term")).distinct().join(index.terms, "term")
    slack = 10 ** -(SCORE_DIGITS - 1)  # scores that are equal once rounded stay together
    goal = F.max("reached").over(Window.partitionBy("qkey")) - slack
    others = F.sum("top").over(Window.partitionBy("qkey", "field")) - F.col("top")
    needed = wanted.select("qkey", "field", "term", goal.alias("goal"), (goal - others).alias("least"))
    return needed.join(index.levels, ["field", "term"]).where(F.col("top") >= F.col("least")).select(
        "qkey", "field", "term", "level", F.col("n").alias("held"), "goal"
    )


def scored_texts(levels: DataFrame, index: SearchIndex, parts: int) -> DataFrame:
    """``qkey, field, text, n, score`` of the texts in ``levels`` that reach the goal of their search; others are never ranked.

    Each search is dealt out in blocks of its texts. Most searches have one, so the task that scores it can keep just the best;
    searches with very many candidates still go to many tasks. Small tables of terms can lead to very many candidates, so the
    join that finds them is spread by their number too.
    """
    held = F.sum("held").over(Window.partitionBy("qkey", "field"))
    sized = levels.withColumn("blocks", F.ceil(held / CANDIDATES_PER_BLOCK))
    by_level = ["field", "term", "level"]
    hits = spread(index.postings).repartition(parts, *by_level).join(sized.repartition(parts, *by_level), by_level).select(
        "qkey", "field", F.pmod(F.xxhash64("text"), "blocks").alias("block"), "text", "w", "n", "goal"
    )
    return hits.repartition(parts, "qkey", "field", "block").groupBy("qkey", "field", "block", "text").agg(
        F.max("n").alias("n"), F.sum("w").alias("score"), F.max("goal").alias("goal")
    ).where(F.col("score") >= F.col("goal")).drop("goal", "block")


def top_hits(scored: DataFrame, keys: list[str], row: str, k: int) -> DataFrame:
    """The ``k`` best per ``keys`` by rounded score, ties by ``row``; trimmed before shuffles."""
    w = Window.partitionBy(*keys).orderBy(F.round("score", SCORE_DIGITS).desc(), row)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def needed_texts(texts: DataFrame, k: int) -> DataFrame:
    """Of the best ``texts`` of a search in each field, those that fewer than ``k`` rows (``n`` of each text) surely come before."""
    texts = texts.withColumn("shown", F.round("score", SCORE_DIGITS))
    so_far = F.sum("n").over(Window.partitionBy("qkey", "field").orderBy(F.desc("shown")))  # equal scores are all in it
    return texts.withColumn("ahead", so_far - F.sum("n").over(Window.partitionBy("qkey", "field", "shown"))).where(F.col("ahead") < k)


def best_rows(term_sets: DataFrame, index: SearchIndex, k: int = TOP_K) -> DataFrame:
    """``qkey, doc, score, rank``: the ``k`` best rows of each term set (``qkey, terms``); a row counts its better field.

    Few levels can hold many candidates, so these are counted first and dealt out by their number.
    """
    levels = reachable_levels(term_sets, index)
    held = levels.agg(F.sum("held")).first()[0] or 0
    parts = max(levels.sparkSession.sparkContext.defaultParallelism, held // CANDIDATES_PER_TASK + 1)
    texts = needed_texts(top_hits(scored_texts(levels, index, parts), ["qkey", "field"], "text", k), k)
    rows = texts.join(index.rows, ["field", "text"]).select("qkey", "score", F.explode("first").alias("doc"))
    return top_hits(rows.repartition(parts, "qkey").groupBy("qkey", "doc").agg(F.max("score").alias("score")), ["qkey"], "doc", k)
