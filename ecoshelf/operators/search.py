"""Keyword search over the catalog as a batch job, the catalog's term table and reports on what people search.

Logged queries are first collapsed to their distinct term sets (a few keywords dominate the log), answered once per set
from the search index, and only then joined back to the individual queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoshelf.functions.text import normalized_keyword, query_terms, tokens
from ecoshelf.operators.search_index import FIELDS, TOP_K, SearchIndex, best_rows, field_lengths


def postings(docs: DataFrame, fields=FIELDS) -> DataFrame:
    """One row per (field, term, doc) with the term's count and the field's token count."""
    parts = []
    for f in fields:
        toks = tokens(F.col(f))
        exploded = docs.select(
            "doc", F.lit(f).alias("field"), F.size(toks).alias("len"), F.explode(toks).alias("term")
        )
        parts.append(exploded.groupBy("field", "term", "doc", "len").agg(F.count(F.lit(1)).alias("tf")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_doc(catalog: DataFrame) -> DataFrame:
    return catalog if "doc" in catalog.columns else catalog.withColumn("doc", F.monotonically_increasing_id())


def term_statistics(catalog: DataFrame, fields=FIELDS) -> DataFrame:
    """Per (field, term): document frequency, total term frequency, catalog rows and mean field length."""
    per_term = postings(_with_doc(catalog), fields).groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("tf")
    )
    return per_term.join(F.broadcast(field_lengths(catalog, fields)), "field").select(
        "field", "term", "df", "tf", "docs", "avg_len"
    )


def split_queries(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries with their term set key, and the refused ones (null or token-less keywords)."""
    keyed = queries.withColumn("terms", query_terms(F.col("keyword")))
    accepted = keyed.where(F.size("terms") > 0).withColumn("qkey", F.to_json("terms"))
    refused = keyed.where(F.size("terms") == 0).select("query_id", "keyword", F.lit("no_terms").alias("reason"))
    return accepted, refused


def search_catalog(queries: DataFrame, index: SearchIndex, k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """The best ``k`` catalog rows of every accepted query, and the refused queries.

    Catalog columns are fetched only for the final top ``k`` rows.
    """
    accepted, refused = split_queries(queries)
    best = best_rows(accepted.select("qkey", "terms").dropDuplicates(["qkey"]), index, k)
    named = best.join(index.docs.select("doc", "title", "volume", "id"), "doc")
    hits = accepted.select("query_id", "qkey").join(named, "qkey").select(
        "query_id", F.col("rank").cast("int"), "title", "volume", "id", "score"
    )
    return hits, refused


def zero_hit_keywords(queries: DataFrame, catalog: DataFrame, fields=FIELDS) -> DataFrame:
    """Stored keywords with tokens that match no catalog row, with their volume and users."""
    vocabulary = postings(_with_doc(catalog), fields).select("term").distinct()
    keyed = queries.withColumn("_terms", query_terms(F.col("keyword"))).where(F.size("_terms") > 0)
    per_keyword = keyed.groupBy("keyword").agg(
        F.first("_terms").alias("_terms"), F.count(F.lit(1)).alias("queries"),
        F.countDistinct("user_nb").alias("users"), F.max("asked_at").alias("last_asked"),
    )
    terms = per_keyword.select("keyword", F.explode("_terms").alias("term"))
    matched = terms.join(vocabulary, "term", "left_semi").select("keyword").distinct()
    return per_keyword.join(matched, "keyword", "left_anti").select("keyword", "queries", "users", "last_asked")


def term_gaps(queries: DataFrame, catalog: DataFrame, fields=FIELDS) -> DataFrame:
    """Searched terms that occur in no catalog field: searches holding them, users, keywords, last search time."""
    vocabulary = postings(_with_doc(catalog), fields).select("term").distinct()
    terms = queries.select(
        "keyword", "user_nb", "asked_at", F.explode(F.array_distinct(tokens(F.col("keyword")))).alias("term")
    )
    missing = terms.join(vocabulary, "term", "left_anti")
    return missing.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user_nb").alias("users"),
        F.countDistinct("keyword").alias("keywords"), F.max("asked_at").alias("last_asked"),
    )


def counted_keywords(queries: DataFrame) -> DataFrame:
    normalized = queries.withColumn("keyword", normalized_keyword(F.col("keyword")))
    return normalized.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))


def keyword_daily_counts(queries: DataFrame) -> DataFrame:
    """Searches and users per (day, normalised keyword), with the keyword's share of the day's searches."""
    counted = counted_keywords(queries).withColumn("day", F.to_date("asked_at"))
    per_keyword = counted.groupBy("day", "keyword").agg(
        F.count(F.lit(1)).alias("queries"), F.countDistinct("user_nb").alias("users")
    )
    per_day = counted.groupBy("day").agg(F.count(F.lit(1)).alias("_day_total"))
    return per_keyword.join(per_day, "day").select(
        "day", "keyword", "queries", "users", (F.col("queries") / F.col("_day_total")).alias("share")
    )


def top_keywords(queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched normalised keywords.

    Counts are exact (partial aggregation per task, then one row per keyword), which meets any error bound an
    estimate would; the top ``k`` are taken without a global sort.
    """
    counts = counted_keywords(queries).groupBy("keyword").agg(F.count(F.lit(1)).alias("est_queries"))
    top = counts.orderBy(F.col("est_queries").desc(), F.col("keyword")).limit(k)
    w = Window.orderBy(F.col("est_queries").desc(), F.col("keyword"))
    return top.select("keyword", F.row_number().over(w).cast("int").alias("rank"), "est_queries")
