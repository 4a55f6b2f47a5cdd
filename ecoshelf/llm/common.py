"""What the text jobs share: reading the corpus, words, held-out rows and tables written between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space is the blank and the control characters from tab to carriage return; a word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(doc_id: str | Column, parts: int) -> Column:
    """True for the part of the corpus that no model learns from: one of ``parts`` by a checksum of the id."""
    ident = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(ident.cast("string").cast("binary")) % parts == 2, F.lit(False))


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps never compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
