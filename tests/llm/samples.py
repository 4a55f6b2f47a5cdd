"""Documents tables built from a few rows."""

from __future__ import annotations

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows):
    """``rows`` are (doc_id, text, lang, source)."""
    return spark.createDataFrame([(i, t, la, s, None if t is None else len(t)) for i, t, la, s in rows], DOC_SCHEMA)
