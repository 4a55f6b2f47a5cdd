"""Quality rules that look at lines first: cut bad lines, then reject documents that lose too much of their text.

Everything is a chain of column expressions over one row, so a table is cleaned in the scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import WORD, read_documents

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# A line fails if more than this share of its words end in a symbol or in repeated marks, or stand between bars.
MAX_MARKED_WORDS = 0.3
SENTENCE_MARKS = r".,;:!?\u2026\u3002\u3001\uff0c\uff01\uff1f\u060c\u061f\u06d4\u0964\u0e2f"
UNMARKED_WORDS = 10  # a line of so many words without a sentence mark is a list; shorter ones may be headings
# Menus: lines of a few words without a sentence mark, so many in a row, or one line of mostly capitalized words.
ENTRY_WORDS, MENU_LINES = 4, 3
MENU_WORDS, MENU_CAPITALS = 4, 0.7
# Words that give a line away as boilerplate of a page rather than of its text.
BOILERPLATE = (
    "all rights reserved", "terms of use", "privacy policy", "cookie policy", "accept cookies", "enable javascript",
    "sign in", "log in", "subscribe to our newsletter", "click here", "read more", "share on",
)
BOILERPLATE_MAX_WORDS = 12  # longer lines only mention such words
MAX_LOST = 0.5


def _windows(words: str) -> Column:
    """A hash for each run of ``WINDOW`` words; hashes of 64 bits, so equal ones are equal runs for all that matters."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(WINDOW))
    return F.expr(
        f"if(size({words}) >= {WINDOW}, transform(sequence(0, size({words}) - {WINDOW}), i -> xxhash64({run})),"
        " array())"
    )


def with_text_facts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the document rules need: words, their length, symbols, repeated lines and repeated words."""
    blank = F.coalesce(text, F.lit(""))
    facts = docs.withColumn("_text", blank).withColumn("_words", F.regexp_extract_all("_text", F.lit(f"({WORD})"), F.lit(1)))
    facts = facts.withColumn("_runs", _windows("_words"))
    # only texts with a repeated run pay for sorting the runs
    facts = facts.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_runs)) = size(_runs), array(),"
        " array_sort(transform(_runs, (h, i) -> struct(h as h, i as i))))"
    ))
    facts = facts.withColumn("_again", F.expr(
        "array_sort(transform(filter(_sorted, (x, k) ->"
        " (k > 0 and _sorted[greatest(k - 1, 0)].h = x.h)"
        " or (k < size(_sorted) - 1 and _sorted[least(k + 1, size(_sorted) - 1)].h = x.h)), x -> x.i))"
    ))
    facts = facts.withColumn("_full_lines", F.filter(F.split("_text", "\n", -1), lambda x: F.rlike(x, F.lit(WORD))))
    covered = (
        f"aggregate(transform(_again, (p, k) -> if(k < size(_again) - 1,"
        f" least({WINDOW}, _again[least(k + 1, size(_again) - 1)] - p), {WINDOW})), 0L, (a, b) -> a + b)"
    )
    return facts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.regexp_replace("_text", r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": (F.char_length("_text") - F.char_length(F.translate("_text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_full_lines") - F.size(F.array_distinct("_full_lines"))).cast("long"),
        "n_repeat_words": F.expr(covered),
    }).drop("_words", "_runs", "_sorted", "_again", "_full_lines")


def line_passes(line: Column) -> Column:
    """Whether a line by itself reads like text: its symbols and sentence marks, then navigation, then boilerplate."""
    words = F.regexp_count(line, F.lit(WORD))
    marked = F.regexp_count(line, F.lit(r"[#*$%&|<>]+(?=[\x20\x09-\x0D]|$)|[!?]{2,}"))
    unmarked = ~F.rlike(line, F.lit(f"[{SENTENCE_MARKS}]"))
    capitals = F.regexp_count(line, F.lit(r"(?<![^\x20\x09-\x0D])\p{Lu}"))
    menu = (words >= MENU_WORDS) & (capitals >= MENU_CAPITALS * words)
    short_boilerplate = (words <= BOILERPLATE_MAX_WORDS) & F.rlike(F.lower(line), F.lit("|".join(BOILERPLATE)))
    return (marked <= MAX_MARKED_WORDS * words) & ~(unmarked & ((words >= UNMARKED_WORDS) | menu)) & ~short_boilerplate


def in_menu(lines: Column) -> Column:
    """For each of ``lines`` whether it stands in a run of menu entries; blank lines do not end a run."""
    blank, word = r"[\x20\x09-\x0D]", rf"[^\x20\x09-\x0D{SENTENCE_MARKS}]+"
    entry = rf"^{blank}*+{word}(?:{blank}++{word}){{0,{ENTRY_WORDS - 1}}}{blank}*$"
    kinds = F.transform(lines, lambda x: F.when(F.rlike(x, F.lit(entry)), "e").when(F.rlike(x, F.lit(WORD)), "t").otherwise("b"))
    runs = F.regexp_extract_all(F.array_join(kinds, ""), F.lit("e[eb]*|[tb]+"), F.lit(0))
    return F.flatten(F.transform(runs, lambda r: F.array_repeat(
        F.char_length(F.translate(r, "tb", "")) >= MENU_LINES, F.char_length(r)
    )))


def clean_lines(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """Clean ``docs(doc_id, text)`` line by line; one row per row, with the text that is left and a verdict.

    ``base_failed`` marks texts that are very short or mostly repeat themselves. Others are ``kept`` unless the line
    rules cut more than ``max_lost`` of their characters. A null text has no words and fails. An empty line is never
    counted as lost. Other columns are ignored.
    """
    facts = with_text_facts(docs.select("doc_id", "text"))
    split = F.split("_text", "\n", -1)
    outside = F.zip_with(split, in_menu(split), lambda x, menu: F.when(~menu | ~F.rlike(x, F.lit(WORD)), x))
    lines = facts.withColumn("_good", F.filter(outside, lambda x: x.isNotNull() & line_passes(x)))
    cleaned = lines.withColumn("clean_text", F.array_join("_good", "\n"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.char_length("clean_text") / F.greatest(F.char_length("_text"), F.lit(1))
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= 1 - max_lost)).alias("kept"), "clean_text",
    )


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text facts and the verdict of the line rules for every document of ``documents``."""
    return clean_lines(read_documents(spark, tables_dir)).drop("clean_text")
