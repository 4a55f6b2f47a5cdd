"""Fixed phrases: runs of words that stand together more often than their parts alone would make them.

Runs of one word, two words and so on are counted level by level, each level into a table. A run can only be frequent if
the two shorter runs in it are, so every level counts only runs whose parts passed the one before. The scores then come
from sorted count streams: candidates in the order of their first words merge with the counts of those words, in the order
of their last words with the counts of those, and longer candidates with the shorter ones that they contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoshelf.llm.common import read_documents, written
from ecoshelf.session import run_dir

# Bytes as they are counted: A-Z in lower case, and every mark or line end that closes a piece as a full stop.
FOLDED = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
BLOCK = 2 << 20  # bytes of text that are counted together; longer texts are cut where a piece ends
TABLE_BITS = 26  # size of the table of frequent runs, 8 MB; when it fills up, more rare runs are counted for nothing


def blocks(text: bytes) -> Iterator[bytes]:
    """A folded text in parts of about ``BLOCK`` bytes, cut only between pieces."""
    start = 0
    while len(text) - start > BLOCK:
        cut = text.find(b".", start + BLOCK)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Folded texts of one language, joined into blocks."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in (batch.slice(start, 200) for batch in batches for start in range(0, batch.num_rows, 200)):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            for part in blocks(text.translate(FOLDED)):
                waiting.setdefault(lang, []).append(part)
                size += len(part)
                if size > BLOCK:
                    yield from ((known, b".".join(parts)) for known, parts in waiting.items())
                    waiting, size = {}, 0
    yield from ((known, b".".join(parts)) for known, parts in waiting.items())


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


def run_hashes(lang: str, hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, from the hashes of the words in order."""
    count = max(len(hashes) - length + 1, 0)
    run = np.full(count, xxhash.xxh3_64_intdigest(lang.encode()), np.uint64)
    for i in range(length):
        run = (run ^ (run >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    return run


def table_places(run: np.ndarray) -> list[np.ndarray]:
    """Two bits of the table for each hash."""
    return [(run * np.uint64(odd)) >> np.uint64(64 - TABLE_BITS) for odd in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def frequent_table(counts: DataFrame, length: int) -> np.ndarray:
    """A bit table of fixed size in which every run of ``counts`` is marked; a few others may seem to be."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [run_hashes(lang, word_hashes(phrase.encode().split(b" ")), length)
                    for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())]
            places = np.unique(np.concatenate([*table_places(np.concatenate(runs))])).astype(np.int64) if runs else np.empty(0, np.int64)
            yield pa.record_batch({"slot": places >> 6, "bits": np.int64(1) << (places & 63)})

    slots = counts.mapInArrow(mark, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return table


def count_runs(texts: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """``lang, phrase, n`` for the runs of ``length`` words whose two shorter runs are marked in ``frequent``."""
    shared = None if frequent is None else texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in by_language(batches):
            padded = pa.array([b" . " + text.replace(b".", b" . ") + b" . "], pa.binary()).cast(pa.string())
            tokens = pc.ascii_split_whitespace(padded).flatten()[1:-1].dictionary_encode()
            ids, words = tokens.indices.to_numpy().astype(np.int64), tokens.dictionary  # 0 is the stop between pieces
            at = np.arange(max(len(ids) - length + 1, 0))
            inside = np.ones(len(at), bool)
            for i in range(length):
                inside &= ids[i : i + len(at)] > 0
            if shared is not None:
                run = run_hashes(lang, word_hashes(words.cast(pa.binary()).to_pylist())[ids], length - 1)
                known = np.ones(len(run), bool)
                for place in table_places(run):
                    known &= (shared.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)).astype(np.int64)) & 1 > 0
                inside &= known[:-1] & known[1:]
            at = at[inside]
            code, heads = ids[at], []
            for i in range(1, length):
                if i > 1:
                    head, code = np.unique(code, return_inverse=True)
                    heads.append(head)
                code = code * len(words) + ids[at + i]
            code, n = np.unique(code, return_counts=True)
            columns = []
            for i in range(1, length):
                columns.insert(0, words.take(pa.array(code % len(words))))
                code = code // len(words)
                code = heads.pop()[code] if heads else code
            phrases = pc.binary_join_element_wise(words.take(pa.array(code)), *columns, " ")
            for start in range(0, len(n), 50_000):
                part = slice(start, start + 50_000)
                yield pa.record_batch({"lang": pa.array([lang] * len(n[part]), pa.string()), "phrase": phrases[part], "n": n[part]})

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _run(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate with its weakest cut: ``a`` for the whole, ``l`` and ``r`` for its parts, ``k`` words on the left.

    Scores are whole numbers worked out in 38 digits, exact for counts below 10**15.
    """
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _run(words, F.lit(1), F.col("k")), "rest": _run(words, F.col("k") + 1, F.size(words))})
    by_first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    by_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    merged = cuts.hint("merge").join(by_first, ["lang", "first"]).hint("merge").join(by_rest, ["lang", "rest"])
    wide = lambda name: f"cast({name} as decimal(15, 0))"
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    best = merged.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.*")


def collocations(docs: DataFrame, work_dir: str, longest: int = 3, least: int = 10, top: int = 2000, part_of_longer: int = 50) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of every language, from ``lang`` and ``text`` of ``docs``.

    A phrase has to occur ``least`` times. It is left out if one longer phrase around it makes up ``part_of_longer`` % of
    its occurrences. Texts that are null or empty have no words; those without a language count as ``und``. Repeated
    rows count as often as they occur, equal scores rank by count and then by phrase, and an empty table gives no rows.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    single = written(count_runs(texts, 1, None), f"{work_dir}/runs_1")
    levels = [single.where(F.col("n") >= least)]
    for length in range(2, longest + 1):
        runs = count_runs(texts, length, frequent_table(levels[-1], length - 1)).where(F.col("n") >= least)
        levels.append(written(runs, f"{work_dir}/runs_{length}"))
    counts, candidates = levels[0], levels[1]
    for level in levels[1:]:
        counts = counts.union(level)
    for level in levels[2:]:
        candidates = candidates.union(level)

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size(words) - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda start: _run(words, start, length)),
    ))
    longer = candidates.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    scored = score_phrases(counts, candidates).hint("merge").join(longer, ["lang", "phrase"], "left")
    own = scored.where(F.expr(f"longer is null or 100 * longer < {part_of_longer} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = single.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of every language in ``documents``."""
    return collocations(read_documents(spark, tables_dir), run_dir(spark, "phrases"))
