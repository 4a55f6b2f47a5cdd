"""Near duplicates by weighted MinHash over five-word shingles, each counted as often as it occurs.

A shingle that occurs ``w`` times owns the weights from 0 to ``w``, cut into intervals that double in length. Every
interval has a Poisson process whose points carry a time, a weight and a signature slot, all drawn from hashes; a slot
keeps its earliest point below the shingle's weight. Two texts then agree in a slot with the probability of their
weighted Jaccard similarity. Intervals are left as soon as their next point is too late to matter.

Bands of slots deal texts into buckets. In each bucket all texts are compared with one of them, the one that meets most
other texts over all its buckets: the original of many edited copies is more like each of them than they are like each
other. That joins most classes cheaply. Then every pair of a bucket that is still in two classes is compared, in blocks
of texts, so that no pair with a common bucket is left out however many dissimilar texts share it. Texts are compared by
the exact overlap of their shingle multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import WORD, read_documents, written
from ecoshelf.operators.components import connected_components
from ecoshelf.session import run_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 5
SLOTS = BANDS * ROWS
ODD = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 500  # texts that are compared with each other at a time
COMMON_COLUMN = 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the input changes about half of the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, how often) of the different shingles; text ``i`` has the words up to ``ends[i]``.

    A text of fewer than five words is one shingle.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), ends - starts)
    at = np.arange(len(words))
    first = (at + SHINGLE <= ends[text]) | (at == starts[text])
    at, text = at[first], text[first]
    hashed = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = at + k < ends[text]
        word = np.where(inside, words[np.minimum(at + k, max(len(words) - 1, 0))], np.uint64(0))
        hashed = mix(hashed * ODD + word + np.uint64(k + 1))
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    runs = np.flatnonzero(new)
    return text[runs], hashed[runs], np.diff(np.append(runs, len(text)))


def signatures(text: np.ndarray, hashed: np.ndarray, often: np.ndarray, n_texts: int) -> np.ndarray:
    """The earliest time in each of ``SLOTS`` slots for every text."""
    parts = [(text, hashed, often, 0.0, 1.0)]
    low = 1
    while (more := often > low).any():
        parts.append((text[more], hashed[more], often[more], float(low), float(low)))
        low *= 2
    owner = np.concatenate([p[0] for p in parts])
    seed = np.concatenate([mix(p[1] + np.uint64((int(p[3]) + 1) * int(ODD) % 2**64)) for p in parts])
    weight = np.concatenate([p[2] for p in parts])
    start = np.concatenate([np.full(len(p[0]), p[3]) for p in parts])
    length = np.concatenate([np.full(len(p[0]), p[4]) for p in parts])
    time = np.zeros(len(owner))
    best = np.full(n_texts * SLOTS, np.inf)
    while len(owner):
        seed = mix(seed + ODD)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / 2.0**53) / length
        where = mix(seed ^ ODD)
        inside = start + (where >> np.uint64(32)).astype(float) / 2.0**32 * length < weight
        slot = owner * SLOTS + (where & np.uint64(0xFFFFFFFF)).astype(np.int64) % SLOTS
        np.minimum.at(best, slot[inside], time[inside])
        early = time < best.reshape(n_texts, SLOTS).max(axis=1)[owner]
        owner, seed, weight, start, length, time = (x[early] for x in (owner, seed, weight, start, length, time))
    return best.reshape(n_texts, SLOTS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for begin in range(0, whole.num_rows, 1000):
            batch = whole.slice(begin, 1000)
            lists = batch.column("words")
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            words = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            text, hashed, often = shingles(words, ends)
            n = batch.num_rows
            best = signatures(text, hashed, often, n).view(np.uint64).reshape(n, BANDS, ROWS)
            bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                bands = mix(bands * ODD + best[:, :, r])
            has = np.bincount(text, minlength=n) > 0
            # the k-th occurrence of a shingle is an element of its own, so that set overlap is multiset overlap
            again = np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often)
            units = (mix(np.repeat(hashed, often) + again.astype(np.uint64) * ODD) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            n_units = np.bincount(text, weights=often, minlength=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("digest"),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(has * BANDS)), pa.int32()), pa.array(bands[has].view(np.int64).ravel())),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_units)), pa.int32()), pa.array(units)),
            ], names=["doc_id", "digest", "bands", "units"])


def verified(pairs: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs(centre, doc_id)`` whose shingle multisets overlap enough."""
    left = units.select(F.col("doc_id").alias("centre"), F.col("units").alias("_a"))
    right = units.select("doc_id", F.col("units").alias("_b"))
    both = pairs.join(right, "doc_id").join(left, "centre")
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(common >= similarity * (F.size("_a") + F.size("_b") - common)).select("centre", "doc_id")


def crowded(rows: DataFrame) -> DataFrame:
    """``rows(doc_id, key)`` of buckets with several texts, and how many texts each one meets in all its buckets."""
    shared = rows.join(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")
    return shared.groupBy("doc_id").agg(F.sum("n").alias("met"), F.collect_list("key").alias("keys")).select(
        "doc_id", "met", F.explode("keys").alias("key")
    )


def overlaps(group: np.ndarray, sizes: np.ndarray, units: np.ndarray) -> np.ndarray:
    """How many units each two texts of the same ``group`` have in common, above the diagonal."""
    n = len(sizes)
    column = mix(np.repeat(group.view(np.uint64), sizes) * ODD + units.view(np.uint32))
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(np.arange(n), sizes)[order]
    new = np.append(True, column[1:] != column[:-1])[: len(column)]
    number = np.cumsum(new) - 1
    often = np.bincount(number)[number]
    few = (often > 1) & (often <= COMMON_COLUMN)
    rare, text, pairs = number[few], owner[few], [np.zeros(0, np.int64)]
    for apart in range(1, COMMON_COLUMN):
        same = rare[apart:] == rare[:-apart]
        pairs.append(text[:-apart][same] * n + text[apart:][same])
    common = np.bincount(np.concatenate(pairs), minlength=n * n).reshape(n, n).astype(np.float32)
    many = often > COMMON_COLUMN
    wide, text = np.unique(number[many], return_inverse=True)[1], owner[many]
    for begin in range(0, int(wide.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(wide, [begin, begin + 4096]))
        holds = np.zeros((n, 4096), np.float32)
        holds[text[part], wide[part] - begin] = 1
        common += holds @ holds.T
    return np.triu(common, 1)


def _block_links(similarity: float):
    def run(rows: pa.Table) -> pa.Table:
        """Links between similar texts of different classes, each to the first text that it is joined with."""
        rows = rows.combine_chunks()
        key, doc_id, group = (rows.column(c).to_numpy() for c in ("key", "doc_id", "class"))
        lists = rows.column("units").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        common = overlaps(key, sizes, lists.flatten().to_numpy(zero_copy_only=False))
        a, b = np.nonzero((common > 0) & (common >= similarity * (sizes[:, None] + sizes - common)))
        a, b = a[group[a] != group[b]], b[group[a] != group[b]]
        first, before = np.arange(len(key)), None
        while before is None or (first != before).any():
            before = first.copy()
            np.minimum.at(first, b, first[a])
            np.minimum.at(first, a, first[b])
        joined = np.flatnonzero(first != np.arange(len(key)))
        return pa.table({"centre": doc_id[first[joined]], "doc_id": doc_id[joined]})
    return run


def compared(rows: DataFrame, units: DataFrame, work_dir: str, similarity: float) -> DataFrame:
    """``centre, doc_id``: links that join all similar texts of different classes in ``rows(key, doc_id, class)``.

    Small buckets are compared whole, many in a task. A larger one is cut into blocks, and each two blocks are a task of
    their own. A class that fills blocks alone is not compared with itself.
    """
    buckets = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.min("class").alias("_low"), F.max("class").alias("_high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("_texts"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("_texts_too"),
    ).where("_low < _high")
    # buckets of the same texts are compared once
    buckets = written(buckets.groupBy("n", "_texts", "_texts_too").agg(F.min("key").alias("key")).select("key", "n"), f"{work_dir}/mixed")
    in_small = buckets.where(F.col("n") <= BLOCK).agg(F.sum("n")).first()[0] or 0
    small = rows.join(buckets.where(F.col("n") <= BLOCK), "key").select(
        F.pmod(F.xxhash64("key"), F.lit(in_small // BLOCK + 1)).alias("task"), "key", "doc_id", "class"
    )
    large = rows.join(buckets.where(F.col("n") > BLOCK), "key")
    by_class = large.groupBy("key", "class").agg(F.count("*").alias("_size")).where(F.col("_size") > BLOCK)
    large = large.join(by_class, ["key", "class"], "left").withColumn("alone", F.when(F.col("_size").isNotNull(), F.col("class")))
    parts = F.ceil(F.coalesce("_size", "n") / BLOCK)
    large = written(large.select(
        "key", "doc_id", "class", "alone", F.xxhash64("alone", F.pmod(F.xxhash64("doc_id"), parts)).alias("block")
    ), f"{work_dir}/blocks")
    blocks = large.select("key", "block", "alone").distinct()
    other = blocks.select("key", F.col("block").alias("_block"), F.col("alone").alias("_alone"))
    tasks = blocks.join(other, "key").where("block <= _block and (alone is null or _alone is null or alone <> _alone)").select(
        "key", F.xxhash64("key", "block", "_block").alias("task"), F.explode(F.array_distinct(F.array("block", "_block"))).alias("block")
    )
    dealt = small.unionByName(large.join(tasks, ["key", "block"]).select("task", "key", "doc_id", "class"))
    return dealt.join(units, "doc_id").groupBy("task").applyInArrow(_block_links(similarity), "centre long, doc_id long")


def linked_classes(firsts: DataFrame, buckets: DataFrame, units: DataFrame, work_dir: str, similarity: float) -> DataFrame:
    """``link, group_link``: the smallest doc_id of the class of each text in ``firsts(doc_id)``."""
    def joined(links: DataFrame, name: str) -> DataFrame:
        ends = links.select(F.col("doc_id").alias("link"), F.col("centre").alias("product")).unionByName(
            links.select(F.col("centre").alias("link"), F.col("centre").alias("product"))
        )
        found = connected_components(firsts.sparkSession, ends.select("link"), ends, f"{work_dir}/{name}")
        return firsts.join(found, firsts["doc_id"] == found["link"], "left").select(
            F.col("doc_id").alias("link"), F.coalesce("group_link", "doc_id").alias("group_link")
        )

    rows = written(crowded(buckets), f"{work_dir}/buckets")
    # texts that are alone in all their buckets stay behind; the ids are written first, so that Spark knows how few they are
    met = written(rows.select("doc_id").distinct(), f"{work_dir}/met")
    units = written(units.join(met, "doc_id"), f"{work_dir}/units")
    centres = rows.groupBy("key").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("centre"))
    pairs = written(rows.join(centres, "key").where("doc_id <> centre").select("key", "centre", "doc_id"), f"{work_dir}/pairs")
    links = written(verified(pairs.select("centre", "doc_id").distinct(), units, similarity), f"{work_dir}/links")
    classes = joined(links, "classes").select(F.col("link").alias("doc_id"), F.col("group_link").alias("class"))
    # the centres have met all texts of their buckets
    rest = written(pairs.select("key", "doc_id").join(classes, "doc_id"), f"{work_dir}/rest")
    more = written(compared(rest, units, work_dir, similarity), f"{work_dir}/more_links")
    return joined(links.unionByName(more), "all_classes")


def near_groups(docs: DataFrame, work_dir: str, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, kept`` for each row of ``docs(doc_id, text)``; other columns are ignored.

    A class holds texts that are linked by a similarity of at least ``similarity``, directly or through others; its id
    is the smallest doc_id in it, and that row is kept. Identical texts are always in one class, empty and null ones too.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    sketches = written(
        docs.select("doc_id", F.md5(text).alias("digest"), words.alias("words")).mapInArrow(
            _sketch, "doc_id long, digest string, bands array<long>, units array<int>"
        ), f"{work_dir}/sketches",
    )
    copies = written(sketches.groupBy("digest").agg(F.min("doc_id").alias("first_id")), f"{work_dir}/copies")
    firsts = copies.select(F.col("first_id").alias("doc_id"))
    buckets = sketches.select("doc_id", "bands").join(firsts, "doc_id").select("doc_id", F.explode("bands").alias("key"))
    classes = linked_classes(firsts, buckets, sketches.select("doc_id", "units"), work_dir, similarity)
    named = written(
        copies.join(classes, copies["first_id"] == classes["link"]).select("digest", F.col("group_link").alias("class_id")),
        f"{work_dir}/named",
    )
    return sketches.select("doc_id", "digest").join(named, "digest").select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of nearly identical texts in ``documents``, one row per document."""
    return near_groups(read_documents(spark, tables_dir), run_dir(spark, "near_duplicates"))
