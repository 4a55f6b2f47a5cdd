"""A quality classifier: a generalised additive model with pairwise interactions.

Every feature has a table with one number per bin, and so have a few pairs of features. The tables are learned by
boosting: very shallow trees are fitted to one feature after the other, round after round, then to the pairs. A text's
score is the sum of the numbers in its bins, so scoring is a few vectorised look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import WORD, held_out, read_documents, written
from ecoshelf.session import run_dir

TRAINING_ROWS = 50_000  # labelled rows that the tables are fitted on, chosen by a hash of the id
BINS, PAIR_BINS, PAIRS = 48, 12, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
KEEP = 0.7


def features(text: str) -> dict[str, Column]:
    """Numbers that tell running prose from lists, shouting, symbols and repetition."""
    whole = F.coalesce(text, F.lit(""))
    words = F.greatest(F.regexp_count(whole, F.lit(WORD)), F.lit(1))
    share = lambda pattern: F.regexp_count(whole, F.lit(pattern)) / words
    return {
        "length": F.log1p(F.regexp_count(whole, F.lit(WORD))),
        "word_length": F.char_length(whole) / words,
        "bars": share(r"\|"),
        "symbols": share(r"[#*$%&<>]"),
        "shouts": share(r"!!"),
        "capitals": share(r"\p{Lu}{2}"),
        "stutters": share(r"(?<!\S)(\S++)\s\1(?!\S)"),
        "variety": F.size(F.array_distinct(F.split(whole, r"\s+"))) / words,
        "lines": share(r"\n"),
        "stops": share(r"[.,;:]"),
    }


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """One step per bin: the best tree of ``depth`` cuts below each other, from gradient and curvature sums per bin."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(g) > 1:
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([shallow_tree(g[:cut], h[:cut], depth - 1), shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def cross_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best single cut through each of two features, as steps per cell, and its gain."""
    def corners(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        a, b, all_ = low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        inner = low[:-1, :-1]
        return np.stack([inner, a - inner, b - inner, all_ - a - b + inner])

    cg, ch = corners(g), corners(h)
    gains = _gain(cg, ch).sum(axis=0)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    step = cg[:, i, j] / (ch[:, i, j] + 1.0)
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = step
    return out, float(gains[i, j] - _gain(g.sum(), h.sum()))


class AdditiveModel:
    """Lookup tables over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        share = min(max(y.mean(), 0.01), 0.99) if len(y) else 0.5
        self.base = float(np.log(share / (1 - share)))
        marks = np.linspace(0, 1, BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(c, marks)) if len(c) else np.zeros(0) for c in x.T]
        coarse = np.linspace(0, 1, PAIR_BINS + 1)[1:-1]
        self.pair_cuts = [np.unique(np.quantile(c, coarse)) if len(c) else np.zeros(0) for c in x.T]
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if 0 < y.sum() < len(y):
            self._boost(x, y)

    def _boost(self, x: np.ndarray, y: np.ndarray) -> None:
        bins = [np.searchsorted(c, v, "right") for c, v in zip(self.cuts, x.T)]
        score = np.full(len(y), self.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return y - p, p * (1 - p)

        for _ in range(ROUNDS):
            for table, at in zip(self.tables, bins):
                g, h = (np.bincount(at, s, len(table)) for s in slopes())
                step = RATE * shallow_tree(g, h)
                table += step
                score += step[at]
        coarse = [np.searchsorted(c, v, "right") for c, v in zip(self.pair_cuts, x.T)]
        cells, gains = {}, {}
        for a, b in combinations(range(len(bins)), 2):
            shape = len(self.pair_cuts[a]) + 1, len(self.pair_cuts[b]) + 1
            if min(shape) > 1:
                cells[a, b] = coarse[a] * shape[1] + coarse[b], shape
                gains[a, b] = cross_tree(*(np.bincount(cells[a, b][0], s, shape[0] * shape[1]).reshape(shape) for s in slopes()))[1]
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            self.pairs[pair] = np.zeros(cells[pair][1])
        for _ in range(PAIR_ROUNDS):
            for pair, table in self.pairs.items():
                at, shape = cells[pair]
                step = RATE * cross_tree(*(np.bincount(at, s, table.size).reshape(shape) for s in slopes()))[0]
                table += step
                score += step.ravel()[at]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for cuts, table, values in zip(self.cuts, self.tables, x.T):
            total += table[np.searchsorted(cuts, values, "right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_cuts[a], x[:, a], "right"), np.searchsorted(self.pair_cuts[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, work_dir: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs(doc_id, text)``, learned from ``labels(doc_id, quality)``.

    Held-out rows and null labels are not learned from. Null and empty texts are scored like any other. Without labels
    of both kinds all texts get one score. Other columns are ignored.
    """
    named = features("text")
    table = written(docs.select("doc_id", *[c.cast("float").alias(n) for n, c in named.items()]), f"{work_dir}/features")
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    marked = marked.where(~held_out("doc_id", 4))
    share = min(1.0, training_rows / max(marked.count(), 1))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = table.join(marked, "doc_id").orderBy("doc_id").toPandas()
    model = AdditiveModel(sample[list(named)].to_numpy(float), sample["quality"].to_numpy(float))
    names, shared = list(named), docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.score(batch[names].to_numpy(float))})

    return table.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", held_out("doc_id", 4).alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document of ``documents``, learned from ``labels``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_scores(read_documents(spark, tables_dir), labels, run_dir(spark, "document_quality"))
