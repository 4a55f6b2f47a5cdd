"""Language identification with unigram pieces, summed over every segmentation of a word.

Each language gives the pieces of a fixed public vocabulary its own probabilities. A word's probability is the sum over
all ways to cut it into pieces, computed by the forward algorithm; a text is as likely as its words together. The
probabilities are learned by expectation maximisation, with expected piece counts summed by Spark.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import held_out, read_documents, written
from ecoshelf.session import run_dir

LETTERS = re.compile(r"[^\W\d_]+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LONGEST_PIECE = 12  # bytes
SPAN = 40  # longer words are scored in spans of so many bytes, which keeps products above the smallest float
TRAINING_ROWS = 20_000  # labelled documents that the probabilities are fitted on; every document is scored
ROUNDS = 2
SMOOTHING = 0.1
CACHED_WORDS = 300_000
GROUP = 500  # texts whose words are held at once
BYTE_SCALE = 1e4  # every byte counts so many times its probability until the end, which keeps rare words above zero

Pieces = dict[bytes, int]


def read_pieces(path: str) -> Pieces:
    """Pieces of a vocabulary file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return {p: i for i, p in enumerate(p for p in pieces if len(p) <= LONGEST_PIECE)}


def words_of(text: str | None) -> list[str]:
    words = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()  # fractions and the like are no letters


def _spans(word: str) -> list[bytes]:
    data = b" " + word.encode("utf-8", "replace")
    return [data[i : i + SPAN] for i in range(0, len(data), SPAN)]


def forward(spans: list[bytes], pieces: Pieces, probs: np.ndarray, counts: np.ndarray | None = None,
            weights: np.ndarray | None = None) -> np.ndarray:
    """Log probability of each span in each language (columns of ``probs``, whose last row is zero: no such piece).

    With ``counts``, the expected number of uses of every piece is added to it, each span counted ``weights`` times.
    """
    out, by_length = np.zeros((len(spans), probs.shape[1])), defaultdict(list)
    for i, span in enumerate(spans):
        by_length[len(span)].append(i)
    none = len(probs) - 1
    for length, rows in by_length.items():
        group = [spans[i] for i in rows]
        used = {
            (i - k, i): np.fromiter((pieces.get(s[i - k : i], none) for s in group), np.int64, len(group))
            for i in range(1, length + 1) for k in range(1, min(i, LONGEST_PIECE) + 1)
        }
        ahead = np.zeros((length + 1, len(group), probs.shape[1]))
        ahead[0] = 1
        for (start, end), ids in used.items():
            ahead[end] += ahead[start] * probs[ids] * BYTE_SCALE ** (end - start)
        out[rows] = np.log(ahead[length]) - length * np.log(BYTE_SCALE)
        if counts is not None:
            behind = np.zeros_like(ahead)
            behind[length] = weights[rows] / ahead[length]
            for (start, end), ids in reversed(used.items()):
                behind[start] += behind[end] * probs[ids] * BYTE_SCALE ** (end - start)
            for (start, end), ids in used.items():
                np.add.at(counts, ids, ahead[start] * probs[ids] * behind[end] * BYTE_SCALE ** (end - start))
    return out


def learn(docs: DataFrame, work_dir: str, pieces: Pieces, training_rows: int = TRAINING_ROWS):
    """(languages, piece probabilities, log share of each language) from ``docs(doc_id, text, lang)``.

    Fits on the ``training_rows`` labelled rows with the smallest hashes of their ids.
    """
    spark = docs.sparkSession
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    total = max(labelled.count(), 1)
    share = min(1.0, training_rows / total)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    priors = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    languages = sorted(priors)
    if not languages:
        return [], np.zeros((len(pieces) + 1, 0)), np.zeros(0)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch.assign(word=batch["text"].map(words_of))[["lang", "word"]].explode("word").dropna()
            yield words.groupby(["lang", "word"]).size().reset_index(name="n")

    words = sample.select("lang", "text").mapInPandas(count_words, "lang string, word string, n long")
    words = written(words.groupBy("word", "lang").agg(F.sum("n").alias("n")), f"{work_dir}/words")
    probs = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    probs[-1] = 0
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((pieces, probs, languages))

        def expected(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            known, now, names = shared.value
            counts = np.zeros_like(now)
            for batch in batches:
                spans, weights = [], []
                for word, lang, n in zip(batch["word"], batch["lang"], batch["n"]):
                    for span in _spans(word):
                        spans.append(span)
                        weights.append((names.index(lang), n))
                each = np.zeros((len(spans), len(names)))
                if spans:
                    each[np.arange(len(spans)), [w[0] for w in weights]] = [w[1] for w in weights]
                    forward(spans, known, now, counts, each)
            piece, lang = np.nonzero(counts)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": counts[piece, lang]})

        # at most one row per piece and language reaches this process
        sums = words.mapInPandas(expected, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        probs = np.full_like(probs, SMOOTHING)
        probs[sums["piece"].to_numpy(int), sums["lang"].to_numpy(int)] += sums["n"].to_numpy(float)
        probs[-1] = 0
        probs /= probs.sum(axis=0)
    counts = np.array([priors[x] for x in languages], float)
    return languages, probs, np.log(counts / counts.sum())


def identify(docs: DataFrame, model, pieces: Pieces, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` for each row of ``docs``, which needs a column ``text``.

    A null text, and one without a letter, is ``und`` with score 0; so is every text if no labelled row was learned from.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, pieces))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (languages, probs, prior), known = shared.value
        rows: dict[str, int] = {}
        table = np.zeros((0, len(languages)))
        for batch in (whole.slice(i, GROUP) for whole in batches for i in range(0, whole.num_rows, GROUP)):
            texts = [words_of(t) for t in batch.column(0).to_pylist()]
            if len(rows) > CACHED_WORDS:
                rows, table = {}, table[:0]
            new = list({w for words in texts for w in words if w not in rows})
            spans = [(i, s) for i, w in enumerate(new) for s in _spans(w)]
            if spans and languages:
                sums = np.zeros((len(new), len(languages)))
                np.add.at(sums, [i for i, _ in spans], forward([s for _, s in spans], known, probs))
                rows.update(zip(new, range(len(table), len(table) + len(new))))
                table = np.concatenate([table, sums])
            best, scores = [], []
            for words in texts:
                if not words or not languages:
                    best.append("und")
                    scores.append(0.0)
                    continue
                logs = prior + table[[rows[w] for w in words]].sum(axis=0)
                shares = np.exp(logs - logs.max())
                best.append(languages[int(logs.argmax())])
                scores.append(float(shares.max() / shares.sum()))
            yield pa.record_batch([*batch.columns[1:], pa.array(best, pa.string()), pa.array(scores, pa.float64())], names=[*keep, "lang_pred", "score"])

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select("text", *keep).mapInArrow(score, schema)


def languages_of(docs: DataFrame, work_dir: str, vocabulary: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Learn from the labelled rows of ``docs`` that are not held out, then identify every row; the columns ``keep`` stay."""
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    model = learn(docs.where(~held_out("doc_id", 4)), work_dir, pieces)
    found = identify(docs, model, pieces, ("doc_id", *keep))
    return found.select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score", *keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document of ``documents``."""
    return languages_of(read_documents(spark, tables_dir), run_dir(spark, "document_languages"))
