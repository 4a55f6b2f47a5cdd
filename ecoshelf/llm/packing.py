"""Packing documents into training windows, each filled with texts that resemble its first one.

Documents are tokenized and dealt into shards of about two million tokens, similar ones next to each other. A task
builds the BM25 inverted index of one shard. A seed document opens a window; the best unused neighbours that the index
returns for it follow until the window is full. The document that crosses the end is cut there and, as the seed of the
next window, goes on in it. What is left at the end of a shard goes into windows of the next smaller powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import read_documents, written
from ecoshelf.session import run_dir

WINDOW = 4096
END_ID = 2
SHARD_TOKENS = 2_000_000
K1, B = 1.2, 0.75
CACHED_WORDS = 400_000
MARKS = b".,;:!?"
VOCABULARY = "word_bpe_49k.json"

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordEncoder:
    """Token ids of texts as 16-bit numbers. The vocabulary never joins words, so each different word is encoded once.

    When ``CACHED_WORDS`` new words have come in, those not met since the last time are forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Make all ``words`` known. A mark after an ASCII letter or digit is a token of its own, whatever comes before it."""
        known, older = self.known, self.older
        met = words & older.keys()
        known.update(zip(met, map(older.__getitem__, met)))
        parts = {w: (w[:-1].lower(), w[-1:]) for w in words - met if w[-1:] in MARKS and w[-2:-1].isalnum()}
        simple = (words - met - parts.keys()) | {part for pair in parts.values() for part in pair}
        new = list(simple - known.keys())
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u2").tobytes()
        for word, (stem, mark) in parts.items():
            known[word] = known[stem] + known[mark]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        self._learn({w for words in split for w in words if w not in self.known})
        end = np.array([END_ID], "<u2").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) + end for words in split]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which serves one task after the other."""
    return WordEncoder(path)


def _tokenized(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        for whole in batches:
            for begin in range(0, len(whole), 1000):
                batch = whole.iloc[begin : begin + 1000]
                ids = encoder.encode(list(batch["text"]))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy(), "ids": ids, "near": [_near(np.frombuffer(x, "<u2")) for x in ids],
                })
    return run


def _near(ids: np.ndarray) -> int:
    """The smallest hash of three tokens in a row: texts with much in common often share it."""
    wide = ids.astype(np.uint64)
    runs = (wide[:-2] << np.uint64(32)) + (wide[1:-1] << np.uint64(16)) + wide[2:] if len(ids) > 2 else wide
    return int(((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).min())


class Index:
    """A BM25 inverted index of token lists."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
        pairs, often = np.unique((owner << 16) + np.concatenate(texts), return_counts=True)
        doc, term = pairs >> 16, pairs & 0xFFFF
        spread = np.bincount(term, minlength=1 << 16)
        rarity = np.log1p((len(texts) - spread + 0.5) / (spread + 0.5))
        weight = rarity[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * sizes[doc] / sizes.mean()))
        by_term = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[by_term], weight[by_term]
        self.term_at = np.concatenate([[0], np.cumsum(spread)])
        self.terms = term
        self.doc_at = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))])

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """All unused texts that share a term with ``seed``, the best first."""
        terms = self.terms[self.doc_at[seed] : self.doc_at[seed + 1]]
        begin, sizes = self.term_at[terms], self.term_at[terms + 1] - self.term_at[terms]
        at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        scores = np.bincount(self.docs[at], self.weights[at], len(unused)) * unused
        found = np.flatnonzero(scores > 0)
        return found[np.argsort(-scores[found], kind="stable")]


def packing_order(texts: list[np.ndarray], window: int = WINDOW) -> list[int]:
    """The order in which texts follow each other through the windows."""
    index, unused, order, filled, following = Index(texts), np.ones(len(texts), bool), [], 0, 0

    def take(i: int) -> bool:
        """Append a text; whether it reached the end of the window."""
        nonlocal filled
        unused[i] = False
        order.append(i)
        filled += len(texts[i])
        full, filled = filled >= window, filled % window
        return full

    seed = None
    while len(order) < len(texts):
        if seed is None:
            while not unused[following]:
                following += 1
            seed = following
            if take(seed):
                seed = seed if filled else None
                continue
        found = index.neighbours(seed, unused)
        if not len(found):
            seed = None
        for i in found:
            if take(int(i)):
                seed = int(i) if filled else None
                break
    return order


def window_ends(total: int, window: int = WINDOW) -> np.ndarray:
    """Where windows end in a row of ``total`` tokens: full ones, then one for each binary digit of the rest."""
    rest = total % window
    sizes = [window] * (total // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.cumsum(sizes)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shard = [b for b in batches if len(b)]
    if not shard:
        return
    docs = pd.concat(shard).sort_values(["near", "doc_id"], kind="stable")
    texts = [np.frombuffer(x, "<u2") for x in docs["ids"]]
    ids, order = docs["doc_id"].to_list(), packing_order(texts)
    ends, first = window_ends(sum(map(len, texts))), TaskContext.get().partitionId() << 32
    rows, now, begin, at = [], 0, 0, 0  # now: this window; begin: where it began; at: tokens placed so far
    for i in order:
        start = 0
        while start < len(texts[i]):
            length = min(len(texts[i]) - start, int(ends[now]) - at)
            crc = zlib.crc32(texts[i][start : start + length].astype("<u4").tobytes())
            rows.append((ids[i], start, length, crc, len(texts[i]), first + now, at - begin))
            start, at = start + length, at + length
            if at == ends[now]:
                now, begin = now + 1, at
    yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})


def pack(docs: DataFrame, work_dir: str, tokenizer: str | None = None, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """The pieces of ``docs(doc_id, text)`` and their places in the windows; other columns are ignored.

    Every text ends in an end token, so a null or empty text is one token long. Repeated rows are packed each on its
    own. ``tokenizer`` names a vocabulary file that every executor can read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = docs.select("doc_id", "text").mapInPandas(_tokenized(path), "doc_id long, ids binary, near long")
    tokens = written(tokens, f"{work_dir}/tokens")
    total = tokens.agg(F.sum(F.octet_length("ids")) / 2).first()[0] or 0
    shards = tokens.repartitionByRange(int(total // shard_tokens) + 1, "near", "doc_id")
    return shards.mapInPandas(_pack, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document of ``documents`` lies in the packed training windows."""
    return pack(read_documents(spark, tables_dir), run_dir(spark, "packed_documents"))
