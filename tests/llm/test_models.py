from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from samples import make_documents

from ecoshelf.llm.common import held_out
from ecoshelf.llm.language_id import forward, languages_of
from ecoshelf.llm.near_dedup import linked_classes, near_groups
from ecoshelf.llm.packing import VOCABULARY, pack, window_ends
from ecoshelf.llm.quality_model import AdditiveModel, quality_scores
from ecoshelf.llm.substring_dedup import PASSAGE, without_repeats


def test_forward_sums_every_segmentation():
    pieces, probs = {b"a": 0, b"b": 1, b"ab": 2}, np.array([[0.5], [0.2], [0.3], [0.0]])
    counts = np.zeros_like(probs)
    assert np.exp(forward([b"ab"], pieces, probs, counts, np.array([[1.0]]))) == pytest.approx(0.1 + 0.3)
    assert counts[:, 0] == pytest.approx([0.25, 0.25, 0.75, 0])


def test_languages_of_held_out_texts(spark, odd_rows, work_dir):
    rng = random.Random(1)
    words = {"en": "the of and river house with some water".split(), "de": "der die und haus mit etwas wasser nicht".split()}
    rows = [(i, " ".join(rng.choices(words[la], k=12)), la, None) for i in range(120) for la in [("en", "de")[i % 2]]]
    rows += [(500, None, "en", None), (501, "12 34 !", "de", None), (502, "", None, None)]
    got = {r.doc_id: r for r in languages_of(make_documents(spark, rows), work_dir).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].lang_pred == la for i, _, la, _ in rows[:120])
    assert {got[i].lang_pred for i in (500, 501, 502)} == {"und"}
    assert {r.held_out for r in got.values()} == {True, False}
    assert languages_of(make_documents(spark, odd_rows), work_dir + "b").count() == len(odd_rows)
    assert languages_of(make_documents(spark, []), work_dir + "c").count() == 0


def shingle_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_near_groups_equal_all_pairs(spark, odd_rows, work_dir):
    rng = random.Random(2)
    rows = list(odd_rows)
    for i in range(40):  # copies with a few changed words
        words = (rows[i][1] or "").split(" ")
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        rows.append((1000 + i, " ".join(words), None, None))
    label = {i: i for i, *_ in rows}
    bags = {i: shingle_counts(t) for i, t, *_ in rows}
    texts = {i: t or "" for i, t, *_ in rows}
    links = []
    for a in bags:
        for b in bags:
            if a < b:
                union = (bags[a] | bags[b]).total()
                if texts[a] == texts[b] or union and (bags[a] & bags[b]).total() >= 0.8 * union:
                    links.append((a, b))
    for _ in range(20):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = near_groups(make_documents(spark, rows), work_dir).collect()
    assert {r.doc_id: r.class_id for r in got} == label and len(got) == len(rows)
    assert near_groups(make_documents(spark, []), work_dir + "b").count() == 0


def test_similar_pairs_are_found_among_many_dissimilar_texts(spark, work_dir):
    """One bucket with a text that resembles no other, 400 pairs of near copies and a large class."""
    units = {0: list(range(60))}
    for i in range(400):  # 60 units of the common page and 40 of their own
        own = [*range(60), *range(1000 + 40 * i, 1040 + 40 * i)]
        units |= {1 + i: own, 1001 + i: [*own[:-1], 90_000 + i]}
    units |= {3000 + i: [*range(50_000, 50_100), 60_000 + i] for i in range(600)}
    rows = spark.createDataFrame(list(units.items()), "doc_id long, units array<int>")
    keys = [(i, 1) for i in units] + [(i, 2) for i in units if i >= 3000] + [(i, k) for k in range(3, 999) for i in (0, k % 400 + 1)]
    buckets = spark.createDataFrame(keys, "doc_id long, key long")
    got = linked_classes(rows.select("doc_id"), buckets, rows, work_dir, 0.8).collect()
    expected = {i: 0 if i == 0 else i % 1000 if i < 3000 else 3000 for i in units}
    assert {r.link: r.group_link for r in got} == expected and len(got) == len(units)


def test_packed_pieces_hold_every_token_once(spark, odd_rows, work_dir):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in odd_rows}
    rows = pack(make_documents(spark, odd_rows), work_dir, shard_tokens=30_000).collect()
    at = Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(piece.tobytes())
        at[r.doc_id] += r.length
    assert at == {i: len(x) for i, x in ids.items()}
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in filled.values())
    assert pack(make_documents(spark, []), work_dir + "b").count() == 0
    assert window_ends(11, 4).tolist() == [4, 8, 10, 11]


def test_additive_model_learns_a_pair():
    x = np.random.default_rng(4).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_every_text_gets_a_quality_score(spark, odd_rows, work_dir):
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, *_ in odd_rows], "doc_id long, quality int")
    rows = quality_scores(make_documents(spark, odd_rows), labels, work_dir).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert quality_scores(make_documents(spark, []), labels.limit(0), work_dir + "b").count() == 0


def test_removed_bytes_equal_a_dictionary_of_passages(spark, odd_rows, work_dir):
    rng = random.Random(6)
    long = [t for _, t, *_ in odd_rows if t and len(t) > 200]
    rows = list(odd_rows) + [(200 + i, "é" * i + rng.choice(long)[i : 90 + 3 * i] + rng.choice(long)[:60], None, None) for i in range(40)]
    first: dict[bytes, int] = {}
    expected = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for p in range(len(data) - PASSAGE + 1):
            if first.setdefault(data[p : p + PASSAGE], i) < i:
                gone[p : p + PASSAGE] = 1
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = without_repeats(make_documents(spark, rows).repartition(5), work_dir).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected and len(got) == len(rows)
    assert without_repeats(make_documents(spark, []), work_dir + "b").count() == 0
