from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from samples import make_documents

from ecoshelf.llm import phrases
from ecoshelf.llm.phrases import collocations


def plain_phrases(rows, longest, least, top):
    """The same list, counted with dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in found.items():
            for n in range(2, len(p)):
                covered |= {p[i : i + n] for i in range(len(p) - n + 1) if 100 * a >= 50 * f[p[i : i + n]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counts(spark, work_dir, odd_rows):
    rng = random.Random(3)
    made_up = ["New York", "new york city", "a b c d", "É é", "x\x00y", "of the", "the", "of", "z.", "q\nr", "tab\ttab", "nb sp"]
    rows = odd_rows + [(1000 + i, " ".join(rng.choices(made_up, k=rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"]), None) for i in range(150)]
    docs = make_documents(spark, rows + rows[-20:]).withColumnRenamed("source", "phrase").withColumnRenamed("n_chars", "n").repartition(3)
    plain = [(text, lang) for _, text, lang, _ in rows + rows[-20:]]
    for longest, top in ((3, 2000), (4, 7)):
        got = collocations(docs, f"{work_dir}/{longest}", longest=longest, top=top)
        assert sorted(tuple(r) for r in got.collect()) == plain_phrases(plain, longest, 10, top)
    assert collocations(docs.limit(0), f"{work_dir}/none").count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    huge = 10**14 + 7
    counts = spark.createDataFrame([("en", "a", huge), ("en", "b", huge + 1), ("en", "a b", huge - 1)], "lang string, phrase string, n long")
    row = phrases.score_phrases(counts, counts.where("phrase = 'a b'")).first()
    assert row.score == 10**6 * (huge - 1) ** 2 // (huge * (huge + 1))


def test_long_texts_are_cut_only_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 40)
    texts = ["One two. " * 50, "no end " * 30, "", "a.b,c"]
    batch = pa.record_batch({"lang": ["en", "en", "de", "en"], "text": texts})
    found = list(phrases.by_language(iter([batch])))
    assert len(found) > 5
    pieces = [piece for lang, text in found for piece in text.split(b".") if piece.strip()]
    assert pieces == [p for t in texts for p in t.lower().replace(",", ".").encode().split(b".") if p.strip()]
