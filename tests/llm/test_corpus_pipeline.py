from __future__ import annotations

from collections import Counter

from samples import make_documents

from corpus_pipeline import drop_exact_copies, drop_near_copies, keep_known_languages, mix_sources, run


def test_rows_without_id_stay_and_repeated_rows_count_once(spark):
    words = "the river runs past an old mill and boats wait there until evening comes over".split()
    texts = [" ".join(words[i:] + words[:i]) + f" number {i} {i + 1} {i + 2}" for i in range(8)]
    rows = [(i, t, "en", "web") for i, t in enumerate(texts[:5])] + [(None, t, "en", "web") for t in texts[5:]]
    docs = make_documents(spark, rows + rows[:2] + rows[-1:] + [(9, texts[7], "en", "web"), (None, None, None, None)])
    known = keep_known_languages(spark, docs, "")
    assert Counter(r.text for r in known.collect()) == Counter(texts + texts[:2] + texts[-1:] * 2)
    expected = sorted([(t, i) for i, t, *_ in rows[:7]] + [(texts[7], 9)], key=str)
    for stage in (drop_exact_copies, drop_near_copies):
        kept = stage(spark, known, "")
        assert kept.columns == docs.columns
        assert sorted(((r.text, r.doc_id) for r in kept.collect()), key=str) == expected
    assert {r.text for r in mix_sources(spark, kept, "").collect()} >= set(texts)


def test_stages_keep_columns_with_any_name(spark):
    words = "the river runs past an old mill and boats wait there until evening comes over".split()
    rows = [(i, " ".join(words[i:] + words[:i]), "en" if i else None, "web") for i in range(4)]
    docs = make_documents(spark, rows)
    for name in ("row", "id", "size", "copy", "taken", "score", "lang_pred", "group"):
        docs = docs.withColumn(name, docs["doc_id"] * 2)
    for stage in (keep_known_languages, drop_exact_copies, drop_near_copies, mix_sources):
        docs = stage(spark, docs, "")
        assert all(r["group"] == r["size"] == 2 * r.doc_id for r in docs.collect())
    assert {r.lang for r in docs.collect()} == {"en"}  # the missing one is filled in


def test_run_packs_what_the_stages_keep(spark, tmp_path):
    words = "the river runs past an old mill and boats wait there until evening comes over".split()
    rows = [(i, " ".join(words[3 * i :] + words[: 3 * i]), "en", "web") for i in range(5)] + [(7, "", "en", "web"), (8, "12 34", None, "web")]
    make_documents(spark, rows + [(9, rows[0][1], "en", "web")]).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    pieces = run(spark, str(tmp_path / "some")).collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3, 4, 9}
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        assert [begin for begin, _ in sorted(found)] == [sum(n for _, n in sorted(found)[:i]) for i in range(len(found))]
    make_documents(spark, []).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert run(spark, str(tmp_path / "none")).count() == 0
