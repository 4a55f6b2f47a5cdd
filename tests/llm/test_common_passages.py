from __future__ import annotations

import random

from samples import make_documents

from ecoshelf.llm.substring_dedup import shared_segments, without_repeats


def test_no_collection_of_segments_grows_with_a_common_passage(spark, work_dir):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage, pair = letters(150), letters(80)
    rows = [(i, letters(60) + passage + letters(60), None, None) for i in range(120)]
    rows += [(200, letters(70) + pair, None, None), (201, pair + letters(70), None, None)]
    docs = make_documents(spark, rows)
    segments = shared_segments(docs.select("doc_id", "text"), work_dir, most_segments=50)
    collected = segments.where("not common").groupBy("anchor").count().collect()
    assert collected and max(r["count"] for r in collected) <= 50
    assert segments.where("common").count() > 120
    got = {r.doc_id: r for r in without_repeats(docs, work_dir + "b", most_segments=50).collect()}
    plain = {r.doc_id: r for r in without_repeats(docs, work_dir + "c").collect()}
    assert got == plain and len(got) == len(rows)
    assert got[0].n_removed == got[200].n_removed == 0 and got[201].n_removed >= 80
    assert all(got[i].n_removed >= 150 and got[i].n_spans == 1 for i in range(1, 120))


def test_texts_are_shuffled_once(spark, capsys):
    passage = "these words stand in two of the documents, from the first letter to the very last one"
    docs = make_documents(spark, [(1, "one " + passage, None, None), (2, passage + " two", None, None), (3, "short", None, None)])
    result = without_repeats(docs)
    assert sorted((r.doc_id, r.n_removed) for r in result.collect()) == [(1, 0), (2, len(passage)), (3, 0)]
    result.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("ReusedExchange") == 2
