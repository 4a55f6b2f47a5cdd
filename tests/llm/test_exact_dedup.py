from __future__ import annotations

import hashlib
from collections import defaultdict

from samples import make_documents

from ecoshelf.llm.exact_dedup import exact_groups, split_buckets


def test_groups_equal_a_dictionary_of_texts(spark, odd_rows, work_dir):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[text or ""].append(doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    docs = make_documents(spark, odd_rows).selectExpr("*", "1 as key", "'x' as entry")  # clashing extra columns
    rows = exact_groups(docs, work_dir).collect()
    assert len(rows) == len(odd_rows) and {tuple(r) for r in rows} == expected


def test_no_documents(spark, work_dir):
    assert exact_groups(make_documents(spark, []), work_dir).count() == 0


def test_directory_splits_only_overfull_buckets():
    placed = dict(split_buckets({0: 5, 1: 5, 4: 1, 7: 2}, capacity=5, depth=3))
    assert placed == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4, 7: 4}
