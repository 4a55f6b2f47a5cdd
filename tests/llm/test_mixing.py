from __future__ import annotations

import re
from collections import defaultdict

import pytest
from samples import make_documents

from ecoshelf.llm.mixing import mix


def poured_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by pouring again and again: what a full source cannot take goes to the others by weight."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    for _ in range(200):
        open_names = [s for s in names if target[s] < most * sizes[s]]
        total = sum(weight[s] for s in open_names)
        if not open_names or left < 1e-9:
            break
        given = {s: min(most * sizes[s] - target[s], left * weight[s] / total) for s in open_names}
        left -= sum(given.values())
        for s, x in given.items():
            target[s] += x
    return target


def test_each_source_meets_its_target(spark, odd_rows, work_dir):
    sizes, words = defaultdict(int), {}
    for doc_id, text, _, source in odd_rows:
        words[doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += words[doc_id]
    rows = mix(make_documents(spark, odd_rows), work_dir).collect()
    again = mix(make_documents(spark, odd_rows).repartition(3), work_dir + "b").collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    taken = defaultdict(int)
    for r in rows:
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    for source, target in poured_targets(sizes).items():
        assert next(r.target for r in rows if r.source == source) == pytest.approx(target)
        assert target - 1 <= taken[source] <= target + 1e-6


def test_nothing_to_take(spark, work_dir):
    assert mix(make_documents(spark, []), work_dir).count() == 0
    rows = mix(make_documents(spark, [(1, None, None, "a"), (1, None, None, "a")]), work_dir + "b").collect()
    assert [r.taken for r in rows] == [0, 0]
