from __future__ import annotations

import re
from collections import Counter

from samples import make_documents

from ecoshelf.llm.line_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The text facts, counted window by window."""
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, again = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            again.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def test_text_facts_equal_plain_counts(spark, odd_rows, work_dir):
    extra = [(900, "a b c d e f a b c d e x a b c d e f", None, None), (901, "x x x x x x x y z", None, None)]
    rows = clean_lines(make_documents(spark, odd_rows + extra).selectExpr("*", "1 as kept")).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: counted(t) for i, t, *_ in odd_rows + extra}
    assert not any(r.kept and r.base_failed for r in rows)
    assert clean_lines(make_documents(spark, [])).count() == 0


def test_bad_lines_go_and_texts_that_lose_too_much_are_rejected(spark):
    good = "The river runs past the old mill and the boats wait there until the evening."
    nav = "Home | About | News | Contact | Shop | Help | Terms | Press | Jobs | Blog"
    docs = make_documents(spark, [
        (1, f"{good}\nAll rights reserved.\n\nA second line, no marks.", None, None), (2, f"{nav}\nshort words here", None, None),
        (3, "BUY!! NOW!! ALL!! THE!! BEST!! OFFERS!! FOR!! YOU!! TODAY!! ONLY!!", None, None),
    ])
    rows = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert rows[1].kept and rows[1].clean_text == f"{good}\n\nA second line, no marks."
    assert not rows[2].kept and not rows[2].base_failed and rows[2].clean_text == "short words here"
    assert not rows[3].kept


def test_menus_without_bars_go(spark):
    good = "The river runs past the old mill and the boats wait there until the evening."
    entries = ["Home", "About us", "Contact", "Our shops", "Opening hours", "Press", "Jobs", "Gift cards", "Help", "Returns"]
    unmarked = "red green blue white black yellow brown orange purple pink"
    docs = make_documents(spark, [
        (1, "\n".join(entries), None, None), (2, " ".join(x.title() for x in entries), None, None),
        (3, "\n".join(["A short heading", good, "", *entries[:2], "", entries[2], good]), None, None),
        (4, f"{good}\n{unmarked}\n{good}", None, None), (5, f"Home\nContact\n{good}", None, None),
    ])
    rows = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert not rows[1].kept and not rows[1].base_failed and rows[1].clean_text == ""
    assert not rows[2].kept and not rows[2].base_failed and rows[2].clean_text == ""
    assert rows[3].clean_text == f"A short heading\n{good}\n\n\n{good}"
    assert rows[4].clean_text == f"{good}\n{good}" and rows[5].clean_text == f"Home\nContact\n{good}"
