from __future__ import annotations

import numpy as np

from ecoshelf.llm.packing import packing_order


def test_a_text_with_many_words_of_its_own_still_finds_its_like():
    own = iter(range(1000, 60_000))
    text = lambda shared: np.array([*shared, *(next(own) for _ in range(20))], "<u2")
    rivers, trains = range(10, 20), range(30, 40)
    texts = [text(rivers), text(trains), text(trains), text(rivers)]
    assert packing_order(texts, window=60) == [0, 3, 1, 2]
