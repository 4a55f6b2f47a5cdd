"""Small invented corpora, with odd rows, for the text jobs."""

from __future__ import annotations

import random
import uuid

import pytest

from ecoshelf.session import shared_dir

@pytest.fixture
def work_dir(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: nulls, empty and blank ones, copies, a very long one, other scripts and repeated lines."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [sentence(rng.randint(1, 120)) + ".\n" + sentence(15) for _ in range(60)]
    texts += [None, "", " \n\t ", None, "", texts[3], texts[3], texts[4] + "\n", "한국어 텍스트 입니다 " * 30, "é́x  y z"]
    texts += [sentence(40_000), "a" * 3000, "same line again\n" * 50, "| a | b | c | d |\n" * 3 + sentence(30), "#tag *x* 5% <b>"]
    sources = ["web", "news", None, "wiki", "code", "web", "web"]
    return [(i, t, rng.choice(["en", "de", None]), sources[i % len(sources)]) for i, t in enumerate(texts)]
