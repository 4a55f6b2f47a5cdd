"""The main text of web pages: boosted trees judge every element, and one decision per page reconciles them.

The trees see an element's text density, links, names, depth and siblings. Pages come without labels, so the trees learn
from texts of the given pages laid out anew, in many arrangements of an article among menus, notices, forms, adverts and
comments. Choosing for whole subtrees then rules out that an element is cut while something in it stays, or the reverse.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.page_elements import Elements, joined_blocks

SAMPLE_PAGES = 200  # pages that lend their texts to the training layouts, chosen by a hash of the page
LAYOUTS = 500
ROUNDS, DEPTH, RATE, BINS = 60, 4, 0.2, 32
MIXED = 2.0  # what it costs to judge the parts of an element one by one; the log odds that such a split has to gain
BLOCK_CHARS = 4 << 20  # pages judged together

# Words in class, id and role attributes, and tags, that tell what an element is for.
MAIN_NAMES = frozenset("article blog body content entry main post prose story text".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice pager pagination popular popup "
    "promo recommended related replies reply respond search share sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
MAIN_TAGS = frozenset({"article", "main"})
SIDE_TAGS = frozenset({"aside", "dialog", "fieldset", "footer", "form", "header", "menu", "nav"})
TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
SIDE = "\ue000"  # starts every text of a training layout that is not main text


def element_features(page: Elements) -> tuple[np.ndarray, np.ndarray]:
    """One row of numbers per element, and how many characters of its subtree are marked as not main text."""
    n = len(page.tags)
    own = np.zeros((6, n + 1))  # characters, sentence marks, characters in links, texts, marked characters, those in headings
    heading = [t[0] == "h" and t[1:].isdigit() for t in page.tags]
    parent, end = np.array(page.parent), np.array(page.end)
    for element, _, text, linked in page.texts:
        size = len(text) if text.strip() else 0
        own[:, element] += size, sum(map(text.count, ".,;!?")), size * linked, size > 0, size * (text[:1] == SIDE), size * heading[element]
    before = np.concatenate([np.zeros((6, 1)), np.cumsum(own, axis=1)], axis=1)
    chars, marks, links, texts, side, headings = before[:, end] - before[:, :n]
    elements = end - np.arange(n)

    has = lambda tags, names: np.array([(t in tags) + 2 * (names is not None and w is not None and not names.isdisjoint(w)) for t, w in zip(page.tags, page.names)])
    main, aside = has(MAIN_TAGS, MAIN_NAMES), has(SIDE_TAGS, SIDE_NAMES)
    above = np.zeros((3, n))
    for i in range(1, n):
        up = page.parent[i]
        above[:, i] = above[0, up] + 1, max(above[1, up], main[up] > 0), max(above[2, up], aside[up] > 0)
    siblings = np.bincount(parent[1:], minlength=n)[parent]
    widest = np.zeros(n)
    np.maximum.at(widest, parent[1:], chars[1:])
    all_chars = max(chars[0], 1.0)
    features = np.stack([
        np.log1p(chars), chars / all_chars, links / np.maximum(chars, 1), marks / np.maximum(chars, 1), np.log1p(chars / elements),
        np.log1p(chars / np.maximum(texts, 1)), above[0], above[1], above[2], main, aside, np.log1p(siblings),
        chars / np.maximum(widest[parent], 1), chars[parent] / all_chars, links[parent] / np.maximum(chars[parent], 1),
        before[0, :n] / all_chars, np.array([t in TEXT_TAGS for t in page.tags]), headings / np.maximum(chars, 1),
    ], axis=1)
    return features, np.stack([chars, side])


class BoostedTrees:
    """Trees of equal depth over binned features, each fitted to what the ones before it got wrong."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, steps)) for column in x.T]
        binned, width = self._binned(x), x.shape[1]
        cells = binned + BINS * np.arange(width)
        self.feature, self.cut = np.zeros((2, ROUNDS, 2**DEPTH - 1), np.int64)
        self.leaf = np.zeros((ROUNDS, 2**DEPTH))
        margin = np.zeros(len(y))
        for tree in range(ROUNDS):
            p = 1 / (1 + np.exp(-margin))
            slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(DEPTH):
                where = (cells + (node * width * BINS)[:, None]).ravel()
                g, h = (np.bincount(where, np.repeat(v, width), 2**level * width * BINS).reshape(-1, width, BINS) for v in (slope, bend))
                low_g, low_h, all_g, all_h = g.cumsum(2), h.cumsum(2), g.sum(2, keepdims=True), h.sum(2, keepdims=True)
                gain = low_g**2 / (low_h + 1) + (all_g - low_g) ** 2 / (all_h - low_h + 1)
                best = gain.reshape(2**level, -1).argmax(1)
                at = slice(2**level - 1, 2 ** (level + 1) - 1)
                self.feature[tree, at], self.cut[tree, at] = best // BINS, best % BINS
                node = self._below(binned, tree, level, node)
            self.leaf[tree] = RATE * np.bincount(node, slope, 2**DEPTH) / (np.bincount(node, bend, 2**DEPTH) + 1)
            margin += self.leaf[tree, node]

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, x.T)], axis=1)

    def _below(self, binned: np.ndarray, tree: int, level: int, node: np.ndarray) -> np.ndarray:
        at = node + 2**level - 1
        return 2 * node + (binned[np.arange(len(node)), self.feature[tree, at]] > self.cut[tree, at])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned, total = self._binned(x), np.zeros(len(x))
        for tree in range(ROUNDS):
            node = np.zeros(len(x), np.int64)
            for level in range(DEPTH):
                node = self._below(binned, tree, level, node)
            total += self.leaf[tree, node]
        return total


def layout(rng: random.Random, long: list[str], short: list[str]) -> str:
    """A page around some of the given texts, with ``SIDE`` before each text outside the article."""
    line = lambda: SIDE + rng.choice(short)
    links = lambda: "<ul>" + "".join(f"<li><a href=x>{line()}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    talk = lambda: "".join(f"<div><b>{line()}</b><p>{SIDE}{rng.choice(long)}</p></div>" for _ in range(rng.randint(1, 5)))
    words = lambda: "".join(f"<p>{line()}</p>" for _ in range(rng.randint(1, 3)))
    form = lambda: f"<label>{line()}</label><input><p>{line()}</p>"

    def box(tag: str, names: str, inner: str) -> str:
        use = rng.random()  # by its tag, by its name, or both
        tag = tag if use < 0.6 else "div"
        return f'<{tag} class="{rng.choice(names.split())}">{inner}</{tag}>' if use > 0.3 else f"<{tag}>{inner}</{tag}>"

    def boxes(*made) -> list[str]:
        return [make() for make in made if rng.random() < 0.5]

    head = boxes(lambda: box("header", "header masthead banner", words() + links()), lambda: box("nav", "nav menu navbar breadcrumb", links()),
                 lambda: box("div", "ad ads banner sponsored", line()), lambda: box("div", "cookie notice consent alert", words()))
    inside = boxes(lambda: box("aside", "ad related promo share", rng.choice([links, words])()), lambda: box("form", "newsletter subscribe", form()))
    tail = boxes(lambda: box("aside", "sidebar widget related popular", words() + links()), lambda: box("section", "comments replies disqus", talk()),
                 lambda: box("form", "login search respond", form()), lambda: box("footer", "footer", rng.choice([line, words, links])()))
    linked = lambda: f" <a href=x>{rng.choice(short)}</a> " if rng.random() < 0.15 else ""
    blocks = [f"<p>{rng.choice(long if rng.random() < 0.8 else short)}{linked()}</p>" for _ in range(rng.choice([1, 2, 3, 5, 8, 14]))]
    if rng.random() < 0.3:
        blocks.insert(rng.randint(0, len(blocks)), "<ul>" + "".join(f"<li>{rng.choice(short)}</li>" for _ in range(3)) + "</ul>")
    for extra in inside if rng.random() < 0.4 else []:
        blocks.insert(rng.randint(1, len(blocks)), extra)
    title = f"<h1>{rng.choice(short)}</h1>" if rng.random() < 0.8 else ""
    if rng.random() < 0.2:
        title = f"<header>{title}</header>"
    inner = title + "".join(blocks)
    article = box(rng.choice(["article", "main"]), "article post content entry story main", inner) if rng.random() < 0.9 else f"<div>{inner}</div>"
    if rng.random() < 0.3:
        article = f"<div>{article}{''.join(tail)}</div>"
        tail = []
    page = f"<body>{''.join(head)}{article}{''.join(tail)}</body>"
    return page if rng.random() < 0.9 else page[: rng.randint(len(page) // 2, len(page))]


def fit_trees(pages: DataFrame) -> BoostedTrees | None:
    """Trees learned from layouts of texts that a bounded sample of ``html`` lends; ``None`` if there is no text.

    The sampled hashes are found first, so that no more than ``SAMPLE_PAGES`` pages ever reach the driver.
    """
    keyed = pages.where("length(html) > 0").select(F.xxhash64("html").alias("key"), "html")
    last = keyed.select("key").distinct().orderBy("key").limit(SAMPLE_PAGES).agg(F.max("key")).first()[0]
    sample = keyed.where(F.col("key") <= last).groupBy("key").agg(F.min("html").alias("html")) if last is not None else keyed.limit(0)
    texts = sorted({text for row in sample.collect() for text in joined_blocks(Elements(row.html[:BLOCK_CHARS]).texts)})
    if not texts:
        return None
    size = sorted(map(len, texts))[len(texts) // 2]
    long, short = [t for t in texts if len(t) >= size], [t for t in texts if len(t) < size] or texts
    rng, x, y = random.Random(7), [], []
    for _ in range(LAYOUTS):
        escaped = layout(rng, long, short).replace("&", "&amp;")
        features, (chars, side) = element_features(Elements(escaped))
        pure = (chars > 0) & ((side == 0) | (side == chars))
        x.append(features[pure])
        y.append(side[pure] == 0)
    return BoostedTrees(np.concatenate(x), np.concatenate(y).astype(float))


def main_elements(page: Elements, chars: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Whether each element's own text stays: the likeliest choice in which whole subtrees stay or go together.

    An element either stays or goes with all that it holds, or is mixed, at a price, and its parts are judged alone.
    """
    seen = np.append(np.where(chars > 0, log_odds, 0.0), 0.0)
    total = np.concatenate([[0.0], np.cumsum(seen)])
    whole = (total[page.end] - total[: len(page.end)]).tolist()  # log odds that all of a subtree stays, against none
    apart = (np.abs(seen) - MIXED).tolist()
    for i in range(len(whole) - 1, 0, -1):
        apart[page.parent[i]] += max(abs(whole[i]), apart[i])
    stays: list[bool | None] = [None] * len(whole)
    fixed = [False] * len(whole)
    for i in range(len(whole)):
        up = page.parent[i]
        if i and fixed[up]:
            stays[i], fixed[i] = stays[up], True
        else:
            fixed[i] = abs(whole[i]) >= apart[i]
            stays[i] = (whole[i] if fixed[i] else seen[i]) > 0
    return stays


def main_texts(pages: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Text blocks stand on lines of their own, in page order. Pages that are null, empty or without main text have an empty
    text. Repeated rows stay, other columns are not read, and an empty table gives no rows.
    """
    def extract(htmls: list[str]) -> list[str]:
        parsed = [Elements(html) for html in htmls]
        found = [element_features(page) for page in parsed]
        odds = trees.log_odds(np.concatenate([features for features, _ in found]))
        texts, start = [], 0
        for page, (features, (chars, _)) in zip(parsed, found):
            stays = main_elements(page, chars, odds[start : start + len(features)])
            start += len(features)
            texts.append("\n".join(joined_blocks([text for text in page.texts if stays[text[0]]])))
        return texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, waiting, size = [], [], 0
            for html in batch["html"].to_pylist():
                waiting.append(html or "")
                size += len(waiting[-1])
                if size > BLOCK_CHARS:
                    texts += extract(waiting)
                    waiting, size = [], 0
            texts += extract(waiting) if waiting else []
            yield pa.record_batch({
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
            })

    needed = pages.select("page_id", "url", "html")
    if trees is None:
        return needed.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars"))
    schema = needed.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return needed.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_texts(pages, fit_trees(pages))
