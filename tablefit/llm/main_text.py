"""Extract the main text of web pages with a graphical model over their elements.

Every block element is main text or not.  Its own looks speak for one of the two,
and potentials between parent and child say how likely the state is handed down.
As the elements form a tree, messages passed once from the leaves up and once
back down give each element's exact marginal.  Potentials are learned from
labelled pages by maximum likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm import labelled_pages
from tablefit.llm.dom import Page, read_page
from tablefit.llm.text import read_table

TAG_KINDS = (
    "#page html body", "article main", "nav menu", "header", "footer", "aside", "h1 h2 h3 h4 h5 h6",
    "p blockquote pre figcaption", "ul ol dl li dt dd", "table thead tbody tr td th",
    "form button input select option textarea fieldset legend dialog", "div section figure")
#: Words in class, id and role that mark what surrounds an article.
AROUND = frozenset(
    "nav navigation navbar menu breadcrumb breadcrumbs header masthead banner top logo footer bottom "
    "contentinfo copyright legal sidebar complementary aside widget related recommended more ad ads "
    "advert advertisement adverts promo sponsor sponsored cookie cookies consent gdpr notice notices "
    "alert popup modal overlay newsletter subscribe subscription signup login search form comment "
    "comments reply replies respond discussion disqus share sharing social tags pagination pager "
    "toolbar skip teaser".split())
#: Words that mark the article itself.
INSIDE = frozenset("article content post entry story main body text".split())
N_LOOKS = len(TAG_KINDS) + 12
#: Kinds of edges, by the child.
N_EDGES = 4


def looks(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Features of every node and the kind of the edge to its parent."""
    nodes = page.nodes
    text = np.array([n.n_text for n in nodes], dtype=float)
    told = np.array([n.tag == "p" for n in nodes]) * text
    below = np.column_stack([text, [n.n_linked for n in nodes], told,
                             [n.tag == "h1" for n in nodes]]).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        above, own = below[nodes[i].parent], below[i]
        for k in range(4):
            above[k] += own[k]
    all_below, linked, told_below, titles = np.array(below).T
    kinds = np.array([_KIND_OF_TAG.get(n.tag, len(TAG_KINDS) - 1) for n in nodes])
    named = np.array([_named(n.attributes.get("class"), n.attributes.get("id"),
                             n.attributes.get("role")) for n in nodes])
    # a page has one main element, whatever it is called
    named[(named == -1) & np.array([n.tag == "main" for n in nodes])] = 0
    x = np.zeros((len(nodes), N_LOOKS))
    x[np.arange(len(nodes)), kinds] = 1
    share = linked / np.maximum(all_below, 1)
    holder = kinds == len(TAG_KINDS) - 1
    x[:, len(TAG_KINDS):] = np.column_stack(
        [np.ones(len(nodes)), named == -1, named == 1, share, share > 0.6, np.minimum(np.log1p(text) / 5, 1.2),
         np.minimum(np.log1p(all_below) / 5, 1.2), all_below / max(1, all_below[0]),
         told_below / max(1, told_below[0]), holder & (titles > 0), text > 0,
         (kinds[[n.parent for n in nodes]] == 0) & (_EDGE_OF_KIND[kinds] == 2)])
    return x, np.where(named == -1, 1, np.where(holder & (named == 1), 3, _EDGE_OF_KIND[kinds]))


@lru_cache(maxsize=10_000)
def _named(*names: str | None) -> int:
    """-1 if class, id or role mark surroundings, 1 if they mark the article, 0 for neither or both.

    The last word of a name says what it names: ``main-nav`` is a menu, ``search-engines`` is no search.
    """
    spaced = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(filter(None, names))).lower()
    words = {found[-1] for name in spaced.split() if (found := re.findall("[a-z]+", name))}
    return bool(words & INSIDE) - bool(words & AROUND)


#: Surroundings 1, running text and tables 2, articles by tag or name 3, anything else 0.
_EDGE_OF_KIND = np.array([0, 3, 1, 0, 1, 1, 2, 2, 2, 2, 1, 0])
_KIND_OF_TAG = {tag: k for k, tags in enumerate(TAG_KINDS) for tag in tags.split()}


@dataclass
class Forest:
    """Many pages as one forest, with nodes grouped by depth for passing messages."""

    x: np.ndarray
    edges: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]
    firsts: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> Forest:
        seen = [looks(page) for page in pages]
        firsts = np.cumsum([0, *[len(page.nodes) for page in pages]])
        parents = np.concatenate([[n.parent + first if n.parent >= 0 else -1 for n in page.nodes]
                                  for page, first in zip(pages, firsts, strict=False)])
        depth = np.concatenate([[n.depth for n in page.nodes] for page in pages])
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        return cls(np.concatenate([x for x, _ in seen]), np.concatenate([e for _, e in seen]),
                   parents.astype(np.int64), levels, firsts)


def marginals(forest: Forest, unary: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of main text per node, and of each pair of states per edge.

    ``unary`` is the log odds of each node on its own and ``pair[kind, parent, child]``
    the log potential of an edge.  One pass up and one pass down the trees.
    """
    n = len(unary)
    belief = np.column_stack([np.zeros(n), unary])
    up, down = np.zeros((n, 2)), np.zeros((n, 2))
    potential = pair[forest.edges]
    for level in reversed(forest.levels[1:]):
        up[level] = np.logaddexp(*(potential[level] + belief[level][:, None, :]).transpose(2, 0, 1))
        np.add.at(belief, forest.parents[level], up[level])
    below = belief.copy()
    for level in forest.levels[1:]:
        rest = belief[forest.parents[level]] - up[level]
        down[level] = np.logaddexp(*(potential[level] + rest[:, :, None]).transpose(1, 0, 2))
        belief[level] += down[level]
    inner = np.concatenate([np.zeros(0, np.int64), *forest.levels[1:]])
    joint = (belief[forest.parents[inner]] - up[inner])[:, :, None] + potential[inner] \
        + below[inner][:, None, :]
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    both = np.zeros((n, 2, 2))
    both[inner] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), both


@lru_cache(maxsize=1)
def learned(steps: int = 400, rate: float = 0.05, decay: float = 0.002
            ) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the looks and edge potentials that make the labels likeliest."""
    pages = [read_page(html) for html in labelled_pages.pages()]
    forest = Forest.of(pages)
    truth = np.array([float("data-main" in n.attributes) for page in pages for n in page.nodes])
    inner = forest.parents >= 0
    seen = np.zeros((len(truth), 2, 2))
    states = truth.astype(int)
    seen[np.flatnonzero(inner), states[forest.parents[inner]], states[inner]] = 1
    weights, pair = np.zeros(N_LOOKS), np.zeros((N_EDGES, 2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(pair)]
    for _ in range(steps):
        main, both = marginals(forest, forest.x @ weights, pair)
        by_kind = np.zeros_like(pair)
        np.add.at(by_kind, forest.edges, seen - both)
        slopes = (forest.x.T @ (truth - main) / len(pages) - decay * weights,
                  by_kind / len(pages) - decay * pair)
        speed = [0.9 * s + rate * slope for s, slope in zip(speed, slopes, strict=True)]
        weights, pair = weights + speed[0], pair + speed[1]
    return weights, pair


def main_texts(htmls: Sequence[str | None], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Main text of each page: its blocks in page order, one to a line."""
    if not len(htmls):
        return []
    pages = [read_page(html) for html in htmls]
    forest = Forest.of(pages)
    weights, pair = model
    main = marginals(forest, forest.x @ weights, pair)[0] > 0.5
    return ["\n".join(text for node, text in page.blocks if main[first + node])
            for page, first in zip(pages, forest.firsts, strict=False)]


def extract(pages: DataFrame, html: str = "html", together: int = 200) -> DataFrame:
    """``pages`` with ``text`` in place of their html, and ``n_chars``, its length.

    Null, empty and unreadable pages have an empty text.  Columns named like the two
    new ones are replaced.
    """
    model = learned()

    def texts(htmls: pd.Series) -> pd.Series:
        return pd.Series([text for at in range(0, len(htmls), together)
                          for text in main_texts(htmls.iloc[at:at + together].tolist(), model)],
                         dtype=object)

    kept = [c for c in pages.columns if c != html and c.lower() not in ("text", "n_chars")]
    read = pages.select(*kept, F.pandas_udf(texts, T.StringType())(pages[html]).alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
