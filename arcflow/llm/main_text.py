"""The main text of web pages, found by a graphical model over their trees.

A page's elements and text runs are nodes labelled as part of the article or not (an element
belongs to it if anything in it does).  The model (see :mod:`arcflow.llm.tree_model`) is trained on
labelled pages; a text run is kept if its marginal is at least one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm import labelled_pages
from arcflow.llm.page_tree import PageTree, parse
from arcflow.llm.tree_model import Forest, TreeModel, train

TRAINING_PAGES = 600
#: Nodes whose messages are passed together, but for a larger page.
TOGETHER = 50_000


@dataclass(frozen=True)
class MainText:
    """A trained model and the numbers of the signs that it knows."""

    signs: dict[str, int]
    model: TreeModel

    @classmethod
    def fit(cls, pages: list[str]) -> MainText:
        """Train on pages whose main text is in elements with the attribute ``data-main``."""
        trees = [parse(page) for page in pages]
        known = {sign: i for i, sign in enumerate(sorted(set(chain(*(chain(*t.signs) for t in trees)))))}
        labels = [_labels(tree) for tree in trees]
        return cls(known, train(_forest(trees, known), np.concatenate(labels), len(known)))

    def extract(self, pages: list[str | None]) -> Iterator[str]:
        """Main text of each page: its blocks in page order, one a line."""
        trees: list[PageTree] = []
        size = 0
        for page in pages:
            trees.append(parse(page))
            size += len(trees[-1].parents)
            if size >= TOGETHER:
                yield from self._texts(trees)
                trees, size = [], 0
        if trees:
            yield from self._texts(trees)

    def _texts(self, trees: list[PageTree]) -> Iterator[str]:
        main, _ = self.model.marginals(_forest(trees, self.signs))
        first = 0
        for tree in trees:
            yield "\n".join(text for node, text in tree.texts.items() if main[first + node] >= 0.5)
            first += len(tree.parents)


def _labels(tree: PageTree) -> np.ndarray:
    """1 for text runs in marked elements and for elements with such runs."""
    labels = np.zeros(len(tree.parents), dtype=np.int64)
    for node in range(len(labels) - 1, 0, -1):
        labels[node] |= node in tree.texts and tree.parents[node] in tree.marked
        labels[tree.parents[node]] |= labels[node]
    return labels


def _forest(trees: list[PageTree], known: dict[str, int]) -> Forest:
    starts = np.cumsum([0] + [len(tree.parents) for tree in trees])
    parents = [np.array(tree.parents) + start for tree, start in zip(trees, starts)]
    for part in parents:
        part[0] = -1
    edges = np.zeros(starts[-1], dtype=np.int64)
    edges[[start + node for tree, start in zip(trees, starts) for node in tree.texts]] = 1
    pairs = [
        (start + node, known[sign])
        for tree, start in zip(trees, starts)
        for node, signs in enumerate(tree.signs)
        for sign in signs
        if sign in known
    ]
    nodes, signs = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    depths = np.array(list(chain(*(tree.depths for tree in trees))), dtype=np.int64)
    return Forest(np.concatenate(parents), depths, edges, nodes, signs)


def add_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page as column ``into``, replacing one of that name.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, comments and markup.
    Null and empty pages, and pages without main text, get an empty string.
    """
    shared = pages.sparkSession.sparkContext.broadcast(MainText.fit(labelled_pages.pages(TRAINING_PAGES)))

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.extract(html.tolist())), dtype=object)

    return pages.withColumn(into, extracted(F.col(html_col)))
