"""Approximate nearest neighbours by inner product: one small-world graph per shard.

Vectors are dealt to shards by a hash of their id.  Each shard becomes one row that holds a
hierarchical navigable small-world graph as flat arrays: vectors, neighbour numbers (-1 for
none) and, for the sparser upper layers, the members.  Queries travel in blocks; a block is
searched on every shard, and the shards' results are merged.

The best inner product is the nearest vector once each vector of a shard has one more
component that brings all to the same length, so graphs are built on such vectors.  Equal
vectors share one node, which keeps the ids that can be among the results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.session import durable_root

SHARD_ROWS = 4_096
QUERY_BLOCK = 2_048
LINKS = 16
#: Candidates kept while a node is inserted, and while a query is answered.
BUILD_WIDTH, SEARCH_WIDTH = 64, 96
#: Nodes inserted, or queries answered, in step, and candidates that each expands at a time.
TOGETHER, EXPAND = 256, 4


def search_layer(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Best ``width`` nodes (-1: none) and products that a best-first walk finds for each query.

    ``entries`` has each query's first nodes.  All queries walk in step.
    """
    q = len(queries)
    row = np.arange(q)[:, None]
    seen = np.zeros((q, len(vectors) + 1), bool)
    seen[row, entries] = True
    nodes = np.full((q, width), -1)
    nodes[:, : entries.shape[1]] = entries
    products = np.full((q, width), -np.inf, np.float32)
    products[:, : entries.shape[1]] = np.einsum("qed,qd->qe", vectors[entries], queries)
    open_ = nodes >= 0
    active = np.arange(q)
    while len(active):
        rank = np.where(open_[active], products[active], -np.inf)
        best = np.argpartition(-rank, EXPAND, axis=1)[:, :EXPAND]
        usable = np.take_along_axis(rank, best, 1) > -np.inf
        going = usable.any(axis=1)
        active, best, usable = active[going], best[going], usable[going]
        if not len(active):
            break
        at = active[:, None]
        open_[at, best] = False
        near = np.where(usable[:, :, None], links[nodes[at, best]], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        seen[:, -1] = False
        found = np.einsum("qed,qd->qe", vectors[near], queries[active])
        found[near < 0] = -np.inf
        all_nodes = np.concatenate((nodes[active], near), axis=1)
        all_products = np.concatenate((products[active], found), axis=1)
        all_open = np.concatenate((open_[active], near >= 0), axis=1)
        keep = np.argpartition(-all_products, width - 1, axis=1)[:, :width]
        nodes[active] = np.take_along_axis(all_nodes, keep, 1)
        products[active] = np.take_along_axis(all_products, keep, 1)
        open_[active] = np.take_along_axis(all_open, keep, 1)
    order = np.argsort(-products, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(products, order, 1)


def choose_links(vectors: np.ndarray, nodes: np.ndarray, products: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, best first, those nearer to the new node than to one chosen before.

    Free places are filled with the best of the others.
    """
    count, width = nodes.shape
    found = vectors[nodes]
    between = found @ found.transpose(0, 2, 1)
    chosen = np.zeros((count, width), bool)
    for i in range(width):
        closest = np.where(chosen, between[:, i], -np.inf).max(axis=1)
        chosen[:, i] = (nodes[:, i] >= 0) & (closest < products[:, i]) & (chosen.sum(axis=1) < most)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(nodes, order, 1)


def _link_back(links: np.ndarray, vectors: np.ndarray, new: np.ndarray, targets: np.ndarray) -> None:
    """Offer each target a link to the new node; a full target chooses among old and new links.

    Dropping the weakest instead would cut the links between clusters first.
    """
    source = np.repeat(new, targets.shape[1])
    target = targets.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    turn = np.arange(len(target)) - np.searchsorted(target, target)
    for start in range(0, int(turn.max(initial=-1)) + 1, LINKS):
        now = (turn >= start) & (turn < start + LINKS)
        t, row = np.unique(target[now], return_inverse=True)
        offered = np.full((len(t), LINKS), -1)
        offered[row, turn[now] - start] = source[now]
        nodes = np.concatenate((links[t], offered), axis=1)
        products = np.einsum("qed,qd->qe", vectors[nodes], vectors[t])
        products[nodes < 0] = -np.inf
        order = np.argsort(-products, axis=1, kind="stable")
        nodes, products = np.take_along_axis(nodes, order, 1), np.take_along_axis(products, order, 1)
        links[t] = choose_links(vectors, nodes, products, links.shape[1])


class Graph:
    """The layers of one shard; layer 0 holds all nodes, each next one a sixteenth of them."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Nodes should come in random order: upper layers hold the first of them."""
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            graph.layers.insert(0, graph._layer_below(size))
        return graph

    def _layer_below(self, size: int) -> np.ndarray:
        """Neighbour numbers of the first ``size`` nodes, for a layer under the present ones.

        It starts as a copy of the layer above.  The other nodes are inserted in order, in growing
        batches, each from the node that a search of the layers above finds.
        """
        vectors, most = self.vectors[:size], 2 * LINKS
        links = np.full((size, most), -1)
        done = 1
        if self.layers:
            done = len(self.layers[0])
            links[:done] = self.layers[0]
        while done < size:
            new = np.arange(done, min(size, done + min(TOGETHER, done)))
            entries = self._descend(vectors[new], self.layers)
            nodes, products = search_layer(vectors[:done], links[:done], vectors[new], entries, BUILD_WIDTH)
            fellows = vectors[new] @ vectors[new].T
            fellows[np.triu_indices(len(new))] = -np.inf
            products = np.concatenate((products, fellows), axis=1)
            nodes = np.concatenate((nodes, np.where(fellows > -np.inf, new, -1)), axis=1)
            order = np.argsort(-products, axis=1, kind="stable")[:, :BUILD_WIDTH]
            nodes, products = np.take_along_axis(nodes, order, 1), np.take_along_axis(products, order, 1)
            links[new, : most // 2] = choose_links(vectors, nodes, products, most // 2)
            _link_back(links, vectors, new, links[new, : most // 2].copy())
            done = new[-1] + 1
        return links

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """The node at which each query enters the layer under ``layers``."""
        entries = np.zeros((len(queries), 1), int)
        for links in reversed(layers):
            nodes, _ = search_layer(self.vectors[: len(links)], links, queries, entries, BUILD_WIDTH)
            entries = nodes[:, :1]
        return entries

    def search(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes for each query: down the layers from the sparsest."""
        width = max(SEARCH_WIDTH, 2 * count)
        return search_layer(self.vectors, self.layers[0], queries, self._descend(queries, self.layers[1:]), width)


def same_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, which gives all the length of the longest."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.column_stack((vectors, np.sqrt(np.maximum(0, squares.max() - squares)))).astype(np.float32)


def sound(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector array<double>) without null ids and unusable vectors.

    Unusable are null, empty and zero vectors and those with null, infinite or NaN components.
    """
    return vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(
        """id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x != 0)
           AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"""
    )


SHARD_ROW = """shard long, dimensions int, most_results int, ids array<array<long>>, vectors array<double>,
layer_sizes array<int>, neighbours array<int>"""


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    most_results: int = 20,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """One row per shard and vector length, written to the checkpoint folder.

    Ids are longs.  Of vectors of one length that share an id, the largest counts: the one with the
    larger component where two first differ.  ``most_results`` bounds the results that a search may ask for: a node of
    equal vectors keeps one id more than that, the smallest.
    """
    durable_root(vectors.sparkSession)
    points = sound(vectors, id_col, vector_col)
    shards = max(1, -(-points.count() // shard_rows))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        if rows.id.duplicated().any():
            rows = rows.groupby("id", as_index=False).agg({"vector": lambda same: max(same, key=tuple), "shard": "first"})
        stacked, node = np.unique(np.stack(rows.vector), axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(stacked))
        place = np.argsort(order)[node.ravel()]
        ids = rows.id.groupby(place).agg(lambda x: sorted(x)[: most_results + 1])
        graph = Graph.build(same_length(stacked[order]))
        return pd.DataFrame(
            {
                "shard": [rows.shard.iloc[0]],
                "dimensions": [stacked.shape[1]],
                "most_results": [most_results],
                "ids": [ids.sort_index().tolist()],
                "vectors": [stacked[order].ravel()],
                "layer_sizes": [[len(layer) for layer in graph.layers]],
                "neighbours": [np.concatenate([layer.ravel() for layer in graph.layers])],
            }
        )

    return (
        points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
        .withColumn("dimensions", F.size("vector"))
        .repartition(shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInPandas(build, SHARD_ROW)
        .checkpoint()
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank from 1, id, score) of each query's ``count`` nearest vectors found.

    The vector with the query's own id is not a result.  Scores are inner products in double
    precision; equal scores are ranked by id.  Unusable queries have no results.  Of queries that
    share an id, the longest vector is searched for, and of equally long ones the largest.
    """
    dimensions = F.size("vector").alias("dimensions")
    one = sound(queries, id_col, vector_col).groupBy("id").agg(F.max(F.struct(dimensions, "vector")).alias("one"))
    asked = one.select("id", "one.vector", "one.dimensions")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = index.select(F.col("shard").alias("shard"), F.col("dimensions").alias("dimensions"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).join(shards, "dimensions")
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["shard", "dimensions", "block"]

    def answer(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            row = shard.iloc[0]
            if count > row.most_results:
                raise ValueError(f"the index was built for {row.most_results} results, not {count}")
            vectors = np.asarray(row.vectors).reshape(-1, row.dimensions)
            sizes = np.asarray(row.layer_sizes)
            flat = np.split(np.asarray(row.neighbours), np.cumsum(2 * LINKS * sizes)[:-1])
            graph = Graph(same_length(vectors), [part.reshape(-1, 2 * LINKS) for part in flat])
            for start in range(0, len(block), TOGETHER):
                part = block.iloc[start : start + TOGETHER]
                asked = np.stack(part.vector)
                nodes, _ = graph.search(np.column_stack((asked, np.zeros(len(asked)))).astype(np.float32), count)
                exact = np.einsum("qed,qd->qe", vectors[nodes], asked)
                exact[nodes < 0] = -np.inf
                best = np.argsort(-exact, axis=1, kind="stable")[:, : count + 1]
                nodes, exact = np.take_along_axis(nodes, best, 1), np.take_along_axis(exact, best, 1)
                for query, found, scores in zip(part.id, nodes, exact):
                    rows = [
                        (query, other, score)
                        for node, score in zip(found, scores)
                        if node >= 0
                        for other in row.ids[node]
                        if other != query
                    ]
                    out += sorted(rows, key=lambda x: (-x[2], x[1]))[:count]
        return pd.DataFrame(out, columns=["query_id", id_col, "score"])

    found = (
        copies.groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInPandas(answer, f"query_id long, {id_col} long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", id_col, "score")
    )
