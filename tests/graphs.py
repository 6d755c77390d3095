"""Small CSR graphs built by the tests, including awkward ones."""

from __future__ import annotations

from arcflow.operators.graph import CsrCatalog

# name: (n_nodes, directed, offsets, targets)
TINY = {
    # A triangle with a tail, both directions stored.
    "tiny_undirected": (4, False, [0, 3, 5, 7, 8], [1, 2, 3, 0, 2, 0, 1, 0]),
    # Repeated arcs, a self-loop, a vertex nothing points to, a sink and an isolated vertex.
    "tiny_directed": (6, True, [0, 3, 5, 7, 8, 8, 8], [1, 2, 2, 2, 4, 0, 2, 2]),
    # No arcs at all.
    "no_arcs": (3, True, [0, 0, 0, 0], []),
    # Empty slices at the start and in the middle.
    "gaps": (5, True, [0, 0, 2, 2, 3, 4], [3, 4, 0, 1]),
}


def csr_frames(spark, graphs: dict[int, tuple]):
    meta, offs, tgts = [], [], []
    for gid, (n, directed, ptr, target) in graphs.items():
        meta.append((gid, n, len(target), directed))
        offs += [(gid, i, p) for i, p in enumerate(ptr)]
        tgts += [(gid, i, t) for i, t in enumerate(target)]
    sizes = spark.createDataFrame(meta, "graph_id long, n_nodes long, n_edges long, directed boolean")
    offsets = spark.createDataFrame(offs, "graph_id long, pos long, ptr long")
    targets = spark.createDataFrame(tgts, "graph_id long, pos long, target long")
    return CsrCatalog(sizes, offsets, targets)


def tiny_catalog(spark, name: str, gid: int = 1) -> CsrCatalog:
    return csr_frames(spark, {gid: TINY[name]})
