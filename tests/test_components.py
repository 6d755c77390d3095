"""Components of all sound graphs, against a plain union of sets."""

from arcflow.plans import graph_jobs

from compare import data_dir


def test_components_equal_merged_sets(spark):
    base = data_dir("sf0.001")
    sg = graph_jobs.sound_graphs(spark, base)
    parent = {(r.graph_id, r.id): r.id for r in sg.vertices.collect()}

    def root(g, v):
        while parent[g, v] != v:
            parent[g, v] = v = parent[g, parent[g, v]]
        return v

    for r in sg.arc_pairs().collect():
        a, b = sorted((root(r.graph_id, r.src), root(r.graph_id, r.dst)))
        parent[r.graph_id, b] = a
    got = {(r.graph_id, r.id): r.component for r in graph_jobs.connected_components(spark, base).collect()}
    assert got == {(g, v): root(g, v) for g, v in parent}
