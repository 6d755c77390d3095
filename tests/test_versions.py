"""Exports compared with each other and with the changes between them; graphs from two tables."""

import pytest

from arcflow.operators import versions
from arcflow.operators.checked_graph import CheckedGraph


def exports(spark, graphs):
    """``graphs``: (graph_id, version) -> (declared size, arcs as lists of targets, export hour)."""
    sizes, offsets, targets = [], [], []
    for (gid, version), (n, lists, hour) in graphs.items():
        flat = [t for own in lists for t in own]
        sizes.append((gid, version, n, len(flat), hour))
        offsets += [(gid, version, i, sum(map(len, lists[:i]))) for i in range(len(lists) + 1)]
        targets += [(gid, version, i, t) for i, t in enumerate(flat)]
    key = "graph_id long, version long"
    return versions.Exports(
        spark.createDataFrame(sizes, f"{key}, n_nodes long, n_edges long, exported_at long"),
        spark.createDataFrame(offsets, f"{key}, pos long, ptr long"),
        spark.createDataFrame(targets, f"{key}, pos long, target long"),
    )


GRAPHS = {
    (1, 1): (3, [[1, 1], [2], [0]], None),
    (1, 2): (4, [[1], [2], []], 5),  # unsound: declares a vertex too many
    (1, 3): (3, [[1], [2, 2], [1]], 9),
    (2, 1): (2, [[1], [9]], None),  # unsound: a target out of range
    (2, 2): (2, [[1], [0]], 5),
    (3, 1): (2, [[], []], None),
    (3, 2): (2, [[], []], 5),
}


def test_differences_skip_unsound_exports(spark):
    got = {tuple(r) for r in versions.snapshot_diff(exports(spark, GRAPHS)).collect()}
    assert got == {
        (1, 3, 1, 0, 1, "remove", 2, 1), (1, 3, 1, 1, 2, "add", 1, 2),
        (1, 3, 1, 2, 0, "remove", 1, 0), (1, 3, 1, 2, 1, "add", 0, 1),
    }


def test_replay_takes_the_latest_change_up_to_the_export(spark):
    changes = spark.createDataFrame(
        [
            (1, 1, 2, 0, "remove", 3), (2, 1, 2, 1, " ADD", 9), (2, 1, 2, 1, " ADD", 9),  # delivered twice
            (3, 1, 0, 2, "add", 4), (4, 1, 0, 2, "remove", 4),  # equal times: the larger id decides
            (5, 1, 1, 2, "remove", 10), (6, 1, 0, 7, "add", 1), (7, 1, 0, 0, "add", 2), (8, 2, 0, 0, "add", 2),
        ],
        "change_id long, graph_id long, src long, dst long, op string, event_time long")
    got = {tuple(r) for r in versions.replay(exports(spark, GRAPHS), changes).collect()}
    assert got == {(1, 3, 0, 1, True, True), (1, 3, 1, 2, True, True), (1, 3, 2, 1, True, True),
                   (1, 3, 0, 0, True, False)}


def test_tables_are_checked_before_any_job(spark, monkeypatch):
    people = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, name string")
    arcs = spark.createDataFrame([(1, 2, 5), (2, 1, 6), (1, 3, 7), (None, 1, 8)], "src long, dst long, weight int")
    for vertices, table in (
        (people.drop("id"), arcs), (people, arcs.drop("src")), (people, arcs.drop("dst")),
        (people.selectExpr("CAST(id AS STRING) AS id"), arcs),
    ):
        with pytest.raises(ValueError):
            CheckedGraph.from_tables(vertices, table)
    graph = CheckedGraph.from_tables(people, arcs)
    assert sorted(r.weight for r in graph.arcs.collect()) == [5, 6]
    assert sorted(r.weight for r in graph.dangling.collect()) == [7, 8]


def test_checked_arcs_stay_where_they_are(spark):
    """Only ids without a vertex travel to the arcs, and no arc is shuffled to be checked."""
    people = spark.createDataFrame([(i,) for i in range(1, 100)], "id long")
    arcs = spark.range(1000).selectExpr("id % 101 AS src", "id % 97 AS dst")
    graph = CheckedGraph.from_tables(people, arcs)
    assert graph.arcs.count() + graph.dangling.count() == 1000
    assert graph.dangling.where("src BETWEEN 1 AND 99 AND dst BETWEEN 1 AND 99").count() == 0
    assert "hashpartitioning" not in graph.arcs._jdf.queryExecution().executedPlan().toString()
