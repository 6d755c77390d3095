"""Programs given as expressions: against plain loops, and their rules for votes and messages."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from arcflow.operators.vertex_program import (
    SALT_CHUNK,
    ArcGraphs,
    VertexProgram,
    deliver,
    run_program,
    salted_arcs,
)
from graphs import csr_frames


@pytest.fixture(scope="module")
def graphs(spark):
    """Random graphs, one with a hub, repeated arcs and self-loops; and one without arcs."""
    rng = random.Random(4)
    made = {9: (3, True, [0, 0, 0, 0], [])}
    for gid, n in ((1, 12), (2, 30), (3, 25)):
        ptr, target = [0], []
        for v in range(n):
            own = [rng.randrange(n) for _ in range(rng.choice((0, 1, 2, 5)))]
            if gid == 2:
                own = [*range(n), 3] if v == 0 else [0, *own]
            target += own
            ptr.append(len(target))
        made[gid] = (n, True, ptr, target)
    return made, csr_frames(spark, made).sound()


def arcs_of(graph):
    n, _, ptr, target = graph
    return [(v, w) for v in range(n) for w in target[ptr[v] : ptr[v + 1]]]


def test_any_aggregate_constant_values_and_cap(spark, graphs):
    """The largest id that reaches a vertex within two rounds, with a value that never changes."""
    made, sound = graphs
    program = VertexProgram(
        values={"kept": ("id * 10", None), "top": ("id", F.greatest("top", "message"))},
        message="top", combine="max(message)", summary={"tops": "sum(top)"})
    result = run_program(spark, sound, program, max_rounds=2)
    want = {}
    for gid, graph in made.items():
        top = list(range(graph[0]))
        for _ in range(2):
            top = [max([top[v], *(top[u] for u, w in arcs_of(graph) if w == v)]) for v in range(graph[0])]
        want |= {(gid, v): (v * 10, x) for v, x in enumerate(top)}
    assert {(r.graph_id, r.id): (r.kept, r.top) for r in result.final.collect()} == want
    assert {(r.graph_id, r["round"]) for r in result.manifest.collect()} == {(g, r) for g in made for r in (1, 2)}


def test_names_with_a_meaning_are_refused():
    for name in ("id", "message", "active"):
        with pytest.raises(ValueError):
            VertexProgram(values={name: ("0", None)}, message="1", combine="sum(message)")


def test_a_hub_of_an_arc_table_is_cut_into_chunks(spark, small_broadcasts):
    arcs = spark.range(SALT_CHUNK + 1).selectExpr("1L AS graph_id", "0L AS src", "id AS dst").union(
        spark.sql("SELECT 1L, 5L, 0L"))
    sizes = spark.sql(f"SELECT 1L AS graph_id, {SALT_CHUNK + 1}L AS n_nodes")
    table = ArcGraphs(ids=[1], sizes=sizes, arc_table=arcs)
    salted = salted_arcs(table.arcs)
    assert {tuple(r) for r in salted.select("src", "salt").distinct().collect()} == {(0, 0), (0, 1), (5, 0)}
    received = deliver(salted, table.out_degrees.withColumn("message", F.lit(1)), F.sum("message"))
    assert received.agg(F.count("*"), F.sum("message")).first() == (SALT_CHUNK + 1, SALT_CHUNK + 2)
