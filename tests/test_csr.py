import random
import re

from pyspark.sql import functions as F

from arcflow import session
from arcflow.operators import csr
from arcflow.operators.graph import CsrCatalog
from arcflow.plans.graph_jobs import literal_arcs
from arcflow.session import spread
from graphs import TINY, csr_frames


def arcs_of(df):
    return sorted((r.graph_id, r.src, r.dst) for r in df.select("graph_id", "src", "dst").collect())


def expected_arcs(gid, n, ptr, target):
    return sorted((gid, v, target[i]) for v in range(n) for i in range(ptr[v], ptr[v + 1]))


def test_decode_matches_slices(spark, tiny):
    for name, (n, _, ptr, target) in TINY.items():
        sg = tiny(name).sound()
        assert arcs_of(sg.arcs) == expected_arcs(1, n, ptr, target), name


def test_decode_small_buckets_and_hub(spark):
    # A hub whose slice spans many buckets and several coarse chunks.
    n = 6
    deg = [40, 0, 3, 1, 0, 7]
    ptr = [0]
    for d in deg:
        ptr.append(ptr[-1] + d)
    rng = random.Random(3)
    target = [rng.randrange(n) for _ in range(ptr[-1])]
    cat = csr_frames(spark, {7: (n, True, ptr, target)})
    arcs = csr.decode_arcs(csr.vertex_slices(cat.offsets), cat.targets, width=2, coarse=8)
    assert arcs_of(arcs) == expected_arcs(7, n, ptr, target)
    got = {(r.src, r.slot) for r in arcs.collect()}
    assert got == {(v, k) for v in range(n) for k in range(deg[v])}


def test_sweep_equals_range_join(spark):
    """Slices that begin at, cross and span the sweep's ranges, and empty ones."""
    rng = random.Random(8)
    deg = [8, 0, 3, 21, 0, 0, 1, 4, 3, 16, 0]
    ptr = [sum(deg[:i]) for i in range(len(deg) + 1)]
    target = [rng.randrange(len(deg)) for _ in range(ptr[-1])]
    sg = csr_frames(spark, {7: (len(deg), True, ptr, target), 8: TINY["gaps"]}).sound()

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(csr.sweep_arcs(sg.slices, sg.targets, width=4)) == rows(csr.decode_arcs(sg.slices, sg.targets))
    # A missing slice leaves its positions without arcs.
    holes = sg.slices.where("src != 3")
    assert rows(csr.sweep_arcs(holes, sg.targets, width=4)) == rows(csr.decode_arcs(holes, sg.targets))


def test_literal_arcs_of_a_corrupt_offset(spark):
    cat = csr_frames(spark, {4: (3, True, [0, 10**15, 2, 3], [1, 2, 0])})
    assert arcs_of(literal_arcs(cat, [4])) == [(4, 0, 0), (4, 0, 1), (4, 0, 2), (4, 2, 0)]


def test_copied_graphs_count_each_arc_once(spark):
    cat = csr_frames(spark, {3: TINY["tiny_directed"], 4: TINY["tiny_undirected"]})
    doubled = cat.targets.unionByName(cat.targets.where("graph_id = 3"))
    sg = CsrCatalog(cat.sizes, cat.offsets, doubled).sound()
    assert sg.arrivals.count() == sg.arcs.count() == 16


def test_decode_ignores_row_order_and_copies(spark):
    n, d, ptr, target = TINY["tiny_directed"]
    cat = csr_frames(spark, {3: (n, d, ptr, target)})
    shuffled = cat.targets.unionByName(cat.targets).orderBy(F.rand(5))
    offsets = cat.offsets.unionByName(cat.offsets).orderBy(F.rand(6))
    arcs = csr.decode_arcs(csr.vertex_slices(offsets), shuffled)
    assert arcs_of(arcs) == expected_arcs(3, n, ptr, target)


def test_validation_reasons(spark):
    graphs = {
        1: TINY["tiny_directed"],
        2: (3, True, [0, 1, 2, 3], [1, 2, -1]),       # negative target
        3: (3, True, [0, 2, 1, 3], [1, 2, 0]),        # decreasing offset
        4: (3, True, [0, 1, 2], [1, 2]),              # missing sentinel
        5: (3, True, [0, 1, 2, 3], [1, 2, 5]),        # target beyond the vertex range
    }
    cat = csr_frames(spark, graphs)
    # Declared edges of graph 4 say 2 but the missing sentinel breaks the offset positions first.
    got = {r.graph_id: r.reason for r in cat.validation().collect()}
    assert got == {1: None, 2: "target_range", 3: "offset_order", 4: "offset_positions", 5: "target_range"}


def test_validation_unlisted_and_no_offsets(spark):
    cat = csr_frames(spark, {1: TINY["gaps"]})
    extra_meta = spark.createDataFrame([(9, 2, 0, True)], "graph_id long, n_nodes long, n_edges long, directed boolean")
    extra_off = spark.createDataFrame([(8, 0, 0), (8, 1, 0)], "graph_id long, pos long, ptr long")
    v = csr.validate(cat.sizes.unionByName(extra_meta), cat.offsets.unionByName(extra_off), cat.targets)
    got = {r.graph_id: (r.sound, r.reason) for r in v.collect()}
    assert got == {1: (True, None), 8: (False, "unlisted"), 9: (False, "no_offsets")}


def test_round_trip_encode_decode(spark):
    rng = random.Random(11)
    graphs = {}
    for gid in range(1, 4):
        n = rng.randrange(1, 30)
        deg = [rng.choice([0, 0, 1, 2, 5]) for _ in range(n)]
        ptr = [0]
        for d in deg:
            ptr.append(ptr[-1] + d)
        graphs[gid] = (n, True, ptr, [rng.randrange(n) for _ in range(ptr[-1])])
    cat = csr_frames(spark, graphs)
    sg = cat.sound()
    targets, offsets = csr.encode_csr(sg.arc_pairs(), sg.sizes)
    back = csr.decode_arcs(csr.vertex_slices(offsets), targets.select("graph_id", "pos", "target"))
    assert arcs_of(back) == arcs_of(sg.arcs)
    for gid, (n, _, ptr, target) in graphs.items():
        offs = sorted((r.pos, r.ptr) for r in offsets.where(F.col("graph_id") == gid).collect())
        assert [p for p, _ in offs] == list(range(n + 1))
        assert offs[-1][1] == len(target)
        assert all(a[1] <= b[1] for a, b in zip(offs, offs[1:]))


def test_vertex_range(spark):
    sizes = spark.createDataFrame([(1, 3), (2, 0), (3, 1)], "graph_id long, n_nodes long")
    got = sorted((r.graph_id, r.id) for r in csr.vertex_range(sizes).collect())
    assert got == [(1, 0), (1, 1), (1, 2), (3, 0)]


def test_plans_have_no_nested_loop_or_global_window(spark, tiny):
    sg = tiny("tiny_directed").sound()
    for df in (sg.arcs, sg.slices):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        # Windows never hold more than a range of positions of a graph.
        windows = re.findall(r"windowspecdefinition\(([^)]*)", plan)
        assert all(re.match(r"graph_id#\w+, bucket#\w+, pos#", window) for window in windows)


def test_copies_of_targets_give_one_arc_each(spark):
    cat = csr_frames(spark, {1: TINY["tiny_directed"]})
    sg = cat.sound()
    twice = sg.targets.unionByName(sg.targets)
    found = csr.sweep_arcs(sg.slices, twice, width=4)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, sg.arcs.collect()))


def test_tasks_grow_in_number_with_the_arcs(spark, monkeypatch):
    """However few shuffle partitions are set, a task gets about as many rows as named."""
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    n = 5000
    sg = csr_frames(spark, {1: (n, True, list(range(n + 1)), [(7 * v) % n for v in range(n)])}).sound()
    for df, rows in ((sg.arrivals, n), (spread(sg.arc_pairs(), sg.n_arcs, "graph_id", "src", "dst"), n)):
        assert df.rdd.getNumPartitions() == n // 100
        assert df.count() == rows
