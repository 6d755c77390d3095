import math
import random

import pandas as pd
from pyspark.sql import functions as F

from arcflow.operators import sketches
from arcflow.operators.sketches import _misra_gries
from arcflow.plans import graph_jobs
from compare import data_dir


def test_distinct_arcs_within_two_percent(spark):
    base = data_dir("sf0.01")
    est = {r.graph_id: r.distinct_arcs_estimate for r in graph_jobs.approx_distinct_arcs(spark, base).collect()}
    exact = {r.graph_id: r.distinct_arcs for r in graph_jobs.arc_multiplicity(spark, base).collect()}
    assert est.keys() == exact.keys()
    for g, v in exact.items():
        assert abs(est[g] - v) <= 0.02 * v, g


def test_degree_quantiles_within_one_percent_of_rank(spark):
    base = data_dir("sf0.01")
    q = {r.graph_id: r for r in graph_jobs.approx_degree_quantiles(spark, base).collect()}
    per = {}
    for r in graph_jobs.degrees(spark, base).select("graph_id", "degree").collect():
        per.setdefault(r.graph_id, []).append(r.degree)
    for g, ds in per.items():
        ds.sort()
        n = len(ds)
        slack = max(1, math.floor(0.01 * n))
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            k = math.ceil(p * n)
            window = ds[max(0, k - 1 - slack): min(n, k + slack)]
            assert getattr(q[g], name) in window, (g, name)


def test_misra_gries_reduction():
    s = pd.Series([5, 3, 2, 1, 7], index=pd.MultiIndex.from_tuples([(1, 10), (1, 11), (1, 12), (1, 13), (2, 5)]))
    assert _misra_gries(s, 2).to_dict() == {(2, 5): 7, (1, 10): 3, (1, 11): 1}


def test_heavy_hitters_bounds_on_skewed_data(spark):
    rng = random.Random(2)
    # A made-up arc stream: item 0 gets a third of the rows, a few items a few percent.
    rows = [(1, 0)] * 3000 + [(1, v) for v in (1, 2, 3) for _ in range(300)] + [(1, rng.randrange(10, 5000)) for _ in range(5100)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "graph_id long, dst long").repartition(7)
    est = {r.dst: r.est for r in sketches.heavy_hitters(df, "graph_id", "dst", 100).collect()}
    m = len(rows)
    true = pd.Series([d for _, d in rows]).value_counts().to_dict()
    for v, c in true.items():
        if v in est:
            assert true[v] - m / 101 <= est[v] <= true[v]
        else:
            assert c <= m / 101


def test_heavy_hitter_targets_error_bounds(spark):
    base = data_dir("sf0.01")
    got = {(r.graph_id, r.id): r.est_in_degree for r in graph_jobs.heavy_hitter_targets(spark, base).collect()}
    ind = graph_jobs.in_degrees(spark, base)
    m = {r.graph_id: r.m for r in ind.groupBy("graph_id").agg(F.sum("in_degree").alias("m")).collect()}
    for r in ind.collect():
        key = (r.graph_id, r.id)
        if r.in_degree >= 0.01 * m[r.graph_id]:
            assert key in got
        if r.in_degree < 0.005 * m[r.graph_id]:
            assert key not in got
        if key in got:
            assert abs(got[key] - r.in_degree) <= 0.001 * m[r.graph_id]
