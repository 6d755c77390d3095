"""Stored state: made anew when a table is replaced in place, found again by another process."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Doubles a number per round and, in the first process, stops in round 3.
COUNTING = """
import sys
from pyspark.sql import SparkSession, functions as F
from arcflow.operators.rounds import iterate_by_graph
folder, stop_at = sys.argv[1], int(sys.argv[2])
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", folder).config("spark.sql.shuffle.partitions", "2").getOrCreate())
def step(state, r):
    if r == stop_at:
        sys.exit(3)
    print("ROUND", r)
    return state.select("graph_id", (F.col("x") * 2).alias("x"))
def summarize(state, r):
    return state.groupBy("graph_id").agg((F.min("x") >= 32).alias("stop"))
init = spark.createDataFrame([(1, 1)], "graph_id long, x long")
res = iterate_by_graph(spark, job="counting", key_parts=["fixed"], init=init, step=step, summarize=summarize,
                       max_rounds=None)
print("FINAL", res.final.first().x)
"""


def test_rounds_resume_in_another_process(tmp_path):
    def run(stop_at):
        env = os.environ | {"PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
        return subprocess.run([sys.executable, "-c", COUNTING, str(tmp_path), str(stop_at)], env=env,
                              capture_output=True, text=True, timeout=300)

    first = run(3)
    assert first.returncode == 3 and "ROUND 2" in first.stdout
    second = run(0)
    assert "FINAL 32" in second.stdout, second.stderr[-2000:]
    assert "ROUND 2" not in second.stdout and "ROUND 3" in second.stdout


def write_graph(spark, folder, targets):
    """One graph of three vertices with an arc from each to the given target."""
    def write(name, rows, schema):
        # Always the same file name, as when a table is replaced in place.
        spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{folder}/{name}.parquet")

    write("graph_meta", [(1, 3, 3, True)], "graph_id long, n_nodes long, n_edges long, directed boolean")
    write("csr_indptr", [(1, p, p) for p in range(4)], "graph_id long, pos long, ptr long")
    write("csr_indices", [(1, p, t) for p, t in enumerate(targets)], "graph_id long, pos long, target long")
