"""The stored table of arcs: merges in any order, stopped merges, and files left untouched."""

import random

from arcflow.plans import change_jobs
from arcflow.sources.arc_table import ArcTable
from test_stored_state import write_graph

ROW = "graph_id long, src long, dst long, present boolean, event_time long, change_id long"


def pairs(table):
    return {tuple(r) for r in table.arcs().collect()}


def test_latest_event_wins_in_any_order(spark, tmp_path):
    rng = random.Random(2)
    own = [(1, v, v + 1, True, None, None) for v in range(10)]
    changes = [(1, rng.randrange(10), rng.randrange(12), rng.random() < 0.5, rng.randrange(5), i) for i in range(80)]
    last = {}
    for row in sorted(own + changes, key=lambda r: (-1 if r[4] is None else r[4], r[5] or 0)):
        last[row[:3]] = row[3]
    for attempt in range(2):
        rng.shuffle(changes)
        table = ArcTable(spark, str(tmp_path / str(attempt)))
        table.merge(spark.createDataFrame(own + changes[:30], ROW), {})
        table.merge(spark.createDataFrame(changes[20:], ROW), {})  # ten changes come twice
        assert pairs(ArcTable(spark, table.root)) == {pair for pair, present in last.items() if present}


def test_a_small_change_leaves_other_files_and_a_stopped_merge_nothing(spark, tmp_path, monkeypatch):
    table = ArcTable(spark, str(tmp_path))
    table.merge(spark.createDataFrame([(1, v, 0, True, None, None) for v in range(500)], ROW), {"file": ["a"]})
    files = set(table.arcs().inputFiles())
    change = spark.createDataFrame([(1, 7, 0, False, 3, 1)], ROW)
    with monkeypatch.context() as patched:
        patched.setattr(spark, "createDataFrame", lambda *_: 1 / 0)  # the log can't be appended to
        try:
            table.merge(change, {"file": ["b"]})
        except ZeroDivisionError:
            pass
    assert ArcTable(spark, table.root).names("file") == {"a"}
    assert set(ArcTable(spark, table.root).arcs().inputFiles()) == files
    table.merge(change, {"file": ["b"]})
    again = ArcTable(spark, table.root)
    assert pairs(again) == {(1, v, 0) for v in range(500) if v != 7}
    assert len(files - set(again.arcs().inputFiles())) == 1 and len(files) > 60


def test_only_new_change_files_are_merged(spark, tmp_path):
    folder = str(tmp_path)
    write_graph(spark, folder, [0, 0, 0])
    schema = "change_id long, graph_id long, src long, dst long, op string, event_time timestamp, ingest_time timestamp"

    def deliver(*rows, mode="append"):
        times = [(i, 1, s, d, op, None, None) for i, s, d, op in rows]
        table = spark.createDataFrame(times, schema).selectExpr(
            "change_id", "graph_id", "src", "dst", "op", "timestamp_seconds(change_id) AS event_time", "ingest_time")
        table.coalesce(1).write.mode(mode).parquet(f"{folder}/arc_changes.parquet")
        return {(r.src, r.dst) for r in change_jobs.arc_changes_apply(spark, folder, f"{folder}/out").collect()}

    assert deliver((2, 1, 0, "remove"), (3, 9, 0, "add")) == {(0, 0), (2, 0)}
    assert deliver((1, 1, 0, "add"), (4, 1, 2, "ADD ")) == {(0, 0), (2, 0), (1, 2)}
    assert deliver((5, 0, 1, "add"), mode="overwrite") == {(0, 0), (1, 0), (2, 0), (0, 1)}
