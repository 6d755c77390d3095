import datetime as dt

from pyspark.sql import functions as F

from arcflow.functions.formatting import bytes_human, heap_gib, json_object_or_null, payload_field, two_decimals
from arcflow.operators import runs as ops
from arcflow.sources.results_csv import read_result_files


def one_col(spark, values, expr, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_bytes_human(spark):
    got = one_col(spark, [0, 1023, 1152, 1048575, 1024 ** 5], bytes_human, "long")
    assert got == ["0.00 B", "1023.00 B", "1.12 KiB", "1024.00 KiB", "1024.00 TiB"]


def test_two_decimals_ties_on_binary_value(spark):
    vals = [0.125, 0.375, 2.675, 1.005, 12345.678, 28.925]
    got = one_col(spark, vals, two_decimals, "double")
    assert got == ["%.2f" % v for v in vals]


def test_heap_sizes(spark):
    got = one_col(spark, ["16g", "16G", " 16g", "16384m", "8g ", "lots", None], heap_gib, "string")
    assert got == [16.0, 16.0, 16.0, 16.0, 8.0, None, None]


def samples(spark, rows):
    return spark.createDataFrame(rows, "run_id long, tick long, pid long, rss_bytes long, sampled_at timestamp")


def test_peak_is_largest_tick_sum(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(1, 0, 10, 100, t0), (1, 0, 11, 50, t0), (1, 1, 10, 20, t0), (1, 1, 11, 120, t0), (1, 1, 12, None, t0),
            (1, 1, 11, 120, t0)]  # the last row is a redelivered copy
    got = ops.peak_memory(samples(spark, rows)).collect()
    # Largest per-tick sum (150), not the sum of per-process peaks (220).
    assert [(r.run_id, r.peak_rss_bytes, r.samples) for r in got] == [(1, 150, 2)]


def logs(spark, rows):
    return spark.createDataFrame(rows, "run_id long, line_no long, line string")


def test_last_result_rules(spark):
    # Console lines made up for the test: a valid, a carriage-returned, an echoed,
    # a truncated and an indented result line.
    rows = [
        (1, 1, 'RESULT_JSON={"a": 1}'), (1, 2, 'RESULT_JSON={"a": 2}\r'), (1, 3, 'INFO echo RESULT_JSON={"a": 3}'),
        (2, 1, 'RESULT_JSON={"a": 1}'), (2, 2, 'RESULT_JSON={"a": '),
        (3, 1, '  RESULT_JSON={"a": 1}'), (3, 2, "done"),
    ]
    got = {r.run_id: (r.result_line_no, r.payload) for r in ops.last_result(logs(spark, rows)).collect()}
    assert got == {1: (2, '{"a": 2}'), 2: (2, None), 3: (None, None)}


def test_run_record_fields(spark):
    # Runs, readings and a result line made up for the test.
    runs = spark.createDataFrame([(1, "native_csr", 5, 0), (2, "library_rank", 5, 1), (3, "x", 5, None)],
                                 "run_id long, engine string, graph_id long, returncode int")
    lg = logs(spark, [(1, 1, 'RESULT_JSON={"n_nodes": 10, "n_edges": "7", "total_seconds": 3, "directed": true}')])
    t0 = dt.datetime(2026, 3, 1)
    rec = ops.run_records(runs, samples(spark, [(1, 0, 1, 1152, t0)]), lg)
    got = {r.run_id: r.asDict() for r in rec.collect()}
    assert got[1]["peak_rss_human"] == "1.12 KiB" and got[1]["error"] is None
    assert (got[1]["n_nodes"], got[1]["n_edges"], got[1]["total_seconds"], got[1]["directed"]) == (10, None, 3.0, True)
    assert got[2]["error"] == "child process failed" and got[2]["peak_rss_bytes"] == 0
    assert got[3]["error"] == "child process failed"
    status = {r.run_id: (r.status, r.total_text) for r in ops.run_status(rec).collect()}
    assert status == {1: ("ok", "3.00s"), 2: ("failed", "n/a"), 3: ("failed", "n/a")}


def test_phase_durations(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, 1, "start", t), (1, 2, "loaded ", t + dt.timedelta(seconds=2)), (1, 3, "built", t + dt.timedelta(seconds=5)),
            (1, 4, "ranked", t + dt.timedelta(seconds=9)), (1, 5, "ranked", None), (2, 1, "start", t)]
    marks = spark.createDataFrame(rows, "run_id long, seq long, phase string, ts timestamp")
    got = {r.run_id: r for r in ops.phase_durations(marks).collect()}
    assert got[1].total_seconds == 9.0 and got[1].marks == 4
    assert got[1].phase_seconds == {"loaded": 2.0, "built": 3.0, "ranked": 4.0}
    assert got[2].total_seconds == 0.0 and got[2].phase_seconds == {}


def test_schema_union_first_seen_order(spark):
    rec = spark.createDataFrame(
        [(2, '{"b": 1, "a": 2}', None), (1, '{"a": 1}', "child process failed"), (3, '{"c": 1, "engine": 2}', None)],
        "run_id long, payload string, error string")
    got = [r.column_name for r in ops.results_schema_union(rec).orderBy("position").collect()]
    assert got == ["engine", "returncode", "peak_rss_bytes", "peak_rss_human", "samples", "a", "error", "b", "c"]


def test_error_classes(spark):
    # Error lines made up for the test.
    rows = [(1, 1, "ok"), (1, 2, 'Exception in thread "main" java.lang.OutOfMemoryError: Java heap space '),
            (1, 3, "x.YError: later"), (2, 1, "MemoryError: unable to allocate CSR buffer"), (3, 1, "fine")]
    got = {r.run_id: (r.line_no, r.error_class, r.message) for r in ops.log_error_classes(logs(spark, rows)).collect()}
    assert got == {1: (2, "java.lang.OutOfMemoryError", "Java heap space"),
                   2: (1, "MemoryError", "unable to allocate CSR buffer")}


def test_only_whole_json_objects_are_results(spark):
    # Result lines made up for the test.
    texts = {
        '{"a":1}': True, '{"a":{"b":[1,2]},"c":"}"}': True, "{}": True,
        '{"a":1} x}': False, '{"a":1}{"b":2}': False, "{'a': 1}": False, '{"a":1},{"b":2}': False,
        '{"a":1}] [{}': False, '{"a":1},"x":{"b":2}': False, "[1]": False, '{"a":NaN}': False, '{"a":1': False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.kept is not None for r in df.select("text", json_object_or_null(F.col("text")).alias("kept")).collect()}
    assert got == texts


def test_quoted_numbers_are_text(spark):
    df = spark.createDataFrame([('{"t":"NaN"}',), ('{"t":"1"}',), ('{"t":1.5}',), ('{"t":2}',)], "p string")
    assert [r[0] for r in df.select(payload_field(F.col("p"), "t", "double")).collect()] == [None, None, 1.5, 2.0]


def test_result_files_with_quoted_line_breaks(spark, tmp_path):
    # Result files made up for the test.
    (tmp_path / "1.csv").write_bytes(b'returncode,"a ""b""","c\nd"\r\n0,"x,\r\ny",\r\n')
    (tmp_path / "2.csv").write_text("returncode,error\n")
    rows, errors = read_result_files(spark, str(tmp_path))
    assert [(r.scenario, r.fields) for r in rows.collect()] == [
        ("1", {"returncode": "0", 'a "b"': "x,\r\ny", "c\nd": ""})]
    assert sorted(r.file for r in errors.collect()) == ["2.csv"]
