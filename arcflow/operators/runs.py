"""Run analytics: memory samples, console logs, phase marks and run records of many runs.

A benchmark run leaves four kinds of rows: its configuration (``bench_runs``), the
resident memory of each of its processes at each sampling tick (``rss_samples``), its
console lines (``run_logs``) and its phase marks (``phase_marks``).  These operators
reduce them to per-run records and summaries.  Aggregations are keyed by run and
tick (or finer) and combined map-side, so a run with a very large number of samples
is summed in pieces rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions.formatting import (
    RESULT_MARKER, bytes_human, heap_gib, json_object_or_null, micros_between, payload_field, strip_space,
    two_decimals,
)
from arcflow.session import join_small

BASE_RECORD_KEYS = ["engine", "returncode", "peak_rss_bytes", "peak_rss_human", "samples"]
FAILED_ERROR = "child process failed"
# Payload fields a run record lifts into typed columns.
RECORD_FIELDS = [
    ("n_nodes", "bigint"), ("n_edges", "bigint"), ("directed", "boolean"),
    ("total_seconds", "double"), ("score_count", "bigint"), ("iterations", "bigint"),
]


def tick_sums(samples: DataFrame) -> DataFrame:
    """One row per (run_id, tick): tick_sum (non-null readings summed, 0 if none),
    tick_time (earliest sampled_at), readings (the tick's (pid, rss_bytes) pairs).

    Copies of a reading share (pid, rss_bytes), so collecting the pairs as a set
    removes them during the map-side combine; a tick holds few processes.
    """
    t = samples.groupBy("run_id", "tick").agg(
        F.collect_set(F.struct("pid", "rss_bytes")).alias("readings"),
        F.min("sampled_at").alias("tick_time"),
    )
    total = F.aggregate("readings", F.lit(0).cast("long"),
                        lambda acc, r: acc + F.coalesce(r["rss_bytes"], F.lit(0).cast("long")))
    return t.withColumn("tick_sum", total)


def peak_memory(samples: DataFrame) -> DataFrame:
    """(run_id, peak_rss_bytes, samples): the largest per-tick sum and the tick count."""
    return tick_sums(samples).groupBy("run_id").agg(
        F.max("tick_sum").alias("peak_rss_bytes"), F.count("*").alias("samples"))


def sampling_coverage(samples: DataFrame) -> DataFrame:
    """Per run: ticks, max_tick, missing_ticks, processes, unreadable readings."""
    s = samples.dropDuplicates(["run_id", "tick", "pid"])
    return s.groupBy("run_id").agg(
        F.count_distinct("tick").alias("ticks"),
        F.max("tick").alias("max_tick"),
        F.count_distinct("pid").alias("processes"),
        F.count_if(F.col("rss_bytes").isNull()).alias("unreadable"),
    ).select("run_id", "ticks", "max_tick", (F.col("max_tick") + 1 - F.col("ticks")).alias("missing_ticks"),
             "processes", "unreadable")


def rss_per_second(samples: DataFrame) -> DataFrame:
    """Per run and elapsed second: the largest tick sum in it and its tick count."""
    t = tick_sums(samples)
    start = t.groupBy("run_id").agg(F.min("tick_time").alias("t0"))
    j = join_small(t, start, "run_id")
    sec = F.floor(micros_between(F.col("t0"), F.col("tick_time")) / 1_000_000).cast("long")
    return j.groupBy("run_id", sec.alias("second")).agg(
        F.max("tick_sum").alias("rss_bytes"), F.count("*").alias("ticks"))


def peak_tick_breakdown(samples: DataFrame) -> DataFrame:
    """Processes with a reading in each run's peak tick (largest sum, earliest on ties),
    with their share of that tick's sum."""
    t = tick_sums(samples)
    key = F.struct(F.col("tick_sum"), (-F.col("tick")).alias("neg_tick"))
    peak = t.groupBy("run_id").agg(F.max_by(F.struct("tick", "tick_sum", "readings"), key).alias("p"))
    rows = peak.select("run_id", "p.tick", "p.tick_sum", F.explode("p.readings").alias("r"))
    return rows.where(F.col("r.rss_bytes").isNotNull()).select(
        "run_id", F.col("r.pid").alias("pid"), "tick", F.col("r.rss_bytes").alias("rss_bytes"),
        F.when(F.col("tick_sum") != 0, F.col("r.rss_bytes") / F.col("tick_sum")).alias("share"),
    )


def last_result(logs: DataFrame) -> DataFrame:
    """(run_id, result_line_no, payload): the last line starting with the result marker,
    its payload trimmed and kept only if it is a JSON object."""
    logs = logs.dropDuplicates(["run_id", "line_no"])
    is_result = F.col("line").startswith(RESULT_MARKER)
    per = logs.groupBy("run_id").agg(
        F.max(F.when(is_result, F.col("line_no"))).alias("result_line_no"),
        F.max_by(F.when(is_result, F.col("line")), F.when(is_result, F.col("line_no"))).alias("line"),
    )
    text = strip_space(F.substring(F.col("line"), len(RESULT_MARKER) + 1, 1 << 30))
    return per.select("run_id", "result_line_no", json_object_or_null(text).alias("payload"))


def run_records(runs: DataFrame, samples: DataFrame, logs: DataFrame) -> DataFrame:
    """One record per run: exit code, peak memory (bytes and printed), samples, error,
    typed result fields and the raw payload."""
    peaks = peak_memory(samples)
    results = last_result(logs)
    r = runs.select("run_id", "engine", "graph_id", "returncode").join(peaks, "run_id", "left").join(
        results.select("run_id", "payload"), "run_id", "left")
    peak = F.coalesce(F.col("peak_rss_bytes"), F.lit(0).cast("long"))
    cols = [
        "run_id", "engine", F.col("returncode").cast("int").alias("returncode"),
        peak.alias("peak_rss_bytes"), bytes_human(peak).alias("peak_rss_human"),
        F.coalesce(F.col("samples"), F.lit(0).cast("long")).alias("samples"),
        F.when(F.col("returncode").isNull() | (F.col("returncode") != 0), F.lit(FAILED_ERROR)).alias("error"),
    ]
    cols += [payload_field(F.col("payload"), k, t).alias(k) for k, t in RECORD_FIELDS]
    cols += ["payload", "graph_id"]
    return r.select(*cols)


def run_status(records: DataFrame) -> DataFrame:
    """ok / failed with printed peak memory and total time (``28.93s`` or ``n/a``)."""
    status = F.when(F.col("returncode") == 0, F.lit("ok")).otherwise(F.lit("failed"))
    total = F.when(F.col("total_seconds").isNull(), F.lit("n/a")).otherwise(
        F.concat(two_decimals(F.col("total_seconds")), F.lit("s")))
    return records.select("run_id", "engine", status.alias("status"), "peak_rss_human", total.alias("total_text"))


def record_keys(records: DataFrame) -> DataFrame:
    """(run_id, idx, key): each record's keys in order — the base keys, the payload's
    keys in text order (skipping any already listed), then ``error`` when set."""
    base = F.array(*[F.lit(k) for k in BASE_RECORD_KEYS])
    payload_keys = F.coalesce(F.json_object_keys("payload"), F.array().cast("array<string>"))
    err = F.when(F.col("error").isNotNull(), F.array(F.lit("error"))).otherwise(F.array().cast("array<string>"))
    keys = F.array_distinct(F.concat(base, payload_keys, err))
    return records.select("run_id", F.posexplode(keys).alias("idx", "key"))


def results_schema_union(records: DataFrame) -> DataFrame:
    """Header of the combined results file: (position, column_name), keys in order of
    first appearance over records taken by ascending run_id.

    The per-key first appearance is a map-side-combined aggregation; only the distinct
    keys (a few dozen) are then ordered.
    """
    k = record_keys(records)
    first = k.groupBy("key").agg(F.min(F.struct("run_id", "idx")).alias("first"))
    # A window over the distinct keys only (a few dozen rows).
    w = Window.orderBy("first")
    return first.select(F.row_number().over(w).cast("int").alias("position"), F.col("key").alias("column_name"))


def phase_durations(marks: DataFrame) -> DataFrame:
    """Per run: marks, first and last phase, total span and seconds per phase name."""
    m = marks.dropDuplicates(["run_id", "seq"]).where(F.col("ts").isNotNull()).withColumn(
        "phase", F.trim("phase"))
    w = Window.partitionBy("run_id").orderBy("seq")
    m = m.withColumn("prev_ts", F.lag("ts").over(w))
    m = m.withColumn("secs", micros_between(F.col("prev_ts"), F.col("ts")) / 1e6)
    per_phase = m.where(F.col("prev_ts").isNotNull()).groupBy("run_id", "phase").agg(F.sum("secs").alias("secs"))
    maps = per_phase.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("phase", "secs"))).alias("phase_seconds"))
    per_run = m.groupBy("run_id").agg(
        F.count("*").alias("marks"),
        F.min_by("phase", "seq").alias("first_phase"),
        F.max_by("phase", "seq").alias("last_phase"),
        (micros_between(F.min_by("ts", "seq"), F.max_by("ts", "seq")) / 1e6).alias("total_seconds"),
    )
    empty = F.create_map().cast("map<string,double>")
    return per_run.join(maps, "run_id", "left").select(
        "run_id", "marks", "first_phase", "last_phase", "total_seconds",
        F.coalesce("phase_seconds", empty).alias("phase_seconds"))


def phase_time_share(runs: DataFrame, durations: DataFrame) -> DataFrame:
    """Per engine and phase: runs having the phase and its share of the engine's total time."""
    ok = runs.where(F.col("returncode") == 0).select("run_id", "engine").join(
        durations.where(F.col("total_seconds") > 0), "run_id")
    totals = ok.groupBy("engine").agg(F.sum("total_seconds").alias("engine_total"))
    ph = ok.select("engine", "run_id", F.explode("phase_seconds").alias("phase", "secs"))
    per = ph.groupBy("engine", "phase").agg(F.count_distinct("run_id").alias("runs"), F.sum("secs").alias("secs"))
    return per.join(totals, "engine").select("engine", "phase", "runs",
                                             (F.col("secs") / F.col("engine_total")).alias("share"))


def memory_by_config(runs: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per engine and heap size (GiB): runs, failures, failure rate and largest peak."""
    r = runs.select("run_id", "engine", heap_gib(F.col("driver_memory")).alias("heap_gib"), "returncode")
    r = r.join(peaks.select("run_id", "peak_rss_bytes"), "run_id", "left")
    failed = F.col("returncode").isNull() | (F.col("returncode") != 0)
    return r.groupBy("engine", "heap_gib").agg(
        F.count("*").alias("runs"), F.count_if(failed).alias("failed"),
        (F.count_if(failed) / F.count("*")).alias("failure_rate"),
        F.max("peak_rss_bytes").alias("max_peak_rss_bytes"),
    )


def result_consistency(runs: DataFrame, results: DataFrame, meta: DataFrame) -> DataFrame:
    """Per run with a result payload: printed sizes beside the catalog's declared sizes."""
    r = runs.select("run_id", "graph_id").join(results.where(F.col("payload").isNotNull()), "run_id")
    m = meta.select("graph_id", F.col("n_nodes").alias("declared_n_nodes"),
                    F.col("n_edges").alias("declared_n_edges"))
    j = r.join(m, "graph_id", "left")
    pn = payload_field(F.col("payload"), "n_nodes", "bigint")
    pe = payload_field(F.col("payload"), "n_edges", "bigint")
    j = j.select("run_id", "graph_id", pn.alias("payload_n_nodes"), "declared_n_nodes",
                 pe.alias("payload_n_edges"), "declared_n_edges")
    ok = (F.col("payload_n_nodes") == F.col("declared_n_nodes")) & (F.col("payload_n_edges") == F.col("declared_n_edges"))
    return j.withColumn("consistent", F.coalesce(ok, F.lit(False)))


def log_error_classes(logs: DataFrame) -> DataFrame:
    """Each run's first line containing ``Error:``: the error class before it and the message."""
    logs = logs.dropDuplicates(["run_id", "line_no"])
    first = logs.where(F.col("line").contains("Error:")).groupBy("run_id").agg(
        F.min("line_no").alias("line_no"), F.min_by("line", "line_no").alias("line"))
    cls = F.concat(F.regexp_extract("line", r"([A-Za-z0-9._$]*)Error:", 1), F.lit("Error"))
    after = F.expr("substring(line, instr(line, 'Error:') + 6)")
    return first.select("run_id", "line_no", cls.alias("error_class"), strip_space(after).alias("message"))


def top_runs(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` slowest successful runs of each engine."""
    ok = records.where((F.col("returncode") == 0) & F.col("total_seconds").isNotNull())
    w = Window.partitionBy("engine").orderBy(F.col("total_seconds").desc(), F.col("run_id").asc())
    return ok.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k).select(
        "engine", F.col("position").cast("int"), "run_id", "graph_id", "total_seconds")


def engine_speedup(records: DataFrame) -> DataFrame:
    """Per graph and engine: median successful total time and speed relative to the
    in-memory CSR engine on the same graph."""
    ok = records.where((F.col("returncode") == 0) & F.col("total_seconds").isNotNull())
    med = ok.groupBy("graph_id", "engine").agg(
        F.count("*").alias("ok_runs"), F.median("total_seconds").alias("median_total_seconds"))
    native = med.where(F.col("engine") == "native_csr").select(
        "graph_id", F.col("median_total_seconds").alias("native"))
    return med.join(native, "graph_id", "left").select(
        "graph_id", "engine", "ok_runs", "median_total_seconds",
        (F.col("native") / F.col("median_total_seconds")).alias("speedup_vs_native"))


def memory_alerts(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """First tick of each run whose process-tree memory reaches 90 % of the configured heap."""
    r = runs.select("run_id", heap_gib(F.col("driver_memory")).alias("heap_gib")).where(
        F.col("heap_gib").isNotNull()).select("run_id", (F.col("heap_gib") * float(1 << 30)).alias("heap"))
    j = join_small(ticks.select("run_id", "tick", "tick_sum"), r, "run_id")
    hit = j.where(F.col("tick_sum") >= 0.9 * F.col("heap"))
    return hit.groupBy("run_id").agg(
        F.min("tick").alias("tick"), F.min_by("tick_sum", "tick").alias("rss_bytes"),
        F.first("heap").cast("long").alias("heap_bytes"))


def compare_summary(records: DataFrame) -> DataFrame:
    """Per (graph_id, engine): runs, failures, successes, best total time, largest peak."""
    failed = F.col("returncode").isNull() | (F.col("returncode") != 0)
    return records.groupBy("graph_id", "engine").agg(
        F.count("*").alias("runs"),
        F.count_if(failed).alias("failed"),
        F.count_if(~failed).alias("ok_runs"),
        F.min(F.when(~failed, F.col("total_seconds"))).alias("best_total_seconds"),
        F.max("peak_rss_bytes").alias("max_peak_rss_bytes"),
    ).withColumn("all_ok", F.col("failed") == 0)


def rerun_comparison(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Each successful run beside the one before it with the same configuration.

    A configuration is the engine, graph, heap size, shuffle partitions and ranking parameters, null
    being equal to null.  Ratios are this run's time and peak memory over the previous run's, null
    if either is null or 0.
    """
    setup = ["engine", "graph_id", "heap", "shuffle_partitions", "reset_probability", "tol", "max_iter"]
    measured = records.select("run_id", "total_seconds", "peak_rss_bytes")
    ok = runs.where("returncode = 0").withColumn("heap", heap_gib(F.col("driver_memory"))).join(measured, "run_id")
    order = Window.partitionBy(*setup).orderBy("started_at", "run_id")

    def ratio(value: str) -> Column:
        before = F.lag(value).over(order)
        return F.when((F.col(value) != 0) & (before != 0), F.col(value) / before)

    return ok.select(
        "run_id", F.lag("run_id").over(order).alias("previous_run_id"),
        ratio("total_seconds").alias("time_ratio"), ratio("peak_rss_bytes").alias("memory_ratio"),
    ).where("previous_run_id IS NOT NULL")
