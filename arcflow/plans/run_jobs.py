"""Run-analytics jobs over the tables of many benchmark runs.

Each function takes ``(spark, base_dir)`` and returns a DataFrame; the compare and
report jobs also write files under ``out_dir`` (default: a folder under
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators import runs as ops
from arcflow.operators import sketches
from arcflow.operators import models
from arcflow.plans.graph_jobs import job_output
from arcflow.sources import catalog
from arcflow.sources import results_csv

log = logging.getLogger(__name__)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.run_records(catalog.bench_runs(spark, base_dir), catalog.rss_samples(spark, base_dir),
                           catalog.run_logs(spark, base_dir))


def peak_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: peak process-tree memory (largest per-tick sum) and number of ticks."""
    return ops.peak_memory(catalog.rss_samples(spark, base_dir))


def last_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: the last result line's number and its JSON payload (null if not an object)."""
    return ops.last_result(catalog.run_logs(spark, base_dir))


def run_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per run with exit code, memory, error and typed result fields."""
    return _records(spark, base_dir).drop("graph_id")


def run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.run_status(_records(spark, base_dir))


def phase_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.phase_durations(catalog.phase_marks(spark, base_dir))


def results_schema_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.results_schema_union(_records(spark, base_dir))


def memory_by_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.memory_by_config(catalog.bench_runs(spark, base_dir), peak_memory(spark, base_dir))


def result_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.result_consistency(catalog.bench_runs(spark, base_dir), last_result(spark, base_dir),
                                  catalog.graph_sizes(spark, base_dir))


def log_error_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.log_error_classes(catalog.run_logs(spark, base_dir))


def slowest_runs(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return ops.top_runs(_records(spark, base_dir), k)


def sampling_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sampling_coverage(catalog.rss_samples(spark, base_dir))


def rss_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rss_per_second(catalog.rss_samples(spark, base_dir))


def phase_time_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.phase_time_share(catalog.bench_runs(spark, base_dir), phase_durations(spark, base_dir))


def peak_tick_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.peak_tick_breakdown(catalog.rss_samples(spark, base_dir))


def engine_speedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.engine_speedup(_records(spark, base_dir))


def memory_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.memory_alerts(catalog.bench_runs(spark, base_dir), ops.tick_sums(catalog.rss_samples(spark, base_dir)))


def rerun_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time and memory of each successful run over those of the last one configured alike."""
    return ops.rerun_comparison(catalog.bench_runs(spark, base_dir), _records(spark, base_dir))


def benchmark_compare_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every run's exit code, peak memory and result into records, write them as
    one CSV (header: union of keys in first-seen order, gaps empty) and summarise per
    graph and engine.  When any run failed, a ``_FAILED`` file listing the failed runs
    is written next to the CSV and a warning is logged, for the caller to act on."""
    out = job_output(spark, "benchmark_compare_job", out_dir)
    records = _records(spark, base_dir).persist()
    header = [r.column_name for r in ops.results_schema_union(records).orderBy("position").collect()]
    results_csv.write_records_csv(records, header, f"{out}/results")
    failed = records.where(F.col("returncode").isNull() | (F.col("returncode") != 0)).select("run_id")
    if failed.limit(1).count() > 0:
        failed.coalesce(1).write.csv(f"{out}/_FAILED")
        log.warning("benchmark compare: some runs failed; see %s/_FAILED", out)
    summary = ops.compare_summary(records)
    summary.write.parquet(f"{out}/summary")
    records.unpersist()
    return spark.read.parquet(f"{out}/summary")


def results_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Summarise per-run result CSV files, each read under its own header.

    Files with a header but no data row are reported as errors (written to
    ``out_dir/errors`` and logged) and give no summary row.
    """
    out = job_output(spark, "results_report_job", out_dir)
    rows, errors = results_csv.read_result_files(spark, folder)
    errors = errors.persist()
    if errors.limit(1).count() > 0:
        errors.write.json(f"{out}/errors")
        for e in errors.limit(20).collect():
            log.error("results report: %s: %s", e["file"], e["error"])
    summary = results_csv.summarise(rows)
    summary.write.parquet(f"{out}/summary")
    errors.unpersist()
    return spark.read.parquet(f"{out}/summary")


def approx_peak_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of peak memory per engine."""
    runs = catalog.bench_runs(spark, base_dir).select("run_id", "engine")
    peaks = runs.join(peak_memory(spark, base_dir), "run_id")
    return sketches.quantiles(peaks, ["engine"], "peak_rss_bytes", {"p50": 0.5, "p95": 0.95})


def run_failure_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure probability of held-out runs (run_id % 5 == 0) from a model trained on the rest."""
    return models.failure_model(catalog.bench_runs(spark, base_dir), catalog.graph_sizes(spark, base_dir))


def peak_memory_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted peak memory of held-out runs with samples, from a model trained on the rest."""
    return models.peak_model(catalog.bench_runs(spark, base_dir), catalog.graph_sizes(spark, base_dir),
                             peak_memory(spark, base_dir))
