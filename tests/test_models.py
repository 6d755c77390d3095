from pyspark.sql import functions as F

from arcflow.plans import run_jobs
from compare import data_dir


def test_failure_model_scores_every_held_out_run(spark):
    base = data_dir("sf0.01")
    got = run_jobs.run_failure_model(spark, base).collect()
    held = {r.run_id for r in spark.read.parquet(f"{base}/bench_runs.parquet").where(F.col("run_id") % 5 == 0).collect()}
    assert {r.run_id for r in got} == held
    assert all(0.0 <= r.failure_probability <= 1.0 for r in got)


def test_peak_model_predicts_positive_bytes(spark):
    base = data_dir("sf0.01")
    got = run_jobs.peak_memory_model(spark, base).collect()
    peaks = {r.run_id for r in run_jobs.peak_memory(spark, base).collect() if r.run_id % 5 == 0}
    assert {r.run_id for r in got} == peaks
    assert all(r.predicted_peak_rss_bytes > 0 for r in got)


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_models_on_pooled_held_out_folds(spark):
    """Each fold of runs is held out once; the pooled predictions are scored."""
    from arcflow.operators import models
    from arcflow.sources import catalog

    base = data_dir("sf0.1")
    runs = catalog.bench_runs(spark, base)
    sizes = catalog.graph_sizes(spark, base)
    peaks = run_jobs.peak_memory(spark, base)
    truth = {r.run_id: r.returncode for r in runs.collect()}
    actual = {r.run_id: r.peak_rss_bytes for r in peaks.collect()}
    probs, preds = {}, {}
    for fold in range(models.HOLDOUT_MOD):
        probs.update({r.run_id: r.failure_probability for r in models.failure_model(runs, sizes, fold=fold).collect()})
        preds.update({r.run_id: r.predicted_peak_rss_bytes
                      for r in models.peak_model(runs, sizes, peaks, fold=fold).collect()})
    scored = [(p, truth[k] != 0) for k, p in probs.items() if truth[k] is not None]
    assert auc([s for s, _ in scored], [y for _, y in scored]) >= 0.75
    errors = sorted(abs(preds[k] - actual[k]) / actual[k] for k in preds if actual[k])
    assert errors[len(errors) // 2] <= 0.25
