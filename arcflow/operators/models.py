"""Models of run outcomes learned from past runs with Spark ML.

Both models see only what is known before a run starts: its configuration row and
the declared size and direction of the graph it ranks.  Runs whose ``run_id`` is a
multiple of ``HOLDOUT_MOD`` are held out: they are never trained on and get the
predictions.  Gradient-boosted trees handle the mix of categorical settings (engine,
host) and heavy-tailed sizes without scaling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.functions.formatting import heap_gib
from arcflow.session import join_small

HOLDOUT_MOD = 5
CATEGORICAL = ["engine", "host"]
NUMERIC = [
    "heap_gib", "heap_missing", "shuffle_partitions", "reset_probability", "tol", "log_max_iter",
    "max_iter_missing", "sample_interval", "log_n_nodes", "log_n_edges", "directed_num", "heavy",
]


def features(runs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pre-run features of every run: configuration plus declared graph size."""
    g = sizes.select("graph_id", "n_nodes", "n_edges", "directed")
    r = join_small(runs, g, "graph_id", "left")
    heap = heap_gib(F.col("driver_memory"))
    n_edges = F.coalesce(F.col("n_edges").cast("double"), F.lit(0.0))
    return r.select(
        "*",
        F.coalesce(heap, F.lit(0.0)).alias("heap_gib"),
        heap.isNull().cast("double").alias("heap_missing"),
        F.coalesce(F.col("shuffle_partitions").cast("double"), F.lit(-1.0)).alias("shuffle_partitions_f"),
        F.log1p(F.coalesce(F.col("max_iter").cast("double"), F.lit(0.0))).alias("log_max_iter"),
        F.col("max_iter").isNull().cast("double").alias("max_iter_missing"),
        F.log1p(F.coalesce(F.col("n_nodes").cast("double"), F.lit(0.0))).alias("log_n_nodes"),
        F.log1p(n_edges).alias("log_n_edges"),
        F.coalesce(F.col("directed").cast("double"), F.lit(0.0)).alias("directed_num"),
        # Arcs per GiB of heap: memory pressure of the configuration.
        (n_edges / F.greatest(F.coalesce(heap, F.lit(64.0)), F.lit(0.25))).alias("heavy"),
    ).drop("shuffle_partitions").withColumnRenamed("shuffle_partitions_f", "shuffle_partitions")


def _pipeline(estimator) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features",
                          handleInvalid="keep")
    return Pipeline(stages=[*idx, ohe, asm, estimator])


def _split(df: DataFrame, fold: int = 0) -> tuple[DataFrame, DataFrame]:
    held = F.pmod(F.col("run_id"), F.lit(HOLDOUT_MOD)) == fold
    return df.where(~held), df.where(held)


def failure_model(runs: DataFrame, sizes: DataFrame, seed: int = 11, fold: int = 0) -> DataFrame:
    """(run_id, failure_probability) for held-out runs (``run_id % 5 == fold``)."""
    f = features(runs, sizes).withColumn("label", (F.col("returncode") != 0).cast("double"))
    train, test = _split(f, fold)
    train = train.where(F.col("returncode").isNotNull())
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=40, stepSize=0.1,
                        subsamplingRate=0.8, seed=seed)
    model = _pipeline(gbt).fit(train)
    pred = model.transform(test)
    return pred.select("run_id", vector_to_array("probability")[1].alias("failure_probability"))


def peak_model(runs: DataFrame, sizes: DataFrame, peaks: DataFrame, seed: int = 13, fold: int = 0) -> DataFrame:
    """(run_id, predicted_peak_rss_bytes) for held-out runs that have samples.

    Trained on the logarithm of the peak, so relative errors are what it minimises.
    """
    f = features(runs, sizes).join(peaks.select("run_id", "peak_rss_bytes"), "run_id")
    f = f.withColumn("label", F.log(F.greatest(F.col("peak_rss_bytes").cast("double"), F.lit(1.0))))
    train, test = _split(f, fold)
    train = train.where(F.col("peak_rss_bytes") > 0)
    gbt = GBTRegressor(labelCol="label", featuresCol="features", maxDepth=4, maxIter=60, stepSize=0.1, seed=seed)
    model = _pipeline(gbt).fit(train)
    return model.transform(test).select("run_id", F.exp("prediction").alias("predicted_peak_rss_bytes"))
