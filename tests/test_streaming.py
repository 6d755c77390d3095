"""Streaming jobs: the final tables equal the batch results, across restarts and
over input that arrives in several files."""

import pytest
from pyspark.sql import functions as F

from arcflow.operators import changes, runs
from arcflow.sources import catalog
from arcflow.streaming import change_streams, log_streams, memory_streams
from compare import as_bag, data_dir


def bag(df):
    return as_bag([r.asDict() for r in df.collect()], df.columns)


def split_copy(spark, src_dir, dst, table, parts):
    """The table written as several files of a folder, with some rows in two of them."""
    df = catalog.read_table(spark, src_dir, table)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    pieces[-1] = pieces[-1].unionByName(pieces[0].limit(5))  # a redelivered copy in a later file
    for i, p in enumerate(pieces):
        p.coalesce(1).write.mode("append").parquet(f"{dst}/{table}.parquet")
    return df


def test_peak_memory_stream_equals_batch(spark, tmp_path):
    base = data_dir("sf0.001")
    want = bag(runs.peak_memory(catalog.rss_samples(spark, base)))
    out = str(tmp_path / "out")
    first = memory_streams.streaming_peak_memory(spark, base, out_dir=out)
    assert bag(first) == want
    again = memory_streams.streaming_peak_memory(spark, base, out_dir=out)
    assert bag(again) == want


def test_streams_over_several_files(spark, tmp_path):
    base = data_dir("sf0.001")
    folder = str(tmp_path / "tables")
    split_copy(spark, base, folder, "rss_samples", 3)
    split_copy(spark, base, folder, "run_logs", 3)
    split_copy(spark, base, folder, "arc_changes", 3)
    out = str(tmp_path / "out")
    assert bag(memory_streams.streaming_peak_memory(spark, folder, out_dir=out)) == bag(
        runs.peak_memory(catalog.rss_samples(spark, base)))
    assert bag(log_streams.streaming_last_result(spark, folder, out_dir=out)) == bag(
        runs.last_result(catalog.run_logs(spark, base)))
    deduped = changes.dedup(catalog.arc_changes(spark, base))
    assert bag(change_streams.arc_change_dedup(spark, folder, out_dir=out)) == bag(deduped)
    assert bag(change_streams.streaming_degree_counts(spark, folder, out_dir=out)) == bag(
        changes.degree_counts(deduped))


def test_restart_after_new_file_counts_each_change_once(spark, tmp_path):
    base = data_dir("sf0.001")
    folder = str(tmp_path / "tables")
    df = catalog.read_table(spark, base, "arc_changes")
    a, b = df.randomSplit([1.0, 1.0], seed=9)
    a.coalesce(1).write.parquet(f"{folder}/arc_changes.parquet")
    out = str(tmp_path / "out")
    change_streams.streaming_degree_counts(spark, folder, out_dir=out)
    # More changes arrive, including copies of ones already counted.
    b.unionByName(a.limit(20)).coalesce(1).write.mode("append").parquet(f"{folder}/arc_changes.parquet")
    got = change_streams.streaming_degree_counts(spark, folder, out_dir=out)
    assert bag(got) == bag(changes.degree_counts(changes.dedup(df)))


def test_hourly_windows_keep_on_time_changes_in_any_file_order(spark, tmp_path):
    base = data_dir("sf0.001")
    df = catalog.read_table(spark, base, "arc_changes")
    folder = str(tmp_path / "tables")
    # Over 128 files, none of them in time order.
    df.repartition(140, "change_id").write.parquet(f"{folder}/arc_changes.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = change_streams.windowed_arc_activity(spark, folder, out_dir=str(tmp_path / "out"))
        total = got.agg(F.sum(F.col("adds") + F.col("removes") + F.col("late"))).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert total == df.select("change_id").distinct().count()


def test_hourly_windows_lose_nothing_when_stopped_after_a_late_file(spark, tmp_path, monkeypatch):
    df = catalog.read_table(spark, data_dir("sf0.001"), "arc_changes").dropDuplicates(["change_id"])
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    middle = df.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    df.where(F.col("change_id") > middle).coalesce(1).write.parquet(f"{folder}/arc_changes.parquet")
    change_streams.windowed_arc_activity(spark, folder, out_dir=out)
    df.where(F.col("change_id") <= middle).coalesce(1).write.mode("append").parquet(f"{folder}/arc_changes.parquet")
    run_to_end = change_streams.run_to_end

    def stopped(writer, checkpoint):
        run_to_end(writer, checkpoint)
        if "/count-" in checkpoint:
            raise KeyboardInterrupt

    monkeypatch.setattr(change_streams, "run_to_end", stopped)
    with pytest.raises(KeyboardInterrupt):
        change_streams.windowed_arc_activity(spark, folder, out_dir=out)
    monkeypatch.setattr(change_streams, "run_to_end", run_to_end)
    got = change_streams.windowed_arc_activity(spark, folder, out_dir=out)
    assert got.agg(F.sum(F.col("adds") + F.col("removes") + F.col("late"))).first()[0] == df.count()


def test_hourly_windows_count_changes_delivered_after_their_window_closed(spark, tmp_path):
    df = catalog.read_table(spark, data_dir("sf0.001"), "arc_changes").dropDuplicates(["change_id"])
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    middle = df.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    for part in (df.where(F.col("change_id") > middle), df.where(F.col("change_id") <= middle)):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/arc_changes.parquet")
        got = change_streams.windowed_arc_activity(spark, folder, out_dir=out)
    total = got.agg(F.sum(F.col("adds") + F.col("removes") + F.col("late"))).first()[0]
    assert total == df.count()
