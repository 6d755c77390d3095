"""CSV result files: one combined file of run records, and per-run files with own headers.

Writing: records with different key sets are written under one header, the union
of their keys in first-seen order, with empty fields where a record lacks a key.

Reading: ``spark.read.csv`` over files with different headers would silently line
columns up by position.  Here each file is read whole (``wholetext``) and parsed on its own, its first record
being its header and its second its data row, so every value lands under its own file's
column name, line breaks within quotes included.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.formatting import two_decimals


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Header and first data row of each file as one map; a later column of the same name wins."""
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        records = [list(islice(filter(None, csv.reader(io.StringIO(text, newline=""))), 2)) for text in batch["text"]]
        yield pd.DataFrame({
            "file": batch["file"],
            "has_row": [len(found) == 2 for found in records],
            "fields": [dict(zip(*found)) if len(found) == 2 else None for found in records],
        })


def record_map(records: DataFrame) -> DataFrame:
    """Each record as (run_id, map of key -> text value): the base fields, then every
    payload key with its JSON text (strings unquoted), then ``error`` when set."""
    base = F.create_map(
        F.lit("engine"), F.col("engine"),
        F.lit("returncode"), F.col("returncode").cast("string"),
        F.lit("peak_rss_bytes"), F.col("peak_rss_bytes").cast("string"),
        F.lit("peak_rss_human"), F.col("peak_rss_human"),
        F.lit("samples"), F.col("samples").cast("string"),
    )
    payload = F.coalesce(F.from_json("payload", "map<string,string>"), F.create_map().cast("map<string,string>"))
    err = F.when(F.col("error").isNotNull(), F.create_map(F.lit("error"), F.col("error"))).otherwise(
        F.create_map().cast("map<string,string>"))
    # Later maps win on repeated keys: the payload overrides the base fields.
    merged = F.map_concat(base, payload, err)
    return records.select("run_id", merged.alias("fields"))


def write_records_csv(records: DataFrame, header: list[str], path: str) -> None:
    """Write records as CSV with the given header; absent keys are empty fields."""
    spark = records.sparkSession
    prev = spark.conf.get("spark.sql.mapKeyDedupPolicy")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    try:
        m = record_map(records)
        cols = [F.col("fields").getItem(k).alias(k) for k in header]
        (m.orderBy("run_id").select(*cols).write
         .option("header", True).option("nullValue", "").option("emptyValue", "").csv(path))
    finally:
        spark.conf.set("spark.sql.mapKeyDedupPolicy", prev)


def read_result_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read every ``*.csv`` in ``folder`` under its own header.

    Returns (rows, errors): rows are (scenario, fields map) for files with a data row;
    errors are (file, error) for files with a header only.
    """
    raw = spark.read.text(f"{folder.rstrip('/')}/*.csv", wholetext=True).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("text"))
    parsed = raw.mapInPandas(_parse_files, "file string, has_row boolean, fields map<string,string>")
    scenario = F.regexp_replace("file", r"\.csv$", "")
    rows = parsed.where("has_row").select(scenario.alias("scenario"), "fields")
    errors = parsed.where(~F.col("has_row")).select(
        "file", F.concat(F.lit("no data row in "), F.col("file")).alias("error"))
    return rows, errors


def summarise(rows: DataFrame) -> DataFrame:
    """One summary row per result file: status, printed and GiB peak memory, and the
    prepare (or load) and total times with two decimals or ``n/a``."""
    f = F.col("fields")

    def num(key: str) -> F.Column:
        return F.expr(f"try_cast(fields['{key}'] AS DOUBLE)")

    def text2(*keys: str) -> F.Column:
        v = None
        for k in keys:
            v = num(k) if v is None else F.coalesce(v, num(k))
        return F.when(v.isNull(), F.lit("n/a")).otherwise(two_decimals(v))

    peak_human = F.coalesce(f.getItem("peak_rss_human"), F.lit("n/a"))
    peak_gib = F.coalesce(num("peak_rss_bytes") / float(1 << 30), F.lit(0.0))
    status = F.when(f.getItem("returncode") == "0", F.lit("ok")).otherwise(F.lit("failed"))
    return rows.select(
        "scenario", status.alias("status"), peak_human.alias("peak_rss_human"), peak_gib.alias("peak_rss_gib"),
        text2("prepare_seconds", "load_seconds").alias("prepare_seconds"),
        text2("total_seconds").alias("total_seconds"),
    )
