"""Tables in database files: one file read in ranges, and many written and read by tasks."""

import duckdb

from arcflow.sources.duckdb_csr import read_duckdb_table, write_duckdb_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_one_file_is_read_in_ranges(spark, tmp_path):
    path = str(tmp_path / "one.duckdb")
    with duckdb.connect(path) as con:
        con.execute("CREATE TABLE t AS SELECT range AS pos, nullif(range % 7, 3)::INTEGER AS x FROM range(1000)")
    df = read_duckdb_table(spark, path, "t", rows_per_partition=300)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 1000 and df.where("x IS NULL").count() == 143


def test_many_files_round_trip(spark, tmp_path):
    df = spark.range(500).selectExpr("id AS pos", "if(id % 5 = 0, NULL, id * 2) AS ptr", "id % 2 = 0 AS even")
    write_duckdb_table(df.repartition(5), str(tmp_path), "t", rows_per_file=40)
    (tmp_path / "t-lost.duckdb").write_bytes(b"")  # of a task that was lost
    assert len(list(tmp_path.glob("t-*.duckdb"))) > 5
    assert rows(read_duckdb_table(spark, str(tmp_path), "t")) == rows(df)
