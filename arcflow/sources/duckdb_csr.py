"""Tables in embedded DuckDB database files, one file or many, written and read by tasks.

``duckdb_table`` is a Spark Python data source.  A table in a single file is split into ``rowid``
ranges, each read by its own task, which opens the file read-only and streams Arrow record batches
to Spark.  :func:`write_duckdb_table` deals a table to many files, each written by one task, and
lists them; each is then read by one task.  Files lie where every executor reaches them: on a shared
mount, or in a store that needs a URL, from which a task copies the file it reads.

    write_duckdb_table(offsets, folder, "csr_indptr")
    df = read_duckdb_table(spark, folder, "csr_indptr")
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType, DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# Rows read by one task.
ROWS_PER_PARTITION = 1_000_000

# DuckDB column types and the Spark types they are read as.
_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INTEGER": IntegerType(), "UBIGINT": LongType(), "UINTEGER": LongType(),
    "SMALLINT": IntegerType(), "DOUBLE": DoubleType(), "FLOAT": DoubleType(), "BOOLEAN": BooleanType(),
    "VARCHAR": StringType(), "TIMESTAMP": TimestampType(), "TIMESTAMP WITH TIME ZONE": TimestampType(),
}


@contextmanager
def _connect(path: str):
    """Open a database file read-only; one in a remote store is copied for as long as it is open."""
    import duckdb

    store, name = FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path)
    with tempfile.TemporaryDirectory(prefix="arcflow-db-") as folder:
        if not isinstance(store, LocalFileSystem):
            copy_files(name, f"{folder}/copy.duckdb", source_filesystem=store, destination_filesystem=LocalFileSystem())
            name = f"{folder}/copy.duckdb"
        with duckdb.connect(name, read_only=True) as con:
            yield con


class FileRange(InputPartition):
    """Rows ``lo`` to ``hi`` (None: all from ``lo``) of the table in one file."""

    def __init__(self, path: str, lo: int, hi: int | None):
        super().__init__((path, lo, hi))
        self.path, self.lo, self.hi = path, lo, hi


class DuckDBTableReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.paths = json.loads(options["paths"])
        self.table = options["table"]
        self.rows_per_partition = int(options.get("rowsPerPartition", ROWS_PER_PARTITION))
        self.schema = schema

    def partitions(self) -> list[FileRange]:
        if len(self.paths) > 1:  # written in parts of a bounded size: planned without opening them
            return [FileRange(path, 0, None) for path in self.paths]
        with _connect(self.paths[0]) as con:
            lo, hi = con.execute(f'SELECT coalesce(min(rowid), 0), coalesce(max(rowid) + 1, 0) FROM "{self.table}"').fetchone()
        step = self.rows_per_partition
        return [FileRange(self.paths[0], a, min(a + step, hi)) for a in range(lo, hi, step)] or [
            FileRange(self.paths[0], 0, 0)]

    def read(self, partition: FileRange) -> Iterator:
        cols = ", ".join(f'CAST("{f.name}" AS {_cast(f.dataType)}) AS "{f.name}"' for f in self.schema.fields)
        end = "" if partition.hi is None else f" AND rowid < {partition.hi}"
        with _connect(partition.path) as con:
            yield from con.execute(
                f'SELECT {cols} FROM "{self.table}" WHERE rowid >= {partition.lo}{end}').to_arrow_reader(65_536)


def _cast(t: DataType) -> str:
    return {
        LongType: "BIGINT", IntegerType: "INTEGER", DoubleType: "DOUBLE", BooleanType: "BOOLEAN",
        StringType: "VARCHAR", TimestampType: "TIMESTAMP",
    }[type(t)]


class DuckDBTableSource(DataSource):
    """Options: ``paths`` (JSON list of database files), ``table``, optional ``rowsPerPartition``."""

    @classmethod
    def name(cls) -> str:
        return "duckdb_table"

    def schema(self) -> StructType:
        with _connect(json.loads(self.options["paths"])[0]) as con:
            rows = con.execute(f'DESCRIBE "{self.options["table"]}"').fetchall()
        return StructType([StructField(r[0], _TYPES.get(r[1].upper(), StringType()), True) for r in rows])

    def reader(self, schema: StructType) -> DuckDBTableReader:
        return DuckDBTableReader(self.options, schema)


def write_duckdb_table(df: DataFrame, folder: str, table: str, rows_per_file: int = ROWS_PER_PARTITION) -> None:
    """Write ``df`` as the table ``table`` of new database files in ``folder``, in parallel.

    Each task writes a file per about ``rows_per_file`` rows, under a new name, and returns the names;
    the list of them, stored as Parquet, is what readers go by, so files of lost tasks don't count.
    """
    base = folder.rstrip("/") if "://" in folder else os.path.abspath(folder)

    def store(batches: list[pa.RecordBatch], schema: pa.Schema) -> str:
        import duckdb

        target, path = FileSystem.from_uri(base) if "://" in base else (LocalFileSystem(), base)
        name = f"{table}-{uuid.uuid4().hex}.duckdb"
        target.create_dir(path)
        with tempfile.TemporaryDirectory(prefix="arcflow-db-") as local:
            rows = pa.Table.from_batches(batches, schema)
            with duckdb.connect(f"{local}/{name}") as con:
                con.register("given", rows)
                con.execute(f'CREATE TABLE "{table}" AS SELECT * FROM given')
            copy_files(f"{local}/{name}", f"{path}/{name}", source_filesystem=LocalFileSystem(),
                       destination_filesystem=target)
        return f"{base}/{name}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= rows_per_file:
                yield pa.record_batch([[store(held, batch.schema)]], ["path"])
                held = []
        if held:
            yield pa.record_batch([[store(held, held[0].schema)]], ["path"])

    df.mapInArrow(write, "path string").write.parquet(f"{base}/{table}-files")


def read_duckdb_table(spark: SparkSession, path: str, table: str, rows_per_partition: int | None = None) -> DataFrame:
    """The table of a database file, or of the files that :func:`write_duckdb_table` put in a folder."""
    spark.dataSource.register(DuckDBTableSource)
    files = [path]
    if not path.endswith((".duckdb", ".db")):
        files = sorted(row.path for row in spark.read.parquet(f"{path.rstrip('/')}/{table}-files").collect())
    r = spark.read.format("duckdb_table").option("paths", json.dumps(files)).option("table", table)
    if rows_per_partition:
        r = r.option("rowsPerPartition", str(rows_per_partition))
    return r.load()
