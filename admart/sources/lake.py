"""The lake: Parquet tables in folders on any Hadoop file system.

Three write styles cover every layer:

* ``append``: bronze is append-only and partitioned by load date; a rerun
  appends again and later dedup makes the copies harmless.
* ``publish``: a whole-table replacement in a new folder.
* ``replace_partitions``: new folders for the partitions that change; the
  others stay where they are.

Published tables have a small index file for every state: the table's columns
and the folders that hold its rows. It is written last, under its final name
in one step, and readers take the newest. So a write that stops anywhere leaves
the table as it was, a table without rows can still be read, and files written
before a column was added read it as NULL.
"""

from __future__ import annotations

import json
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from admart.sources.schemas import VARIED_COLUMNS

INDEX = "_index"
DATA = "_data"
# Every write has its own folder, which Spark reads as a partition column of this name.
WRITE = "_write"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, fetched from the JVM in one piece however many there are."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(jpath))
    return sorted(p.rsplit("/", 1)[-1] for p in spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n") if p)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the Parquet files under a folder, recursively."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath().toString()
        if p.endswith(".parquet") and "/_" not in p.split(path, 1)[-1]:
            found.append(p)
    return sorted(found)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """A writer that builds dictionaries only for columns whose values repeat."""
    return df.write.options(**{f"parquet.enable.dictionary#{c}": "false" for c in df.columns if c in VARIED_COLUMNS})


class Lake:
    """Tables under one root folder, addressed as ``layer/table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- published tables -------------------------------------------------------------

    def _current(self, name: str) -> dict | None:
        """The newest index of a table: its columns, partition column and folders; None if it was never published."""
        folder = f"{self.table_path(name)}/{INDEX}"
        names = [n for n in list_names(self.spark, folder) if n.endswith(".json")]
        if not names:
            return None
        fs, path = _fs(self.spark, f"{folder}/{names[-1]}")
        newest = fs.open(path)
        try:
            return json.loads(bytes(newest.readAllBytes()))
        finally:
            newest.close()

    def _switch(self, name: str, schema: StructType, part: str | None, folders: list[str]) -> None:
        """Make these folders the table: the index gets its final name only when it is complete."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        fs, draft = _fs(self.spark, f"{self.table_path(name)}/{INDEX}/{version}.draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "part": part, "folders": folders}).encode()))
        out.close()
        if not fs.rename(draft, _fs(self.spark, f"{self.table_path(name)}/{INDEX}/{version}.json")[1]):
            raise OSError(f"cannot switch {name} to its new rows")

    def _write(self, df: DataFrame, name: str, part: str | None, max_records_per_file: int | None = None) -> list[str]:
        """Write rows to a new folder, which no reader knows yet, and return the folders that hold them."""
        folder = f"{WRITE}={uuid.uuid4().hex}"
        writer = parquet_writer(df).mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if part:
            writer = writer.partitionBy(part)
        path = f"{self.table_path(name)}/{DATA}/{folder}"
        writer.parquet(path)
        return [f"{folder}/{d}" for d in list_names(self.spark, path) if "=" in d] if part else [folder]

    @staticmethod
    def _widened(index: dict, df: DataFrame) -> StructType:
        """The table's columns, then those that only ``df`` has."""
        columns = StructType.fromJson(index["schema"])
        return StructType([*columns.fields, *[f for f in df.schema.fields if f.name not in columns.names]])

    def exists(self, name: str) -> bool:
        return self._current(name) is not None or path_exists(self.spark, self.table_path(name) + "/_SUCCESS")

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the table as readers see it."""
        (part,) = partition_by or [None]
        folders = self._write(df, name, part, max_records_per_file)
        self._switch(name, df.schema, part, folders)
        return self.read(name)

    def read(self, name: str, schema=None, merge_schema: bool = False) -> DataFrame:
        """The current state of a table, or a plain Parquet folder written by ``append``.

        ``schema`` declares the columns of a plain folder, which may then be
        without files; ``merge_schema`` finds those that only some files have.
        """
        index = self._current(name)
        if index is None:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.option("mergeSchema", str(merge_schema).lower()).parquet(self.table_path(name))
        columns = StructType.fromJson(index["schema"])
        if not index["folders"]:
            return self.spark.createDataFrame([], columns)
        base = f"{self.table_path(name)}/{DATA}"
        return (self.spark.read.schema(columns).option("basePath", base)
                .parquet(*[f"{base}/{folder}" for folder in index["folders"]]).select(*columns.names))

    # -- append-only and partition-level writes ---------------------------------------

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Add rows to a table; each call adds new files, never rewrites old ones.

        A table that has been published keeps its own partition column.
        """
        index = self._current(name)
        if index is not None:
            self._switch(name, self._widened(index, df), index["part"], index["folders"] + self._write(df, name, index["part"]))
            return
        writer = parquet_writer(df).mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str],
                           touched: list | None = None) -> DataFrame:
        """Replace only the partitions that ``df`` holds rows for.

        ``touched`` lists every partition value the change affects; those
        without a row left are dropped, so a row that moves out of a partition
        leaves no stale copy behind. Columns new in ``df`` are added to the table.
        """
        index = self._current(name)
        if index is None:
            return self.publish(df, name, partition_by)
        (part,) = partition_by
        new = self._write(df, name, part)
        value = lambda folder: unquote(folder.rsplit("/", 1)[-1].split("=", 1)[1])
        gone = {NULL_PARTITION if v is None else str(v) for v in touched or []} | {value(f) for f in new}
        self._switch(name, self._widened(index, df), part, [f for f in index["folders"] if value(f) not in gone] + new)
        return self.read(name)


def partition_key(c) -> "F.Column":
    """A partition value that survives a round trip through folder names.

    An empty string and NULL would both read back as NULL, so values get a
    prefix and NULL its own marker; the real column stays in the data files.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.lit("v_"), col.cast("string")), F.lit("null"))


def month_key(c) -> "F.Column":
    """yyyy-MM of a date, for month partitions."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit("none"))


def materialize(lake: Lake, df: DataFrame, layer: str, name: str, kind: str = "table",
                partition_by: list[str] | None = None) -> DataFrame:
    """Publish a model in its layer: as a temporary view, or as a table under ``layer/name``.

    Views cost nothing until read and suit the staging and intermediate layers;
    tables are written once and suit the marts that many readers query.
    """
    if kind == "view":
        df.createOrReplaceTempView(f"{layer}_{name}" if layer else name)
        return df
    if kind != "table":
        raise ValueError(f"unknown materialization {kind!r}")
    return lake.publish(df, f"{layer}/{name}" if layer else name, partition_by)
