"""Intermediate tables of the corpus operators, kept in the cluster's shared folder.

A table written here survives lost executors and is computed once, however
often later steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admart.session import run_folder

#: The column of ``numbered`` tables that names a row.
ROW = "_row"
#: The column of ``ranked`` tables that holds a row's place in the order, from 0.
PLACE = "_place"


class Scratch:
    """One run's intermediate tables, in a fresh folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._made = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the rows as Parquet and return the table that reads them back."""
        self._made += 1
        path = f"{self.folder}/{self._made:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows, stored with a unique number each in the column ``ROW``, so that every later read gives the same ones."""
    return scratch.keep(df.withColumn(ROW, F.monotonically_increasing_id()))


def ranked(df: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """The rows, stored in the given order, with their places in it in the column ``PLACE``.

    Rows are sorted by ranges. Each range counts its rows, and a running sum of
    these counts, one number a range, gives the place at which a range begins.
    """
    rows = scratch.keep(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_nth", F.monotonically_increasing_id()))
    # The id holds the number of the range above 33 bits for that of the row.
    parts = rows.groupBy(F.shiftright("_nth", 33).alias("_part")).agg(F.count("*").alias("_rows"))
    begin = parts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_begin"))
    nth = F.col("_nth").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.withColumn("_part", F.shiftright("_nth", 33)).join(F.broadcast(begin), "_part")
            .withColumn(PLACE, F.col("_begin") + nth).select(*df.columns, PLACE))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
