"""The relational mirror of bronze and silver.

The warehouse keeps constrained copies of the lake tables for BI tools. Two
back ends share one interface:

* ``JdbcWarehouse`` writes through Spark's JDBC source to any database with a
  JDBC driver on the classpath. A reload empties and refills the table with
  ``truncate`` so its definition, grants and dependent views survive.
* ``FolderWarehouse`` keeps the mirror as published lake tables under a
  folder, for deployments without a database.

Both check nothing themselves: callers run the table-contract check first and
refuse a reload that would break it (see ``operators.quality``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.sources.lake import Lake


class JdbcWarehouse:
    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="append", properties=self.properties)

    def reload(self, df: DataFrame, table: str) -> None:
        """Empty and refill ``table``; a missing table is created."""
        (df.write.option("truncate", "true")
         .jdbc(self.url, table, mode="overwrite", properties=self.properties))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def partitioned_read(self, table: str, key: str, num_partitions: int) -> DataFrame:
        """Read in ``num_partitions`` parallel slices of an integer key.

        The bounds come from one small MIN/MAX query; rows outside them still
        land in the first or last slice, so nothing is lost.
        """
        bounds = self.spark.read.jdbc(
            self.url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
            properties=self.properties).first()
        if bounds is None or bounds["lo"] is None:
            return self.read(table)
        return self.spark.read.jdbc(self.url, table, column=key, lowerBound=int(bounds["lo"]),
                                    upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                                    properties=self.properties)


class FolderWarehouse:
    """Warehouse tables kept as lake tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.lake = Lake(spark, root)

    def append(self, df: DataFrame, table: str) -> None:
        self.lake.append(df, table)

    def reload(self, df: DataFrame, table: str) -> None:
        self.lake.publish(df, table)

    def read(self, table: str) -> DataFrame:
        return self.lake.read(table)

    def partitioned_read(self, table: str, key: str, num_partitions: int) -> DataFrame:
        """The table split into ``num_partitions`` contiguous ranges of ``key``."""
        return self.read(table).repartitionByRange(num_partitions, F.col(key))
