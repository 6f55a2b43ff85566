"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: str, end: str, name: str = "date_day") -> DataFrame:
    """One row per day from start to end, both included; empty when end < start."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("s"), F.lit(end).cast("date").alias("e"))
    return spine_between(bounds, F.col("s"), F.col("e"), name)


def spine_between(df: DataFrame, start: Column, end: Column, name: str = "date_day") -> DataFrame:
    """Each row of ``df`` repeated once per day of [start, end]; none when a bound is NULL or reversed.

    ``sequence`` would count down on reversed bounds, so those rows are filtered first.
    """
    return (df.filter(start.isNotNull() & end.isNotNull() & (start <= end))
              .withColumn(name, F.explode(F.sequence(start, end))))
