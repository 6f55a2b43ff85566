"""Continuous landing of export files into bronze.

A file stream over the landing folder reads only new files, with the feed's
declared all-string schema. Each file is stamped with its own arrival time
(the file's modification time) and name, and appended to bronze through
Spark's file sink, whose commit log together with the query checkpoint lands
every file exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admart.operators.landing import lineage_stamp
from admart.sources.schemas import raw_schema


def start_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint: str, feed: str = "performance",
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start landing ``feed`` export files from ``landing_dir`` into ``bronze_dir``."""
    reader = (spark.readStream.schema(raw_schema(feed)).option("header", True).option("enforceSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(landing_dir)
    stamped = lineage_stamp(raw.select(*raw.columns, F.col("_metadata.file_modification_time").alias("_arrived"),
                                       F.col("_metadata.file_name").alias("_file")),
                            F.col("_arrived"), F.col("_file")).drop("_arrived", "_file")
    writer = (stamped.writeStream.format("parquet").outputMode("append").partitionBy("ingest_date")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_dir)
