"""Raw feeds to bronze: read as strings, stamp lineage, append."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.sources.schemas import FEED_COLUMNS


def read_raw_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A headed CSV feed with every field a string, columns bound by header name.

    No type inference: the header names the columns and each business column
    is then picked by name, so feeds that order their columns differently load
    the same way. Empty fields read as NULL; a doubled quote inside quotes is a quote.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select(*[F.col(c).cast("string") for c in FEED_COLUMNS[feed]])


def lineage_stamp(raw: DataFrame, at, source_file: str | Column) -> DataFrame:
    """Add the four lineage columns of one load.

    ``_batch_id`` is the load time as yyyyMMdd_HHmmss and ``ingest_date`` its
    UTC date, the bronze partition.
    """
    ts = at if isinstance(at, Column) else F.lit(str(at)).cast("timestamp")
    src = source_file if isinstance(source_file, Column) else F.lit(source_file)
    return raw.select(*raw.columns, ts.alias("_ingestion_timestamp"), src.alias("_source_file"),
                      F.date_format(ts, "yyyyMMdd_HHmmss").alias("_batch_id"), F.to_date(ts).alias("ingest_date"))


def export_file_name(feed: str, at: str) -> str:
    """The export file name a feed uses for a load on ``at``'s day."""
    prefix = {"advertisers": "advertiser_export", "campaigns": "campaign_export",
              "performance": "performance_export"}[feed]
    return f"{prefix}_{str(at)[:10].replace('-', '')}.csv"
