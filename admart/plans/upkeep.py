"""Table upkeep jobs: compaction, clustering, file profiles and format conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators import upkeep
from admart.plans.common import Inputs, read_bronze
from admart.plans.silver import SILVER_COLUMNS
from admart.session import run_folder
from admart.sources.lake import Lake
from admart.sources.schemas import bronze_ddl

ZORDER_FILES = 64
PROFILE_VALUE = 7
LAKE_FORMAT = "parquet"


def compact_table(lake: Lake, name: str, rows_per_file: int, part: str = "ingest_date", ddl: str | None = None) -> DataFrame:
    """Rewrite a partitioned lake table's many small files as few large ones.

    The new files go to a new location. When they are complete, everybody who
    reads the table by its name gets them; the old ones stay for readers that
    have begun. ``ddl`` declares the columns of a table written by appends.
    """
    rows = lake.read(name, schema=ddl)
    return lake.publish(upkeep.compaction_layout(rows, rows_per_file, part), name, [part])


def zorder_cluster_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver performance rewritten along a Z-curve over campaign and date into a fixed number of files."""
    silver = Inputs(spark, sf_dir).silver_performance
    lake = Lake(spark, run_folder(spark, "zorder_cluster_performance") + "/lake")
    clustered = upkeep.zorder_cluster(silver, ["campaign_id", "date"], ZORDER_FILES)
    return lake.publish(clustered, "silver/performance_zorder").select(*SILVER_COLUMNS["performance"])


def file_range_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file of the published silver performance table: rows and campaign id range, and whether
    the hot campaign could be inside."""
    silver = Inputs(spark, sf_dir).silver_performance
    lake = Lake(spark, run_folder(spark, "file_range_profile") + "/lake")
    # One file for each task, so that no two files share a name.
    table = lake.publish(silver.hint("rebalance"), "silver/performance")
    with_file = table.select("campaign_id", F.col("_metadata.file_path").alias("_file"))
    return upkeep.file_range_profile(with_file, "campaign_id", PROFILE_VALUE)


def convert_parquet_to_lake(spark: SparkSession, sf_dir: str, fmt: str = LAKE_FORMAT) -> DataFrame:
    """Copy the plain Parquet bronze performance dataset into the lake's format, partitioned by load date."""
    source = read_bronze(spark, sf_dir, "performance")
    target = run_folder(spark, "convert_parquet_to_lake") + "/lake/bronze/performance"
    # Rebalancing gathers each date's rows, so a date has few files however many tasks read the source.
    source.hint("rebalance", "ingest_date").write.format(fmt).mode("errorifexists").partitionBy("ingest_date").save(target)
    return spark.read.format(fmt).schema(bronze_ddl("performance")).load(target).select(*source.columns)


# -- the same jobs in DuckDB SQL ---------------------------------------------------------

def _zorder_sql():
    from admart.plans.silver import SILVER_CLEAN_PERFORMANCE_SQL
    return SILVER_CLEAN_PERFORMANCE_SQL


ZORDER_CLUSTER_PERFORMANCE_SQL = _zorder_sql()
CONVERT_PARQUET_TO_LAKE_SQL = (
    "SELECT * REPLACE (_ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp) FROM performance_loads")
