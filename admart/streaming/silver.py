"""Silver performance and daily campaign totals kept current from a stream of bronze loads.

Every micro-batch appends the newest version of each id that it holds, valid or
not, so it costs no more than its own rows. Silver is the newest stored version
of every id, where that is valid: a correction replaces an earlier version, an
invalid one removes the id, and a late row of any age is judged against
everything seen before, by the same rule as batch silver.

Stored versions are partitioned by runs of micro-batches. A finished run is
rewritten with one version an id, and so are as many such runs in their turn, so
a version is rewritten seldom and readers have few to sort out. The daily totals
are kept as changes: what a micro-batch adds to each campaign and day, less what
earlier versions of its ids had added. Storing a micro-batch twice changes no
result, so a replay does no harm and restarts resume exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admart.operators import cleaning
from admart.operators.dedup import TS, latest_per_key
from admart.sources.lake import Lake
from admart.sources.schemas import bronze_ddl

PAYLOAD = cleaning.PERFORMANCE_COLUMNS[1:]
VERSIONS = "silver/performance_versions"
TOTALS = "gold/campaign_daily_totals"
SUMS = ["rows", *cleaning.MEASURES]
# Micro-batches in a run, and runs that are rewritten as one.
REWRITE_EVERY = 50


def typed_loads(bronze: DataFrame) -> DataFrame:
    """Typed bronze rows with a key, and whether they are valid."""
    return (cleaning.type_performance(bronze).filter(F.col("performance_id").isNotNull())
            .select("performance_id", TS, *PAYLOAD, F.current_timestamp().alias("_silver_processed_at"),
                    cleaning.performance_is_valid().alias("is_valid")))


def newest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["performance_id"], [TS, *PAYLOAD])


def daily_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("campaign_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.sum("cost").cast("decimal(20,2)").alias("cost"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def _add_up(totals: DataFrame) -> DataFrame:
    """Daily totals from several that share campaigns and days."""
    kinds = dict(totals.dtypes)
    return totals.groupBy("campaign_id", "date").agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in SUMS])


def total_changes(before: DataFrame, rows: DataFrame) -> DataFrame:
    """What new rows change in the daily totals, given the versions stored before them.

    The new ids are hashed, so the stored versions, which grow, are not sorted to find theirs.
    """
    ids = rows.select("performance_id").distinct().hint("shuffle_hash")
    old = newest_versions(before.join(ids, "performance_id", "left_semi"))
    gone = daily_totals(old.filter("is_valid"))
    kinds = dict(gone.dtypes)
    gone = gone.select("campaign_id", "date", *[(-F.col(c)).cast(kinds[c]).alias(c) for c in SUMS])
    return _add_up(gone.unionByName(daily_totals(newest_versions(old.unionByName(rows)).filter("is_valid"))))


def merge_runs(lake: Lake, epoch: int, with_totals: bool) -> None:
    """Rewrite the runs that end before micro-batch ``epoch`` as one, with one version an id."""
    span = REWRITE_EVERY
    while epoch % (span * REWRITE_EVERY) == 0:
        span *= REWRITE_EVERY
    first = epoch - span
    stored = lake.read(VERSIONS).filter(F.col("run").between(first, epoch - 1))
    lake.replace_partitions(newest_versions(stored).withColumn("run", F.lit(first)), VERSIONS, ["run"],
                            list(range(first, epoch, REWRITE_EVERY)))
    if with_totals:
        changes = lake.read(TOTALS).filter(F.col("epoch").between(first, epoch - 1))
        lake.replace_partitions(_add_up(changes).withColumn("epoch", F.lit(first).cast("long")), TOTALS, ["epoch"],
                                list(range(first, epoch)))


def apply_loads(lake: Lake, rows: DataFrame, epoch: int, with_totals: bool) -> None:
    """Store one micro-batch of typed rows and, if asked for, what it changes in the daily totals.

    Runs are merged before the next micro-batch and not after their last one,
    which may be replayed and then needs the versions that it has replaced.
    """
    if epoch and epoch % REWRITE_EVERY == 0:
        merge_runs(lake, epoch, with_totals)
    rows = rows.withColumns({"epoch": F.lit(epoch).cast("long"), "run": F.lit(epoch - epoch % REWRITE_EVERY)})
    if epoch or lake.exists(VERSIONS):
        lake.append(rows, VERSIONS)
    else:
        lake.publish(rows, VERSIONS, ["run"])
    if with_totals:
        stored = lake.read(VERSIONS)
        changes = total_changes(stored.filter(F.col("epoch") < epoch), stored.filter(F.col("epoch") == epoch))
        lake.replace_partitions(changes.withColumn("epoch", F.lit(epoch).cast("long")), TOTALS, ["epoch"], [epoch])


def start_silver(spark: SparkSession, bronze_dir: str, lake_root: str, checkpoint: str, with_totals: bool = False,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping silver performance (and optionally daily totals) current from bronze files."""
    reader = spark.readStream.schema(bronze_ddl("performance")).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lake = Lake(spark, lake_root)
    # A load is often one file, which one task reads: all cores share the costlier typing.
    loads = reader.parquet(bronze_dir).repartition(spark.sparkContext.defaultParallelism, "performance_id")
    writer = (typed_loads(loads).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: apply_loads(lake, batch, epoch, with_totals)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver(lake: Lake) -> DataFrame:
    """Silver performance: the newest version of every id, where it is valid."""
    return newest_versions(lake.read(VERSIONS)).filter("is_valid").select(*cleaning.PERFORMANCE_COLUMNS, "_silver_processed_at")


def read_totals(lake: Lake) -> DataFrame:
    """Daily totals per campaign: the sum of all changes, without days that have lost their rows."""
    return _add_up(lake.read(TOTALS)).filter("rows > 0").select("campaign_id", "date", *SUMS)
