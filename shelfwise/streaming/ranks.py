"""Streaming ingest and cleaning of rank scrapes, with running category counts and hourly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, DateType

from .. import schemas
from ..functions.numeric import floored_mean
from ..functions.time import instant_as_ntz, ntz_as_instant
from ..operators.quality import row_hashes
from ..plans.cleaning import clean_distinct, clean_rank_scrapes, with_copies_together
from ..session import path_join
from .common import file_stream, replace_partitions, run_to_end, stored, write_batch

RAW_COLUMNS = [f.name for f in schemas.RANK_SCRAPES.fields]
PARTS = [StructField("scrape_day", DateType(), True), StructField("batch_id", LongType(), True)]
PART_NAMES = [f.name for f in PARTS]
HASHES = ["row_hash", "row_hash_2"]
RAW_STORED = StructType(schemas.RANK_SCRAPES.fields + [StructField(name, LongType(), True) for name in HASHES] + PARTS)
CLEAN_STORED = StructType(schemas.SALES_RANK.fields + PARTS)
COUNTS_STORED = StructType(
    [
        StructField("category", schemas.SALES_RANK["category"].dataType, True),
        StructField("rows", LongType(), True),
        StructField("rank_total", LongType(), True),
        StructField("ranked", LongType(), True),
        StructField("batch_id", LongType(), True),
    ]
)


def new_distinct_rows(spark: SparkSession, batch: DataFrame, batch_id: int, raw_path: str) -> DataFrame:
    """Rows of a micro-batch not seen before: distinct within the batch and absent from earlier batches.

    Of the stored rows, only the hashes of the batch's own scrape days and of earlier
    batch ids are read, so a replayed batch does not see itself and the lookup is
    bounded by the days a batch touches.
    """
    hashes = [h.alias(name) for h, name in zip(row_hashes(RAW_COLUMNS), HASHES, strict=True)]
    fresh = with_copies_together(batch.select(*RAW_COLUMNS)).dropDuplicates().select("*", *hashes, F.to_date("timestamp").alias("scrape_day"))
    earlier = stored(spark, raw_path, RAW_STORED)
    if earlier is None:
        return fresh
    days = [r[0] for r in fresh.select("scrape_day").distinct().collect()]
    seen = earlier.where(F.col("scrape_day").isin(days) & (F.col("batch_id") < batch_id)).select(*HASHES)
    return fresh.join(seen, HASHES, "left_anti")


def cleaned_batch(spark: SparkSession, raw_path: str, batch_id: int) -> DataFrame:
    """A batch's stored rows, cleaned; they have no copies and lie by day already, so nothing is shuffled."""
    return clean_distinct(stored(spark, raw_path, RAW_STORED).where(F.col("batch_id") == batch_id), keep=PART_NAMES)


def ingest_ranks(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None,
                 clean: bool = False, counts: bool = False) -> None:
    """Run the rank stream to the end of the available input.

    Writes distinct raw rows under ``target/raw``; optionally their cleaned
    form under ``target/clean`` and per-batch category partial counts under
    ``target/category_counts``.
    """
    raw_path = path_join(target, "raw")
    clean_path = path_join(target, "clean")
    counts_path = path_join(target, "category_counts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = new_distinct_rows(spark, batch, batch_id, raw_path).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch(new, raw_path, PART_NAMES)
        if not (clean or counts):
            return
        cleaned = cleaned_batch(spark, raw_path, batch_id)
        if clean:
            replace_partitions(cleaned, clean_path, PART_NAMES)
        if counts:
            partial = cleaned.groupBy("category").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("sales_rank").cast("long").alias("rank_total"),
                F.count("sales_rank").alias("ranked"),
            ).withColumn("batch_id", F.lit(batch_id).cast("long"))
            write_batch(partial, counts_path, ["batch_id"])

    stream = file_stream(spark, source, schemas.RANK_SCRAPES, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_raw(spark: SparkSession, target: str) -> DataFrame:
    df = stored(spark, path_join(target, "raw"), RAW_STORED)
    return df.select(*RAW_COLUMNS) if df is not None else spark.createDataFrame([], schemas.RANK_SCRAPES)


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    df = stored(spark, path_join(target, "clean"), CLEAN_STORED)
    cols = [f.name for f in schemas.SALES_RANK.fields]
    return df.select(*cols) if df is not None else spark.createDataFrame([], schemas.SALES_RANK)


def read_category_counts(spark: SparkSession, target: str) -> DataFrame:
    """Running per-category count and floored mean rank: the sum of all batches' partial counts."""
    df = stored(spark, path_join(target, "category_counts"), COUNTS_STORED)
    if df is None:
        df = spark.createDataFrame([], COUNTS_STORED)
    totals = df.groupBy("category").agg(
        F.sum("rows").alias("category_count"), F.sum("rank_total").alias("_t"), F.sum("ranked").alias("_n")
    )
    return totals.select("category", F.col("category_count").cast("long"), floored_mean(F.col("_t"), F.col("_n")).alias("avg_sales_rank"))


def hourly_rank_windows(spark: SparkSession, source: str, target: str, checkpoint: str, lateness: str = "2 hours",
                        files_per_batch: int | None = None) -> DataFrame:
    """Best rank per listing per hour of scrape time, windows closed by an event-time watermark.

    Scrapes later than ``lateness`` behind the newest scrape time seen are
    dropped.  Windows are emitted once, when the watermark passes their end.
    """
    stream = file_stream(spark, source, schemas.RANK_SCRAPES, files_per_batch)
    events = stream.withColumn("_event", ntz_as_instant(F.col("timestamp")))
    windows = (
        events.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour"), "asin")
        .agg(F.min("sales_rank").alias("best_rank"), F.count(F.lit(1)).alias("snapshots"))
        .select(
            instant_as_ntz(F.col("window.start")).alias("window_start"),
            instant_as_ntz(F.col("window.end")).alias("window_end"),
            "asin",
            "best_rank",
            "snapshots",
        )
    )
    query = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    schema = StructType(
        [
            StructField("window_start", schemas.RANK_SCRAPES["timestamp"].dataType, True),
            StructField("window_end", schemas.RANK_SCRAPES["timestamp"].dataType, True),
            StructField("asin", schemas.RANK_SCRAPES["asin"].dataType, True),
            StructField("best_rank", IntegerType(), True),
            StructField("snapshots", LongType(), True),
        ]
    )
    return spark.read.schema(schema).parquet(target)


def latest_state_stream(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a keyed table holding each listing's newest cleaned snapshot as scrape files arrive.

    Each batch is cleaned row-wise (copies cannot change which row is
    newest), reduced to its best row per listing, and merged into the state
    table: only the listing buckets the batch touches are rewritten, and a
    replayed batch leaves the table as it was.
    """
    from ..plans.merge import bucket_partition, input_identity, keep_best
    from ..plans.ranks import latest_listing_state, latest_order

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_rank_scrapes(batch.select(*RAW_COLUMNS))
        identity = f"{batch_id}:{input_identity(spark, batch)}"
        keep_best(spark, target, latest_listing_state(cleaned), "asin", latest_order, bucket_partition("asin"), identity)

    stream = file_stream(spark, source, schemas.RANK_SCRAPES, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    current = path_join(target, "current")
    cols = [f.name for f in schemas.SALES_RANK.fields]
    if not stored(spark, current, schemas.SALES_RANK):
        return spark.createDataFrame([], schemas.SALES_RANK)
    return spark.read.parquet(current).select(*cols)
