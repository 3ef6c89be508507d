"""Streaming split of workbook rows into per-sheet datasets.

A workbook's rows may arrive over several batches, and a sheet that arrives
later can make an earlier sheet's name collide.  Each batch therefore stores
its rows, then recomputes the split for the workbooks it touched from all
their stored rows, replacing only the buckets of workbooks involved.  Once
all input has arrived the split equals the batch split over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType

from .. import schemas
from ..plans.sheets import quarantined_rows, sheet_split
from ..session import path_join
from .common import file_stream, run_to_end, stored, write_batch

BUCKETS = 32

SPLIT_STORED = StructType(
    [
        StructField("workbook", StringType(), True),
        StructField("sheet_name", StringType(), True),
        StructField("row_no", IntegerType(), True),
        StructField("record", MapType(StringType(), StringType(), True), True),
        StructField("dataset", StringType(), True),
        StructField("bucket", IntegerType(), True),
    ]
)

ROWS_STORED = StructType(
    schemas.SHEET_ROWS.fields
    + [StructField("bucket", IntegerType(), True), StructField("batch_id", LongType(), True)]
)


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def split_stream(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    rows_path = path_join(target, "rows")
    split_path = path_join(target, "split")
    quarantine_path = path_join(target, "quarantine")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.withColumn("bucket", _bucket(F.col("workbook"))).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch(incoming, rows_path, ["bucket", "batch_id"])
        buckets = [r[0] for r in incoming.select("bucket").distinct().collect()]
        if not buckets:
            return
        everything = stored(spark, rows_path, ROWS_STORED)
        touched = everything.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
        # A replayed batch may be stored twice under one id only if its input
        # changed, which file sources rule out; equal rows are copies by promise.
        rows = touched.select(*[f.name for f in schemas.SHEET_ROWS.fields]).dropDuplicates(["workbook", "sheet_name", "row_no"])
        # Output is one folder per dataset, split by workbook bucket.  Marker
        # rows (no workbook) name every (dataset, bucket) folder touched now
        # or before, so the overwrite also empties folders whose sheets have
        # since become collisions; readers skip the markers.
        split = sheet_split(rows).withColumn("bucket", _bucket(F.col("workbook")))
        markers = split.select("dataset", "bucket").distinct()
        before = stored(spark, split_path, SPLIT_STORED)
        if before is not None:
            markers = markers.unionByName(
                before.where(F.col("bucket").isin(buckets)).select("dataset", "bucket").distinct()
            ).distinct()
        write_batch(split.unionByName(markers, allowMissingColumns=True), split_path, ["dataset", "bucket"])
        quarantine_markers = spark.createDataFrame([(b,) for b in buckets], "bucket int")
        bad = quarantined_rows(rows).withColumn("bucket", _bucket(F.col("workbook")))
        write_batch(bad.unionByName(quarantine_markers, allowMissingColumns=True), quarantine_path, ["bucket"])

    stream = file_stream(spark, source, schemas.SHEET_ROWS, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_split(spark: SparkSession, target: str) -> DataFrame:
    path = path_join(target, "split")
    cols = ["dataset", "workbook", "sheet_name", "row_no", "record"]
    rows = stored(spark, path, SPLIT_STORED)
    if rows is None:
        return sheet_split(spark.createDataFrame([], schemas.SHEET_ROWS)).select(*cols)
    return rows.where(F.col("workbook").isNotNull()).select(*cols)
