"""Streaming totals of units: per division against the static catalogue, and per product and day."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..plans.merge import month_partition, upsert, with_storage_order
from .common import file_stream, run_to_end, stored

#: Reported days that the moving mean covers.
TREND_ROWS = 7


def division_totals_stream(spark: SparkSession, source: str, product_metadata: DataFrame, target: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``target`` holding units per division as sales files arrive.

    Each streamed sales row joins every catalogue row of its product (a
    stream-static join) and the per-division sums live in Spark's state
    store, one small entry per division.  After each batch the complete
    totals replace the target table, so a replayed batch rewrites the same
    totals and nothing is counted twice.
    """
    sales = file_stream(spark, source, schemas.UNIT_SALES, files_per_batch)
    catalogue = product_metadata.select("product_id", "division")
    totals = sales.join(catalogue, "product_id").groupBy("division").agg(
        F.sum("ordered_units").cast("long").alias("total_ordered_units")
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(target)


def _trend_rows(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one product's new rows into its known days; give the days whose totals may have changed.

    The state holds one row per day, however often the day was restated.  File
    names are kept once each, since a file brings many days.
    """
    days, units, files, file_of, rows = state.get if state.exists else ([], [], [], [], [])
    known = pd.DataFrame({"day": days, "units": pd.array(units, "Int64"), "file": [files[i] for i in file_of], "row": rows, "new": False})
    for frame in frames:
        arrived = frame.drop(columns="product_id").astype({"units": "Int64"}).assign(new=True)
        both = pd.concat([known, arrived]) if len(known) else arrived
        known = both.sort_values(["day", "file", "row"]).drop_duplicates("day", keep="last")
    numbers, names = pd.factorize(known["file"])
    state.update((
        [int(day) for day in known["day"]],
        [None if pd.isna(n) else int(n) for n in known["units"]],
        [str(name) for name in names],
        [int(n) for n in numbers],
        [int(row) for row in known["row"]],
    ))
    reported = known["units"].notna()
    filled = known["units"].fillna(0).astype("int64")
    out = pd.DataFrame({"product_id": key[0], "day": known["day"], "ordered_units": known["units"]})
    out["running_total"] = filled.cumsum().astype("Int64").where(reported.cumsum() > 0)
    out["recent_units"] = filled.rolling(TREND_ROWS, min_periods=1).sum().astype("int64")
    out["recent_rows"] = reported.astype("int64").rolling(TREND_ROWS, min_periods=1).sum().astype("int64")
    if known["new"].any():
        yield out[known["day"] >= known.loc[known["new"], "day"].min()]


def sales_trend_stream(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep every product's running total and seven-row mean current as sales files arrive.

    Of several rows for a product and day the last in storage order counts (file
    name, then place in the file), whenever it arrives.  A restated day gives new totals for all of the
    product's later days.  Each batch replaces the months of ``target`` that hold changed days; a batch that is
    repeated after a stop finds its work done or finishes it.
    """
    sales = with_storage_order(file_stream(spark, source, schemas.UNIT_SALES, files_per_batch)).where("activity_day is not null")
    rows = sales.select(
        "product_id", F.unix_date("activity_day").alias("day"), F.col("ordered_units").alias("units"),
        F.col("_file").alias("file"), F.col("_row").alias("row"),
    )
    changed = rows.groupBy("product_id").applyInPandasWithState(
        _trend_rows,
        "product_id bigint, day int, ordered_units int, running_total bigint, recent_units bigint, recent_rows bigint",
        "days array<int>, units array<int>, files array<string>, file_of array<int>, rows array<bigint>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    trend = changed.select(
        "product_id",
        F.date_from_unix_date("day").alias("activity_day"),
        "ordered_units",
        "running_total",
        F.when(F.col("recent_rows") > 0, F.round(F.col("recent_units") / F.col("recent_rows"), 4)).alias("mean_sales"),
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not batch.isEmpty():  # all rows of a batch may be restated already
            identity = f"{checkpoint} {batch_id}"
            upsert(batch.sparkSession, target, batch, ["product_id", "activity_day"], batch.schema, month_partition, identity)
        batch.unpersist()

    query = (
        trend.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    table = stored(spark, f"{target}/current", trend.schema)
    return spark.createDataFrame([], trend.schema) if table is None else table.select(*trend.columns)
