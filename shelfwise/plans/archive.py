"""The cleaned rank history, laid out so that one listing's rows, or one day's, lie in few places.

The listings are divided into ranges of about equal numbers of rows, and each range is
ordered by day.  A part is a Parquet row group, whose least and greatest values let a reader
skip it.  With n parts, a listing lies in about the square root of n of them, and so does a day.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

#: Rows of a part, and parts of a file, in a large archive; a small one still has LEAST_PARTS.
PART_ROWS = 50_000
FILE_PARTS = 40
LEAST_PARTS = 16
#: Sampled rows per range of listings, from which the ranges' bounds are taken.
SAMPLES_PER_RANGE = 200


def _range_bounds(ranks: DataFrame, rows: int, ranges: int) -> list[str]:
    """Where each range of listings but the first begins; a listing that fills a whole range gets one of its own."""
    wanted = SAMPLES_PER_RANGE * ranges
    sample = ranks.select("asin").where("asin is not null")
    if rows > wanted:
        sample = sample.sample(wanted / rows, seed=1)
    asins = sorted(r.asin for r in sample.collect())
    picked = [asins[len(asins) * i // ranges] for i in range(1, ranges)] if asins else []
    repeated = {a for a, b in zip(picked, picked[1:]) if a == b}
    return sorted({*picked, *(asin + "\0" for asin in repeated)})


def _range_of(asin: Column, bounds: Sequence[str], first: int = 0) -> Column:
    """The number of the range that holds a listing, by halving the bounds."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    below = _range_of(asin, bounds[:middle], first)
    return F.when(asin < bounds[middle], below).otherwise(_range_of(asin, bounds[middle + 1 :], first + middle + 1))


def write_archive(ranks: DataFrame, path: str) -> DataFrame:
    """Store cleaned ranks at ``path``, replacing what is there, and describe each part.

    ``ranks`` is read three times (its size, a sample, its rows), so it should be a stored table.
    Returns (part, rows, first_asin, last_asin, first_day, last_day).
    """
    rows = ranks.count()
    part_rows = max(1, min(PART_ROWS, math.ceil(rows / LEAST_PARTS)))
    files = max(1, math.ceil(rows / (part_rows * FILE_PARTS)))
    bounds = _range_bounds(ranks, rows, max(1, round(math.sqrt(rows / part_rows))))
    day = F.unix_date("day")
    placed = ranks.withColumn("day", F.to_date("timestamp")).withColumn("_range", _range_of(F.col("asin"), bounds))
    # Every other range runs backwards in time, so that a part across two ranges still spans few days.
    order = ["_range", F.when(F.col("_range") % 2 == 0, day).otherwise(-day), "asin", "timestamp"]
    placed = placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_range")
    placed.write.mode("overwrite").option("parquet.block.row.count.limit", part_rows).parquet(path)
    stored = _read(ranks.sparkSession, path)
    number = F.floor(F.col("_metadata.row_index") / part_rows)
    part = F.concat_ws("#", F.col("_metadata.file_name"), number).alias("part")
    return stored.select(part, "asin", "day").groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("asin").alias("first_asin"),
        F.max("asin").alias("last_asin"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.SALES_RANK.fields)
    return spark.read.schema(f"{columns}, day date").parquet(path)


def read_archive(spark: SparkSession, path: str, asin: str | None = None, day: dt.date | None = None) -> DataFrame:
    """The stored ranks, or those of one listing, one day, or both; parts that can't hold any are skipped."""
    rows = _read(spark, path)
    if asin is not None:
        rows = rows.where(F.col("asin") == asin)
    if day is not None:
        rows = rows.where(F.col("day") == F.lit(day))
    return rows.drop("day")
