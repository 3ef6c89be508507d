"""Lasting changes in the level of a product's sales, as opposed to single good or bad days."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this are equal; rounding stays far below it.
TIE = 1e-10


def level_runs(points: np.ndarray) -> tuple[list[int], float]:
    """Divide a series into runs of steady level at the least cost; return where each run ends, and the cost.

    A run costs the squared distances of its points to their mean, plus a fixed
    price: twice the noise variance times the logarithm of the series' length.  The variance is
    taken from successive points, so that shifts hardly raise it.  Of equally good divisions one with the fewest runs is taken.
    """
    n = len(points)
    noise = float(np.mean(np.diff(points) ** 2)) / 2 if n > 1 else 0.0
    price = 2 * noise * math.log(n)
    centred = points - points.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    cost, runs, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(spread, 0)
        best = np.flatnonzero(total <= total.min() + TIE)
        chosen = best[np.argmin(runs[starts[best]])]
        start[end] = starts[chosen]
        cost[end] = total[chosen] + price
        runs[end] = runs[start[end]] + 1
        # A start that is already dearer than a new run from here stays so for every later end.
        starts = np.append(starts[total <= cost[end] + TIE], end)
    ends = [n]
    while start[ends[-1]]:
        ends.append(int(start[ends[-1]]))
    return ends[::-1], float(cost[n])


def sales_level_shifts(current_sales: DataFrame) -> DataFrame:
    """One row per product and run of days on which its sales kept their level.

    ``current_sales`` has one row per product and day, so a product's series is
    no longer than the calendar.  Days without units are left out; negative units count as none.  Levels are
    compared on a logarithmic scale, so a shift is a change in proportion.
    """

    @F.pandas_udf("ends array<int>, cost double")
    def divide(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([level_runs(np.asarray(points, float)) for points in series], columns=["ends", "cost"])

    units = F.greatest("ordered_units", F.lit(0)).alias("units")
    daily = current_sales.where("ordered_units is not null").select("product_id", F.struct("activity_day", units).alias("day"))
    # A series is small but takes long to divide, so tasks are not merged by the size of their input.
    tasks = int(current_sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = daily.repartition(tasks, "product_id").groupBy("product_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
    divided = series.withColumn("found", divide(F.transform("days", lambda day: F.log1p(day.units))))
    runs = divided.select("product_id", "days", "found.cost", "found.ends", F.posexplode("found.ends").alias("run", "end"))
    begin = F.when(F.col("run") > 0, F.get("ends", F.col("run") - 1)).otherwise(0)
    runs = runs.withColumn("days", F.slice("days", begin + 1, F.col("end") - begin))
    total = F.aggregate("days.units", F.lit(0).cast("long"), lambda so_far, units: so_far + units)
    return runs.select(
        "product_id",
        (F.col("run") + 1).alias("run"),
        F.get("days.activity_day", F.lit(0)).alias("first_day"),
        F.element_at("days.activity_day", -1).alias("last_day"),
        (total / F.size("days")).alias("mean_units"),
        "cost",
    )
