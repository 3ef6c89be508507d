"""Forecast daily units per product for the month after the sales history, with Spark ML.

The model learns from earlier months: for each of several past cutoffs it sees
what was known of a product before the cutoff and the units of the month that
followed.  It predicts ln(1 + units) with boosted trees under absolute loss.
The same features at the end of the history then give the forecast.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parts import in_small_parts
from ..session import path_join

START = "2023-12-01"
HORIZON = 31
PAST_CUTOFFS = 4
FEATURES = ["last", "mean_7", "mean_28", "mean_91", "days_since", "ahead", "weekday"]

log = logging.getLogger(__name__)


def labels(unit_sales: DataFrame) -> DataFrame:
    """(product_id, activity_day, label): the day's units, exact copies counted once, days without units left out."""
    daily = unit_sales.distinct().groupBy("product_id", "activity_day").agg(F.sum("ordered_units").alias("label"))
    return daily.where("label is not null")


def _known_before(history: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Per product and cutoff: its last and mean ln(1 + units) before the cutoff."""
    seen = history.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).where("activity_day < cutoff")
    value, age = F.log1p(F.greatest("label", F.lit(0))), F.datediff("cutoff", "activity_day")
    grouped = seen.groupBy("product_id", "cutoff").agg(
        F.max_by(value, "activity_day").alias("last"),
        F.min(age).cast("double").alias("days_since"),
        F.avg(value).alias("_all"),
        *[F.avg(F.when(age <= days, value)).alias(f"_{days}") for days in (7, 28, 91)],
    )
    return grouped.select(
        "product_id", "cutoff", "last", "days_since",
        F.coalesce("_7", "_28", "_91", "_all").alias("mean_7"),
        F.coalesce("_28", "_91", "_all").alias("mean_28"),
        F.coalesce("_91", "_all").alias("mean_91"),
    )


def _with_calendar(rows: DataFrame) -> DataFrame:
    ahead, weekday = F.datediff("activity_day", "cutoff"), F.dayofweek("activity_day")
    return rows.withColumn("ahead", ahead.cast("double")).withColumn("weekday", weekday.cast("double"))


def fit_and_forecast(
    spark: SparkSession, unit_sales: DataFrame, root: str, start: str = START, days: int = HORIZON
) -> DataFrame:
    """(product_id, activity_day, forecast_units) for each product sold before ``start`` and each of ``days`` days.

    Only rows before ``start`` are learned from; later ones serve the error
    report.  The model and the errors are saved under ``root``.
    """
    first = dt.date.fromisoformat(start)
    daily = labels(unit_sales)
    history = daily.where(F.col("activity_day") < F.lit(first))
    cutoffs = [first - dt.timedelta(days=days * n) for n in range(1, PAST_CUTOFFS + 1)]
    known = _known_before(history, cutoffs)
    target = F.log1p(F.greatest("label", F.lit(0)))
    examples = _with_calendar(known.join(history, "product_id").where(
        (F.col("activity_day") >= F.col("cutoff")) & (F.datediff("activity_day", "cutoff") < days)
    )).select(*FEATURES, target.alias("target"))
    examples.write.mode("overwrite").parquet(path_join(root, "examples"))
    examples = spark.read.parquet(path_join(root, "examples"))

    wanted = _known_before(history, [first]).withColumn("activity_day", F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))))
    wanted = _with_calendar(wanted)
    rows = examples.count()
    if not rows:  # a history shorter than a month: the recent mean is all there is
        scored = wanted.withColumn("prediction", F.col("mean_28"))
    else:
        trees = GBTRegressor(labelCol="target", lossType="absolute", maxIter=20, maxDepth=4, stepSize=0.2, seed=7)
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(in_small_parts(examples, rows))
        model.write().overwrite().save(path_join(root, "model"))
        scored = model.transform(wanted)
    scored = scored.select("product_id", "activity_day", "last", F.greatest("prediction", F.lit(0.0)).alias("_log"))
    errors = scored.join(daily, ["product_id", "activity_day"]).agg(
        F.avg(F.abs(F.col("_log") - target)).alias("forecast_error"),
        F.avg(F.abs(F.col("last") - target)).alias("repeat_last_error"),
    )
    errors.write.mode("overwrite").parquet(path_join(root, "errors"))
    return scored.select("product_id", "activity_day", F.expm1("_log").alias("forecast_units"))
