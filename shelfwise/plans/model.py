"""Learn daily units from the best daily rank and page views, with Spark ML.

Examples are (product, day) pairs: the least rank of the product's listings
that day, the day's page views (may be missing) and the day's units as the
label.  The model predicts ln(1 + units) from log rank, log views, a
missing-views flag and per-product averages learned from the training days
only, with gradient-boosted trees; training and scoring are distributed by
Spark ML.  The fitted pipeline and its test and baseline errors are saved.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parts import in_small_parts
from ..session import path_join
from .ranks import best_daily_rank

TEST_START = "2023-10-01"
FEATURES = ["log_rank", "log_views", "views_missing", "product_log_units", "product_log_rank", "rank_vs_product", "day_of_week"]

log = logging.getLogger(__name__)


def examples(sales_rank: DataFrame, asin_lookup: DataFrame, unit_sales: DataFrame, glance_views: DataFrame) -> DataFrame:
    """(product_id, activity_day, best_rank, views, label) for every product-day with a rank and units."""
    keys = ["product_id", "activity_day"]
    ranks = best_daily_rank(sales_rank, asin_lookup)
    units = unit_sales.groupBy(*keys).agg(F.sum("ordered_units").cast("long").alias("label"))
    views = glance_views.groupBy(*keys).agg(F.sum("glance_views").cast("long").alias("views"))
    joined = ranks.join(units, keys).where(F.col("label").isNotNull()).join(views, keys, "left")
    return joined.select(*keys, "best_rank", "views", "label")


def _features(df: DataFrame, product_stats: DataFrame, fallback: dict) -> DataFrame:
    out = df.join(product_stats, "product_id", "left")
    out = out.withColumn("log_rank", F.log1p(F.col("best_rank").cast("double")))
    out = out.withColumn("log_views", F.coalesce(F.log1p(F.col("views").cast("double")), F.lit(0.0)))
    out = out.withColumn("views_missing", F.col("views").isNull().cast("double"))
    out = out.withColumn("product_log_units", F.coalesce(F.col("product_log_units"), F.lit(fallback["units"])))
    out = out.withColumn("product_log_rank", F.coalesce(F.col("product_log_rank"), F.lit(fallback["rank"])))
    out = out.withColumn("rank_vs_product", F.col("log_rank") - F.col("product_log_rank"))
    out = out.withColumn("day_of_week", F.dayofweek("activity_day").cast("double"))
    return out.withColumn("target", F.log1p(F.col("label").cast("double")))


def fit_and_predict(
    spark: SparkSession,
    sales_rank: DataFrame,
    asin_lookup: DataFrame,
    unit_sales: DataFrame,
    glance_views: DataFrame,
    root: str,
    test_start: str = TEST_START,
) -> DataFrame:
    """Train on days before ``test_start``, predict the rest; save the model and its errors under ``root``."""
    cut = F.lit(dt.date.fromisoformat(test_start))
    data = examples(sales_rank, asin_lookup, unit_sales, glance_views)
    # Examples are stored once: training reads them many times, and a stored
    # table cuts the lineage back to the rank scrapes.
    data.write.mode("overwrite").parquet(path_join(root, "examples"))
    data = spark.read.parquet(path_join(root, "examples"))
    train = data.where(F.col("activity_day") < cut)
    test = data.where(F.col("activity_day") >= cut)
    product_stats = train.groupBy("product_id").agg(
        F.avg(F.log1p(F.col("label").cast("double"))).alias("product_log_units"),
        F.avg(F.log1p(F.col("best_rank").cast("double"))).alias("product_log_rank"),
    )
    overall = train.agg(
        F.avg(F.log1p(F.col("label").cast("double"))).alias("units"), F.avg(F.log1p(F.col("best_rank").cast("double"))).alias("rank")
    ).first()
    fallback = {"units": float(overall["units"] or 0.0), "rank": float(overall["rank"] or 0.0)}
    train_x = _features(train, product_stats, fallback)
    test_x = _features(test, product_stats, fallback)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="target", maxIter=20, maxDepth=5, stepSize=0.2, seed=7),
        ]
    )
    train_rows = train.count()
    fitted: PipelineModel = pipeline.fit(in_small_parts(train_x.select(*FEATURES, "target"), train_rows))
    fitted.write().overwrite().save(path_join(root, "units_from_rank"))
    scored = fitted.transform(test_x).withColumn("predicted_units", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    errors = scored.agg(
        F.avg(F.abs(F.log1p("predicted_units") - F.col("target"))).alias("test_error"),
        F.avg(F.abs(F.lit(fallback["units"]) - F.col("target"))).alias("baseline_error"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    errors = errors.withColumn("train_rows", F.lit(train_rows))
    errors.write.mode("overwrite").parquet(path_join(root, "units_from_rank_errors"))
    report = spark.read.parquet(path_join(root, "units_from_rank_errors")).first()
    log.info("units_from_rank: test error %s, baseline error %s", report["test_error"], report["baseline_error"])
    return scored.select("product_id", "activity_day", "predicted_units")
