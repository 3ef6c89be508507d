"""The dashboard's totals at every level, stored so that any slice is answered without the sales rows.

Numbers of products cannot be added up, since a product sells in many months.
Each total therefore keeps a sketch of its products; sketches can be merged,
and a merged one tells the number of distinct products within about one percent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = ["division", "imprint", "format", "month"]
#: Logarithm of the sketches' size: their standard error is 0.8 percent.
SKETCH_BITS = 14
STORED = "grouped_by string, division string, imprint string, format string, month date, total_units bigint, product_sketch binary, level int"


def level_of(dimensions: Sequence[str]) -> int:
    """The number of a subset of the dimensions, as the totals are stored by."""
    if unknown := set(dimensions) - set(DIMENSIONS):
        raise ValueError(f"no such dimensions: {sorted(unknown)}")
    return sum(1 << i for i, name in enumerate(DIMENSIONS) if name in dimensions)


def write_cube(model: DataFrame, path: str) -> None:
    """Write the totals of the wide sales model for every subset of the dimensions, replacing earlier ones.

    The sales rows are grouped once, by all dimensions; every other level comes from those groups.
    """
    finest = model.withColumn("month", F.trunc("activity_day", "month")).groupBy(*DIMENSIONS).agg(
        F.sum("ordered_units").alias("units"), F.hll_sketch_agg("product_id", F.lit(SKETCH_BITS)).alias("sketch")
    )
    own = [F.grouping(name) == 0 for name in DIMENSIONS]
    cube = finest.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *(F.when(used, name) for used, name in zip(own, DIMENSIONS, strict=True))).alias("grouped_by"),
        F.sum("units").alias("total_units"),
        F.hll_union_agg("sketch").alias("product_sketch"),
        sum(F.when(used, 1 << i).otherwise(0) for i, used in enumerate(own)).alias("level"),
    )
    # Without sales there is still the grand total of nothing to leave out.
    cube.where("product_sketch is not null").hint("rebalance", "level").write.mode("overwrite").partitionBy("level").parquet(path)


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """All stored totals, with the number of distinct products."""
    return spark.read.schema(STORED).parquet(path).select(
        "grouped_by", *DIMENSIONS, "total_units", F.hll_sketch_estimate("product_sketch").alias("products")
    )


def slice_totals(spark: SparkSession, path: str, by: Sequence[str] = (), where: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Units and distinct products of a slice, from the stored totals alone.

    ``where`` gives the values that some dimensions may have (None is a value), ``by`` the
    dimensions to group by.  Of the stored levels, the one with just these dimensions is read: it is the
    smallest that can answer.
    """
    where = where or {}
    rows = spark.read.schema(STORED).parquet(path).where(F.col("level") == level_of([*by, *where]))
    for name, values in where.items():
        listed = F.col(name).isin([v for v in values if v is not None])
        rows = rows.where(F.coalesce(listed, F.lit(None in values)))
    return rows.groupBy(*by).agg(
        F.sum("total_units").alias("total_units"), F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("product_sketch")), F.lit(0)).alias("products")
    )
