"""Gapless numbers within groups, without collecting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: str, key: str | list[str], name: str, blocks: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column ``name``.

    Rows are numbered inside blocks of their keys' hashes; a running sum over
    the blocks' sizes gives each block its first number.  That table has at most
    ``blocks`` rows a group, so it is small whenever the groups are few.  Rows
    with equal keys get different numbers.
    """
    keys = [key] if isinstance(key, str) else key
    block: Column = F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int")
    rows = df.withColumn("_block", block)
    sizes = rows.groupBy(group, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(
        F.col(group).alias("_group"), F.col("_block").alias("_of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first")
    )
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*keys)) - 1
    numbered = rows.withColumn("_within", within)
    joined = numbered.join(firsts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
    return joined.withColumn(name, F.col("_first") + F.col("_within")).drop("_block", "_within", "_group", "_of", "_first")
