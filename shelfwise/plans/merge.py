"""Keyed upserts: fold a feed, read in storage order, into a current table.

Rows are ordered by (source file, row position in the file), taken from
Spark's hidden file metadata columns, and the last row of each key wins,
nulls included.  The winner per key is found with ``max_by`` over that
order, which sorts rows by key; they are first dealt out by key in parts of
bounded size, so that no task sorts more rows as the feed grows.

The current table is partitioned (sales by calendar month, the catalogue by
a hash bucket of the key), and a merge rewrites only the partitions its
updates touch:

1. the merged rows of the touched partitions are computed from the current
   table and the updates, and stored in a staging folder together with a
   marker naming the input they came from;
2. those partitions of the current table are replaced from the staging
   folder with dynamic partition overwrite.

A merge that stops during step 2 is finished on the next run from the same
staging folder (the marker matches, so the current table, possibly half
replaced, is not read again); a merge that stops during step 1 simply
starts over.  Merging the same input again gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parts import together
from ..session import path_join
from ..sources.layers import completed, input_identity, path_exists, read_marker, write_marker

BUCKETS = 64


def with_storage_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (file path and row index) to a DataFrame read from Parquet files."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def last_per_key(ordered: DataFrame, keys: Sequence[str], order: Sequence[str] = ("_file", "_row")) -> DataFrame:
    """The last row of each key in the given order (columns other than keys and order kept)."""
    values = [c for c in ordered.columns if c not in keys and c not in order]
    last = together(ordered, *keys).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_v")
    )
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def month_partition(df: DataFrame) -> Column:
    return F.trunc("activity_day", "month")


def bucket_partition(key: str):
    def part(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")

    return part


def _replace_partitions(spark: SparkSession, target: str, merged_of, identity: str) -> DataFrame:
    """Stage ``merged_of(current)`` for the touched partitions, then swap those partitions in.

    ``merged_of`` receives the current table (or None) and returns the new
    rows of every partition it touches, with the partition column ``_part``.
    A swap that an earlier run left unfinished is completed first, whatever the
    new input is, so no half-replaced table is ever read.
    """
    current = path_join(target, "current")
    staging = path_join(target, "staging")
    swapped = path_join(target, "swapped_input")

    def swap(staged: str) -> None:
        (
            spark.read.parquet(staging)
            .drop("_input")
            .hint("rebalance", "_part")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_part")
            .parquet(current)
        )
        write_marker(spark, swapped, staged)

    # The staged rows name their input, so rows and name cannot come apart.
    first = spark.read.parquet(staging).select("_input").first() if completed(spark, staging) else None
    staged = first[0] if first else None
    if staged is not None and staged != read_marker(spark, swapped):
        swap(staged)  # an earlier run stopped before or during its swap
    if staged != identity:
        existing = spark.read.parquet(current) if path_exists(spark, current) else None
        merged = merged_of(existing).withColumn("_input", F.lit(identity)).hint("rebalance", "_part")
        merged.write.mode("overwrite").partitionBy("_part").parquet(staging)
        swap(identity)
    return spark.read.parquet(current)


def keep_best(
    spark: SparkSession, target: str, candidates: DataFrame, key: str, order, partition, identity: str
) -> DataFrame:
    """Keep, per ``key``, the row of ``candidates`` or of the stored table that sorts first by ``order``.

    ``order(df)`` gives the ordering struct (smallest wins).  Choosing the
    best of old and new is idempotent, so replaying a batch changes nothing.
    """
    cols = candidates.columns

    def merged_of(existing):
        incoming = candidates.withColumn("_part", partition(candidates))
        rows = incoming
        if existing is not None:
            touched = [r[0] for r in incoming.select("_part").distinct().collect()]
            rows = existing.where(F.col("_part").isin(touched)).select(*cols, "_part").unionByName(incoming)
        best = rows.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols if c != key], "_part"), order(rows)).alias("_b"))
        return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in cols if c != key], F.col("_b._part").alias("_part"))

    return _replace_partitions(spark, target, merged_of, identity).select(*cols)


def upsert(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    keys: Sequence[str],
    schema,
    partition,
    identity: str,
) -> DataFrame:
    """Merge ``updates`` (one row per key) into the keyed, partitioned table at ``target``."""
    cols = [f.name for f in schema.fields]

    def merged_of(existing):
        incoming = updates.select(*cols).withColumn("_part", partition(updates))
        if existing is None:
            return incoming
        touched = [r[0] for r in incoming.select("_part").distinct().collect()]
        kept = existing.where(F.col("_part").isin(touched)).join(incoming.select(*keys), list(keys), "left_anti")
        return kept.select(*cols, "_part").unionByName(incoming)

    return _replace_partitions(spark, target, merged_of, identity).select(*cols)


def upsert_feed(spark: SparkSession, target: str, feed: DataFrame, keys: Sequence[str], schema, partition) -> DataFrame:
    """Fold ``feed`` (read from Parquet files) into ``target``, the last row per key winning."""
    updates = last_per_key(with_storage_order(feed), keys)
    return upsert(spark, target, updates, keys, schema, partition, input_identity(spark, feed))
