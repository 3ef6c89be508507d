"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.layers import filesystem, path_exists


# Input bytes of one batch where the caller sets no number of files; a backlog is read in several batches.
BYTES_PER_BATCH = 64 * 2**30


def file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (never inferred).

    ``source`` is a folder that receives files, or a single Parquet file, in
    which case its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_BATCH))
    fs, hpath = filesystem(spark, source)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def write_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rebalance ``df`` by the partition columns, then replace the partitions present in it.

    Small partitions become one file each, and a large one is split over several tasks.
    """
    replace_partitions(df.hint("rebalance", *partition_by), path, partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (a replayed batch overwrites itself)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The rows stored at ``path`` with ``schema`` (partition columns included), or None."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = ["file_stream", "write_batch", "replace_partitions", "stored", "run_to_end"]
