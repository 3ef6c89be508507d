"""Storage layers (raw, staging, audit, export, ...) as Parquet tables under one root.

Each layer is a Spark database with an explicit location, and each table a
Parquet folder registered in it.  Writes replace a table as a whole, so a job
that stops half-way and runs again leaves the same tables, never appended
copies.  ``write_once`` skips tables that already completed, which is how
the raw layer stays unchanged by later runs.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ..session import path_join, warehouse_root


def dataset_root(spark: SparkSession, folder: str, purpose: str) -> str:
    """Warehouse folder for one job family over one input folder.

    Derived from the input folder's path, so layers built from different
    inputs never mix (the raw layer is written once per input).
    """
    tag = re.sub(r"[^A-Za-z0-9._-]", "_", folder.rstrip("/").rsplit("/", 1)[-1]) or "input"
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return path_join(warehouse_root(spark), f"{tag}-{digest}", purpose)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop Path (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, path_join(path, "_SUCCESS"))


def input_identity(spark: SparkSession, df: DataFrame) -> str:
    """A digest of the files behind ``df`` (paths, sizes and modification times)."""
    folders: dict[str, set[str]] = defaultdict(set)
    for path in df.inputFiles():  # percent-encoded
        folder, name = unquote(path).rsplit("/", 1)
        folders[folder].add(name)
    parts = []
    for folder, names in folders.items():
        fs, hpath = filesystem(spark, folder)
        for status in fs.listStatus(hpath):
            if (name := status.getPath().getName()) in names:
                parts.append(f"{folder}/{name}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "".join(r.value for r in spark.read.text(path).collect())


def write_marker(spark: SparkSession, path: str, value: str) -> None:
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").text(path)


class Layers:
    """Named layers under ``root``; ``prefix`` keeps the catalog names of job families apart."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def path(self, layer: str, table: str) -> str:
        return path_join(self.root, layer, table)

    def create(self, *layers: str) -> None:
        """Create the layers' databases if absent, each at its own location."""
        for layer in layers:
            location = path_join(self.root, layer)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{location}'")

    def create_table(self, layer: str, table: str, schema) -> None:
        """Declare an empty typed table ``layer.table`` at its folder, if it does not exist."""
        self.create(layer)
        name = f"{self.database(layer)}.{table}"
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(name, path=self.path(layer, table), source="parquet", schema=schema)

    def write(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace ``layer.table`` with ``df`` and return a read of the written table."""
        self.create(layer)
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(layer, table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"`{self.database(layer)}`.`{table}`")
        return self.read(layer, table)

    def write_once(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``layer.table`` unless an earlier run completed it from the same input files; return the stored table."""
        path = self.path(layer, table)
        marker, identity = f"{path}.input", input_identity(self.spark, df)
        if completed(self.spark, path) and read_marker(self.spark, marker) == identity:
            self.register(layer, table)
            return self.read(layer, table)
        stored = self.write(layer, table, df)
        write_marker(self.spark, marker, identity)
        return stored

    def register(self, layer: str, table: str) -> None:
        """Point the catalog's table at this root's folder, also if it named another root's before."""
        self.create(layer)
        name = f"`{self.database(layer)}`.`{table}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files of a table with a location stay
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{self.path(layer, table)}'")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))
