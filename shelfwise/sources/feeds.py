"""Read the retail feeds from a folder of Parquet tables.

Each feed is read with its declared schema (never inferred), so the scans
prune columns and push filters down to the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import path_join


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed, ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(path_join(folder, f"{name}.parquet"))


class Feeds:
    """Lazy handles on the feeds of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    @cached_property
    def product_metadata(self) -> DataFrame:
        return self.read("product_metadata")

    @cached_property
    def asin_lookup(self) -> DataFrame:
        return self.read("asin_lookup")

    @cached_property
    def price_changes(self) -> DataFrame:
        return self.read("price_changes")

    @cached_property
    def unit_sales(self) -> DataFrame:
        return self.read("unit_sales")

    @cached_property
    def glance_views(self) -> DataFrame:
        return self.read("glance_views")

    @cached_property
    def rank_scrapes(self) -> DataFrame:
        return self.read("rank_scrapes")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")

    @cached_property
    def inbox_files(self) -> DataFrame:
        return self.read("inbox_files")

    def all_feeds(self) -> dict[str, DataFrame]:
        names = ["product_metadata", "asin_lookup", "price_changes", "unit_sales", "glance_views", "rank_scrapes"]
        return {name: getattr(self, name) for name in names}
