"""Load whole archives of the feeds, one huge CSV file each, and tell which records are faulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import path_join
from ..sources.records import CHUNK_BYTES, read_records
from .sheets import lost_cells, type_cells


def load_dumps(spark: SparkSession, dumps: dict[str, str], root: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Load headed CSV files into the raw tables ``root/raw/<table>``; ``dumps`` names a file for each table.

    Fields are typed by position.  A record is faulty if a filled field of a
    column that isn't text becomes null, or if it has another number of fields
    than the table has columns; it is loaded all the same.  Faulty records are written with their
    text to ``root/faulty``.  Returns (target_table, line, fields, bad_cells) for them.
    A repeated run replaces what an earlier one wrote.
    """
    faulty = path_join(root, "faulty")
    for table, file in dumps.items():
        schema, raw = schemas.LAYER_TABLES[table], path_join(root, "raw", table)
        records = read_records(spark, file, chunk_bytes).where("line > 1")
        marks = F.size("cells").alias("_fields"), lost_cells(schema).cast("int").alias("_bad_cells")
        flawed = (F.col("_fields") != len(schema)) | (F.col("_bad_cells") > 0)
        rows = records.select("line", "record", "cells", *marks).withColumn("_record", F.when(flawed, F.col("record")))
        type_cells(rows, schema, keep=["line", "_fields", "_bad_cells", "_record"]).write.mode("overwrite").parquet(raw)
        found = spark.read.parquet(raw).where("_record is not null")
        found = found.select("line", F.col("_fields").alias("fields"), F.col("_bad_cells").alias("bad_cells"), F.col("_record").alias("record"))
        found.write.mode("overwrite").parquet(path_join(faulty, f"target_table={table}"))
    fields = "line bigint, fields int, bad_cells int, record string, target_table string"
    report = spark.read.schema(fields).parquet(faulty).where(F.col("target_table").isin(list(dumps)))
    return report.select("target_table", "line", "fields", "bad_cells")


def read_dump(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw table that ``load_dumps`` wrote."""
    return spark.read.parquet(path_join(root, "raw", table)).select(*schemas.LAYER_TABLES[table].names)
