"""Read one huge quoted CSV file by many tasks.

A line break ends a record only outside quotes, so a task that starts in the
middle of a file cannot tell what its first line break means.  A first pass counts the
quotes of each chunk; the counts before a chunk say whether it starts inside
quotes.  A second pass then cuts every chunk into records on its own, and the few
records that cross from one chunk to another are put together from their pieces.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

CHUNK_BYTES = 128 * 2**20
#: Records handed back to Spark at once.
BATCH_ROWS = 10_000


def _lines(spark: SparkSession, path: str, chunk_bytes: int) -> DataFrame:
    """Lines in file order within each chunk, with the chunk's first byte."""
    # Both passes must divide the files alike, also when the number of cores changes between them.
    fixed = spark.newSession()
    fixed.conf.set("spark.sql.files.maxPartitionBytes", chunk_bytes)
    fixed.conf.set("spark.sql.files.openCostInBytes", chunk_bytes)
    fixed.conf.set("spark.sql.files.minPartitionNum", 1)
    lines = fixed.read.option("lineSep", "\n").text(path)
    place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("chunk")
    return lines.select(*place, F.make_valid_utf8("value").alias("value"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each chunk, and pieces of records that begin or end in other chunks."""
    chunk, line, start, inside, begins = None, 0, 0, False, True
    held: list[str] = []
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [()] * 5
        types = [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["path", "line", "record", "begins", "ends"])

    for rows in batches:
        for path, own, before, odd, text in zip(*(rows.column(n).to_pylist() for n in ("path", "chunk", "lines_before", "inside", "value")), strict=True):
            if (path, own) != chunk:
                if held:
                    out.append((chunk[0], start, "\n".join(held), begins, False))
                    held = []
                chunk, line, inside, begins = (path, own), before, odd, not odd
            line += 1
            if not held:
                start = line
            held.append(text)
            if text.count('"') % 2:
                inside = not inside
            if not inside:
                out.append((path, start, "\n".join(held), begins, True))
                held, begins = [], True
                if len(out) >= BATCH_ROWS:
                    yield batch()
                    out.clear()
    if held:
        out.append((chunk[0], start, "\n".join(held), begins, False))
    yield batch()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for rows in batches:
        cells = [next(csv.reader([record]), []) for record in rows.column("record").to_pylist()]
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells, pa.list_(pa.string()))], names=["path", "line", "record", "cells"])


def read_records(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every record of the CSV files at ``path``: (path, line, record, cells).

    ``line`` is where the record begins in its file; the first is 1, and every
    line feed ends a line.  ``record`` is its text and ``cells`` its fields, both without
    the final line break.  Fields with quotes or line breaks must stand in double quotes, and
    quotes inside them be doubled.  Empty lines outside quotes are no records.  Bytes that aren't UTF-8
    become U+FFFD.  If a quote is never closed, the last record runs to the end of the file.
    """
    checkpoint_dir(spark)
    lines = _lines(spark, path, chunk_bytes)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    chunks = lines.groupBy("path", "chunk").agg(F.sum(quotes).alias("quotes"), F.count("*").alias("lines"))
    before = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = {name: F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("quotes", "lines")}
    # One row a chunk, so the table is a millionth of the input.
    starts = chunks.select("path", "chunk", sums["lines"].alias("lines_before"), (sums["quotes"] % 2 == 1).alias("inside"))
    pieces = lines.join(F.broadcast(starts), ["path", "chunk"]).mapInArrow(_cut, "path string, line bigint, record string, begins boolean, ends boolean").checkpoint()
    whole = F.col("begins") & F.col("ends")
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("path").orderBy("line"))
    crossing = pieces.where(~whole).withColumn("_record", number).groupBy("path", "_record")
    joined = crossing.agg(F.sort_array(F.collect_list(F.struct("line", "record"))).alias("_pieces"))
    joined = joined.select("path", F.col("_pieces")[0]["line"].alias("line"), F.array_join("_pieces.record", "\n").alias("record"))
    records = pieces.where(whole).select("path", "line", "record").unionByName(joined)
    return records.mapInArrow(_parse, "path string, line bigint, record string, cells array<string>").where(F.size("cells") > 0)
