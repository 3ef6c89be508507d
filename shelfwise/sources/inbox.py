"""Decode the files of a landing folder, workbooks and CSV feeds alike, into sheet rows.

Files arrive as (path, content) rows, from a table or from Spark's
``binaryFile`` source.  A file is decoded inside one task, since neither
format can be split; damaged files give one row with the reason and no data.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from .workbooks import ROWS_PER_BATCH, decode_workbook

DECODED = StructType(schemas.SHEET_ROWS.fields + [StructField("problem", StringType(), True)])

# What the zip, XML and CSV readers raise on damaged files.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, csv.Error,
    KeyError, IndexError, ValueError, AttributeError, EOFError, NotImplementedError, RuntimeError,
)


def decode_csv(path: str, content: bytes) -> Iterator[tuple[str, int, list[str]]]:
    """(sheet_name, row_no, cells) of each record; the sheet is named after the file, and row 0 is the header."""
    csv.field_size_limit(sys.maxsize)
    name = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
    records = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="\n"))
    for row_no, cells in enumerate(r for r in records if r):
        yield name, row_no, cells


def decode_xlsx(path: str, content: bytes) -> Iterator[tuple[str, int, list[str]]]:
    return decode_workbook(content)


DECODERS = {"csv": decode_csv, "xlsx": decode_xlsx}


def of_kind(files: DataFrame, kind: str) -> DataFrame:
    """The files whose path ends in ``.kind``, in any case."""
    return files.where(F.lower("path").endswith(f".{kind}"))


def decode_files(files: DataFrame, kind: str) -> DataFrame:
    """Sheet rows of ``files`` (path, content): (workbook, sheet_name, row_no, cells, problem).

    ``workbook`` is the file's path.  A path sent twice counts once.  A damaged
    file gives a single row with ``problem`` set: it is read once to its end
    before any of its rows is passed on, so it never loads in part.
    """
    decode = DECODERS[kind]

    def rows(path: str, content: bytes):
        try:
            for _ in decode(path, content):
                pass
        except UNREADABLE as problem:
            yield path, None, None, None, f"{type(problem).__name__}: {problem}"
            return
        for sheet_name, row_no, cells in decode(path, content):
            yield path, sheet_name, row_no, cells, None

    def frame(held) -> pd.DataFrame:
        return pd.DataFrame(held, columns=DECODED.names).astype({"row_no": "Int32"})

    def batches(incoming):
        for batch in incoming:
            held = []
            for path, content in zip(batch["path"], batch["content"]):
                for row in rows(path, content):
                    held.append(row)
                    if len(held) >= ROWS_PER_BATCH:
                        yield frame(held)
                        held = []
            if held:
                yield frame(held)

    once = of_kind(files, kind).select("path", "content").dropDuplicates(["path"])
    return once.mapInPandas(batches, schema=DECODED)
