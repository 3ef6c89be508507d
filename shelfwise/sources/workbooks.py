"""Decode spreadsheet workbooks (.xlsx) into sheet rows, one Spark task per batch of files.

Spark has no Excel source, so workbooks are read as whole binary files and
decoded inside ``mapInPandas`` with ``zipfile`` and ``xml.etree``: shared and
inline strings, numbers, booleans, sparse cells and date serials.  A
workbook cannot be split, so parallelism is per file; the decoded rows then
flow into ordinary DataFrame jobs (sheet naming, splitting, typing).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Built-in number formats that show a date, a time or both.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
DAY_FORMAT_IDS = {14, 15, 16, 17}
# Day 0 of a workbook's dates: most count from 1900, some from 1904.
EPOCH_1900, EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)


def _text(node) -> str:
    """The text of a string and its formatted runs, without the phonetic guides beside them."""
    return "".join(t.text or "" for t in [*node.findall("m:t", NS), *node.findall("m:r/m:t", NS)])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(zf: zipfile.ZipFile) -> dict[int, bool]:
    """Cell styles whose number format shows a date, by index: true where it also shows a time."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return {}
    timed = {fid: fid not in DAY_FORMAT_IDS for fid in DATE_FORMAT_IDS}
    for fmt in root.iter(f"{{{NS['m']}}}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "").lower())
        if re.search(r"[dmyhs]", code):
            timed[int(fmt.get("numFmtId"))] = bool(re.search(r"[hs]", code))
    xfs = root.find("m:cellXfs", NS)
    formats = [int(xf.get("numFmtId", "0")) for xf in (xfs if xfs is not None else [])]
    return {i: timed[fid] for i, fid in enumerate(formats) if fid in timed}


def _serial_text(value: str, timed: bool, epoch: dt.datetime) -> str:
    when = epoch + dt.timedelta(days=float(value))
    when = when.replace(microsecond=0) if when.microsecond < 500_000 else when.replace(microsecond=0) + dt.timedelta(seconds=1)
    return when.strftime("%Y-%m-%d %H:%M:%S" if timed else "%Y-%m-%d")


def _cell_text(c, shared: list[str], dated: dict[int, bool], epoch: dt.datetime) -> str:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        inline = c.find("m:is", NS)
        return _text(inline) if inline is not None else ""
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return ""
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    style = int(c.get("s", "0"))
    if kind == "n" and style in dated:
        return _serial_text(v.text, dated[style], epoch)
    return v.text


def _sheet_rows(stream, shared: list[str], dated: dict[int, bool], epoch: dt.datetime):
    """(row_no, cells) of one worksheet, parsed incrementally; each row is freed once read."""
    row_tag = f"{{{NS['m']}}}row"
    position = 0
    for _, elem in ET.iterparse(stream, events=("end",)):
        if elem.tag != row_tag:
            continue
        cells: dict[int, str] = {}
        for i, c in enumerate(elem.iter(f"{{{NS['m']}}}c")):
            col = _column_index(c.get("r")) if c.get("r") else i
            cells[col] = _cell_text(c, shared, dated, epoch)
        row_no = int(elem.get("r")) - 1 if elem.get("r") else position
        width = max(cells) + 1 if cells else 0
        yield row_no, [cells.get(i, "") for i in range(width)]
        position += 1
        elem.clear()


def decode_workbook(content: bytes):
    """(sheet_name, row_no, cells) of every row of every sheet; row 0 is the first row.

    Worksheets are parsed as streams, so memory stays bounded by the shared
    strings and one row, however large a sheet is.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{NS['rel']}}}Relationship")}
        try:
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{{{NS['m']}}}si")]
        except KeyError:
            shared = []
        dated = _date_styles(zf)
        settings = book.find("m:workbookPr", NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        epoch = EPOCH_1904 if from_1904 else EPOCH_1900
        for sheet in book.iter(f"{{{NS['m']}}}sheet"):
            target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            with zf.open(target) as stream:
                for row_no, cells in _sheet_rows(stream, shared, dated, epoch):
                    yield sheet.get("name"), row_no, cells


# Rows handed back to Spark per Arrow batch.
ROWS_PER_BATCH = 10_000


def _decode_batches(batches, root: str):
    columns = ["workbook", "sheet_name", "row_no", "cells"]
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            workbook = path[len(root):].lstrip("/") if path.startswith(root) else path
            for sheet_name, row_no, cells in decode_workbook(content):
                rows.append((workbook, sheet_name, row_no, cells))
                if len(rows) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Sheet rows (workbook, sheet_name, row_no, cells) of every workbook under ``path``.

    ``workbook`` is the file's path relative to ``path``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    root = files.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    qualified = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/")
    decoded = files.mapInPandas(lambda it: _decode_batches(it, qualified), schema=schemas.SHEET_ROWS)
    return decoded.withColumn("row_no", F.col("row_no").cast("int"))
