"""Workbook sheet rows: dataset names, splitting by sheet, and positional typing.

Sheet rows arrive as (workbook, sheet_name, row_no, cells); row 0 is the
header.  A sheet's dataset name keeps only Unicode letters, digits and
hyphens, so names such as ``unit sales`` and ``unit_sales`` both become
``unitsales``; sheets whose name becomes empty or collides with another
sheet of the same workbook are quarantined rather than allowed to overwrite
each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .. import schemas
from ..functions.parse import typed_from_text
from ..functions.text import sanitize_name

# Lower-cased dataset names of the sheets that feed each raw table.
SHEET_TARGETS = {
    "sales": ["sales", "unitsales"],
    "glance_views": ["glanceviews"],
    "sales_rank": ["salesrank"],
    "metadata": ["metadata"],
    "price_changes": ["pricechanges"],
    "asin_lookup": ["asinlookup"],
}


def sheet_names(sheet_rows: DataFrame) -> DataFrame:
    """One row per (workbook, sheet_name): safe_name, status (ok, empty, collision) and data_rows."""
    sheets = sheet_rows.groupBy("workbook", "sheet_name").agg(
        F.count_if(F.col("row_no") >= 1).cast("long").alias("data_rows")
    )
    sheets = sheets.withColumn("safe_name", sanitize_name(F.col("sheet_name")))
    same = F.count(F.lit(1)).over(Window.partitionBy("workbook", "safe_name"))
    status = F.when(F.col("safe_name") == "", "empty").when(same > 1, "collision").otherwise("ok")
    return sheets.select("workbook", "sheet_name", "safe_name", status.alias("status"), "data_rows")


def _ok_sheets(sheet_rows: DataFrame) -> DataFrame:
    return sheet_names(sheet_rows).where(F.col("status") == "ok").select("workbook", "sheet_name", "safe_name")


def _record(header: F.Column, cells: F.Column) -> F.Column:
    # Map the i-th header cell to the i-th cell; missing cells give null,
    # cells beyond the header are dropped.  A repeated or null header cell
    # keeps its first occurrence only, since map keys must be unique.
    entries = F.transform(
        header, lambda h, i: F.struct(h.alias("key"), F.try_element_at(cells, i + 1).alias("value"))
    )
    first = F.filter(entries, lambda e, i: e["key"].isNotNull() & (F.array_position(header, e["key"]) == i + 1))
    return F.map_from_entries(first)


def sheet_split(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of every well-named sheet, keyed by the sheet's header: (dataset, ..., record)."""
    ok = _ok_sheets(sheet_rows)
    # Rows equal in (workbook, sheet_name, row_no) are re-sent copies of one
    # row: keep one, so a copied header row cannot multiply the data rows.
    rows = sheet_rows.dropDuplicates(["workbook", "sheet_name", "row_no"])
    headers = rows.where(F.col("row_no") == 0).select("workbook", "sheet_name", F.col("cells").alias("_header"))
    data = rows.where(F.col("row_no") >= 1).join(ok, ["workbook", "sheet_name"])
    joined = data.join(headers, ["workbook", "sheet_name"], "left")
    header = F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    return joined.select(
        F.col("safe_name").alias("dataset"), "workbook", "sheet_name", "row_no", _record(header, F.col("cells")).alias("record")
    )


def quarantined_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows of sheets whose name is empty or collides, with the reason."""
    bad = sheet_names(sheet_rows).where(F.col("status") != "ok").select(
        "workbook", "sheet_name", "safe_name", F.col("status").alias("reason")
    )
    return sheet_rows.join(bad, ["workbook", "sheet_name"])


def dataset_columns(sheet_rows: DataFrame) -> DataFrame:
    """Columns of each dataset, those of sheets without data rows included: names by first position across its sheets."""
    headers = sheet_rows.where(F.col("row_no") == 0).join(_ok_sheets(sheet_rows), ["workbook", "sheet_name"])
    cells = headers.select(F.col("safe_name").alias("dataset"), F.posexplode("cells").alias("_pos", "column"))
    return cells.where("column is not null").groupBy("dataset", "column").agg(F.min("_pos").alias("position"))


def routed_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of the well-named sheets that feed a raw table, with that table's name as ``target_table``."""
    target = F.lit(None).cast("string")
    for table, names in SHEET_TARGETS.items():
        target = F.when(F.lower("safe_name").isin(names), table).otherwise(target)
    ok = _ok_sheets(sheet_rows).select("workbook", "sheet_name", target.alias("target_table"))
    data = sheet_rows.where(F.col("row_no") >= 1)
    return data.join(ok.where("target_table is not null"), ["workbook", "sheet_name"])


def type_cells(rows: DataFrame, schema, keep=()) -> DataFrame:
    """Type each row's cells by position into the schema's columns.

    Headers play no part; missing cells are null; integers accept decimal text
    rounded half away from zero; empty or unparseable text gives null; strings
    are kept exactly.
    """
    typed = [
        typed_from_text(F.try_element_at(F.col("cells"), F.lit(i + 1)), field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return rows.select(*keep, *typed)


def typed_rows(sheet_rows: DataFrame, table: str, keep=("workbook", "row_no")) -> DataFrame:
    """The rows that feed one raw table, typed."""
    return type_cells(routed_rows(sheet_rows).where(F.col("target_table") == table), schemas.LAYER_TABLES[table], keep)


def typed_rank_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rank sheets typed into the raw rank schema, keyed by (workbook, row_no)."""
    return typed_rows(sheet_rows, "sales_rank")


def typed_sales_rows(sheet_rows: DataFrame) -> DataFrame:
    """Unit-sales sheets typed into (activity_day, product_id, ordered_units)."""
    return typed_rows(sheet_rows, "sales", keep=("workbook", "sheet_name", "row_no"))


def lost_cells(schema) -> F.Column:
    """Number of a row's non-empty cells that become null when typed."""
    lost = F.lit(0).cast("long")
    for i, field in enumerate(schema.fields):
        if isinstance(field.dataType, StringType):
            continue
        cell = F.try_element_at(F.col("cells"), F.lit(i + 1))
        null = cell.isNotNull() & (cell != "") & typed_from_text(cell, field.dataType).isNull()
        lost = lost + null.cast("long")
    return lost


def load_report(routed: DataFrame) -> DataFrame:
    """(target_table, workbook, rows_loaded, bad_cells) over the output of ``routed_rows``."""
    lost = F.lit(None).cast("long")
    for table in SHEET_TARGETS:
        lost = F.when(F.col("target_table") == table, lost_cells(schemas.LAYER_TABLES[table])).otherwise(lost)
    return routed.groupBy("target_table", "workbook").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.sum(lost).alias("bad_cells")
    )
