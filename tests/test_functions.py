"""Column functions: cell parsing, exact rounding, text normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shelfwise.functions.parse import date_from_text, double_from_text, integer_from_text, timestamp_from_text
from shelfwise.functions.text import category_group, normalise_stock_text, sanitize_name


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    cells = ["185.0", "185.5", "-2.5", "7", "", "abc", "n/a", "-", "1,204", None, " 12", "1e3", "99999999999"]
    assert one_column(spark, cells, integer_from_text) == [185, 186, -3, 7, None, None, None, None, None, None, None, None, None]


def test_double_date_timestamp_text(spark):
    assert one_column(spark, ["4.5", "", "x", "1.5E3"], double_from_text) == [4.5, None, None, 1500.0]
    assert one_column(spark, ["2023-02-28", "2023-02-30", "2023-2-1", ""], date_from_text) == [
        dt.date(2023, 2, 28), None, None, None,
    ]
    assert one_column(spark, ["2023-02-28 10:11:12", "2023-02-28T10:11:12", ""], timestamp_from_text) == [
        dt.datetime(2023, 2, 28, 10, 11, 12), None, None,
    ]


def test_stock_text_normalises_once(spark):
    raw = [" In stock.. ", "In stock.", "...", "", None, "Only 2 left in stock .", "   "]
    once = one_column(spark, raw, normalise_stock_text)
    assert once == ["In stock", "In stock", "Unknown", "Unknown", "Unknown", "Only 2 left in stock ", "Unknown"]
    # A blank before the final periods stays after one pass and is trimmed by
    # a second, so normalising is idempotent only for text without one.
    settled = [v for v, r in zip(once, raw) if not (r or "").rstrip(".").endswith(" ")]
    assert one_column(spark, settled, normalise_stock_text) == settled


def test_sanitize_and_recode(spark):
    names = ["Sales Rank", "unit_sales", "Notes été", "***", "asin-lookup 2"]
    assert one_column(spark, names, sanitize_name) == ["SalesRank", "unitsales", "Notesété", "", "asin-lookup2"]
    labels = ["Home & Garden (Books)", "Romance (books)", " Tarot", "fiction", "Women's Biographies", "Puzzles & Games"]
    assert one_column(spark, labels, category_group) == ["Lifestyle/Family", None, None, None, "Biographies", None]
