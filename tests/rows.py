"""Small hand-built feed rows for edge-case tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from shelfwise import schemas


def ts(day: int, hour: int = 10, month: int = 2) -> dt.datetime:
    return dt.datetime(2023, month, day, hour, 0, 0)


def d(day: int, month: int = 2) -> dt.date:
    return dt.date(2023, month, day)


def rank_row(when, rank, asin="B000000001", category="Fiction", region="UK", pages=300, stock="In stock", score=4.0, reviews=10):
    return (when, rank, asin, category, region, pages, stock, score, reviews)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.FEEDS[name])
