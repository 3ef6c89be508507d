"""Cleaning of the rank scrapes and the views that explain it.

Cleaning always starts from the raw scrapes: recoding is not idempotent
(a recoded group such as ``Fiction`` would recode again, but most groups
would turn into null), so cleaned output is never cleaned a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import category_group, normalise_stock_text, replace_category_text, recode_category
from ..operators.parts import together
from ..operators.quality import value_counts

CLEAN_COLUMNS = [
    "timestamp",
    "sales_rank",
    "asin",
    "category",
    "pages",
    "stock_message",
    "avg_review_score",
    "no_reviews",
]


def _missing_category():
    return F.col("category").isNull() | (F.col("category") == "")


def has_category():
    """Whether cleaning keeps a raw row."""
    return ~_missing_category()


def with_copies_together(raw: DataFrame) -> DataFrame:
    """The raw scrapes, dealt to tasks so that exact copies meet.

    Few scrapes have copies.  Spark would otherwise collect nearly all rows in memory before its
    shuffle, spill them, and combine next to nothing.
    """
    return together(raw, "timestamp", "asin")


def drop_copies(raw: DataFrame) -> DataFrame:
    """The raw scrapes without exact copies.

    Copies are judged on all nine raw columns, before any text is changed, so
    rows that differ only by a trailing period both survive.
    """
    return with_copies_together(raw).withColumnRenamed("stockmessage", "stock_message").dropDuplicates()


def clean_distinct(raw: DataFrame, keep=()) -> DataFrame:
    """Clean raw scrapes that have no exact copies, row by row; ``keep`` names further columns to keep."""
    return _finish(raw.withColumnRenamed("stockmessage", "stock_message").where(has_category()), keep)


def _finish(df: DataFrame, keep=()) -> DataFrame:
    return (
        df.withColumn("stock_message", normalise_stock_text(F.col("stock_message")))
        .withColumn("category", recode_category(replace_category_text(F.col("category"))))
        .select(*CLEAN_COLUMNS, *keep)
    )


def clean_rank_scrapes(raw: DataFrame) -> DataFrame:
    """The cleaned rank table from the raw scrapes.

    In order: rename ``stockmessage`` to ``stock_message``; drop exact copies
    over all nine columns (nulls equal); trim the stock text and remove its
    trailing periods; drop ``region``; delete rows whose category is null or
    empty; missing stock text becomes ``Unknown``; remove `` (Books)`` and turn
    ``&`` into ``and`` in the category; recode the category into seven groups,
    other labels becoming null with the row kept.  One shuffle (the copy
    check); everything else is fused into the scan's code-generated stage.
    """
    return _finish(drop_copies(raw).where(~_missing_category()))


def fill_category_from_listing(unique: DataFrame) -> DataFrame:
    """Cleaning that fills a missing category instead of deleting the row.

    A row with a null or empty category takes the most frequent non-empty raw
    label among rows of the same listing (ties to the smallest label in binary
    order); rows whose listing has no label are deleted.  ``unique`` comes from
    ``drop_copies``; it is read three times, so store it first.  The label counts are a partial aggregate per (listing, label),
    so a listing holding many rows does not load one task.
    """
    labelled = unique.where(~_missing_category())
    counts = labelled.groupBy("asin", "category").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("asin").agg(
        F.min_by("category", F.struct(-F.col("_n"), F.col("category"))).alias("_fill")
    )
    missing = unique.where(_missing_category()).join(best, "asin").withColumn("category", F.col("_fill")).drop("_fill")
    return _finish(labelled.unionByName(missing))


def stock_text_normalize(raw: DataFrame) -> DataFrame:
    """Each distinct raw stock message (null included) with its normalised form and row count."""
    return value_counts(raw, ["stockmessage"]).select(
        "stockmessage", normalise_stock_text(F.col("stockmessage")).alias("stock_message"), "rows"
    )


def category_recode(raw: DataFrame) -> DataFrame:
    """Each distinct non-empty raw category label with its standard group (null outside the mapping)."""
    labelled = raw.where(~_missing_category())
    return value_counts(labelled, ["category"]).select(
        "category", category_group(F.col("category")).alias("category_group"), "rows"
    )


def region_values(raw: DataFrame) -> DataFrame:
    """Distinct region values (null is one) with row counts, copies counted."""
    return value_counts(raw, ["region"])


__all__ = [
    "CLEAN_COLUMNS",
    "drop_copies",
    "clean_rank_scrapes",
    "fill_category_from_listing",
    "stock_text_normalize",
    "category_recode",
    "region_values",
]
