"""Daily sales analytics: changes, running totals, best days, windows and price effects.

Windows here are partitioned by product.  A product has at most one sales
row per day plus re-sent copies, so a partition is bounded by the calendar,
not by the data volume, even for the best-selling product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_pct
from .reports import sales_with_catalogue

# First day of the period the price history opens with.
PERIOD_START = "2023-01-01"


def units_day_over_day(unit_sales: DataFrame) -> DataFrame:
    """Each sales row with its change from the product's previous reported row."""
    w = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("activity_day"), F.asc_nulls_first("ordered_units"))
    diff = F.col("ordered_units").cast("long") - F.lag("ordered_units").over(w)
    return unit_sales.select("activity_day", "product_id", "ordered_units", diff.alias("units_diff"))


def sales_trend_all(unit_sales: DataFrame) -> DataFrame:
    """Running total by day and seven-row moving mean of units, for every product."""
    by_day = Window.partitionBy("product_id").orderBy("activity_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("activity_day"), F.asc_nulls_first("ordered_units"))
    return unit_sales.select(
        "activity_day",
        "product_id",
        "ordered_units",
        F.sum(F.col("ordered_units").cast("long")).over(by_day).alias("running_total"),
        F.round(F.avg("ordered_units").over(rows.rowsBetween(-6, Window.currentRow)), 4).alias("mean_sales"),
    )


def top_day_per_product(unit_sales: DataFrame) -> DataFrame:
    """Each product's row with the most units (nulls last), ties to the earliest day."""
    key = F.struct(F.col("ordered_units").isNull(), -F.col("ordered_units"), F.col("activity_day"))
    best = unit_sales.groupBy("product_id").agg(F.min_by(F.struct("activity_day", "ordered_units"), key).alias("_b"))
    return best.select("product_id", "_b.activity_day", "_b.ordered_units")


def _daily_units(unit_sales: DataFrame) -> DataFrame:
    return unit_sales.groupBy("product_id", "activity_day").agg(F.sum("ordered_units").cast("long").alias("units"))


def calendar_week_mean(unit_sales: DataFrame) -> DataFrame:
    """Units over the seven calendar days ending on each reported product-day, and their daily mean."""
    daily = _daily_units(unit_sales)
    week = Window.partitionBy("product_id").orderBy(F.unix_date("activity_day")).rangeBetween(-6, 0)
    out = daily.select("product_id", "activity_day", F.sum("units").over(week).alias("week_units"))
    return out.withColumn("mean_sales", F.col("week_units") / F.lit(7.0))


def calendar_day_increase(unit_sales: DataFrame) -> DataFrame:
    """Each product's largest rise in daily units over the preceding calendar day, ties to the earliest day."""
    daily = _daily_units(unit_sales).where(F.col("units").isNotNull())
    w = Window.partitionBy("product_id").orderBy("activity_day")
    prev_day = F.lag("activity_day").over(w)
    prev_units = F.lag("units").over(w)
    rises = daily.select(
        "product_id",
        "activity_day",
        F.when(prev_day == F.date_sub("activity_day", 1), F.col("units") - prev_units).alias("units_diff"),
    ).where(F.col("units_diff").isNotNull())
    key = F.struct(-F.col("units_diff"), F.col("activity_day"))
    best = rises.groupBy("product_id").agg(F.min_by(F.struct("activity_day", "units_diff"), key).alias("_b"))
    return best.select("product_id", "_b.activity_day", "_b.units_diff")


def top_titles_by_division(unit_sales: DataFrame, product_metadata: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling (isbn, title) groups of each division, numbered 1..n.

    Units are summed per product before the join; the row_number filter lets
    Spark keep only the top n per division in each task before the shuffle.
    """
    per_product = unit_sales.groupBy("product_id").agg(F.sum("ordered_units").alias("_units"))
    joined = per_product.join(product_metadata.select("product_id", "division", "isbn", "product_title"), "product_id")
    totals = joined.groupBy("division", "isbn", "product_title").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("total_units")
    )
    w = Window.partitionBy("division").orderBy(
        F.desc("total_units"), F.asc_nulls_first("isbn"), F.asc_nulls_first("product_title")
    )
    ranked = totals.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("division", F.col("position").cast("int"), "isbn", "product_title", "total_units")


def imprint_totals(unit_sales: DataFrame, product_metadata: DataFrame) -> DataFrame:
    """Units per (division, imprint) with the imprint's share of its division."""
    per_product = unit_sales.groupBy("product_id").agg(F.sum("ordered_units").alias("_units"))
    joined = per_product.join(product_metadata.select("product_id", "division", "imprint"), "product_id")
    totals = joined.groupBy("division", "imprint").agg(F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("total_units"))
    division_total = F.sum("total_units").over(Window.partitionBy("division"))
    share = F.when(division_total != 0, F.col("total_units") / division_total)
    return totals.select("division", "imprint", "total_units", share.alias("share"))


def product_divisions(product_metadata: DataFrame) -> DataFrame:
    """The division of each product whose catalogue rows all agree on it (all null agrees on null)."""
    grouped = product_metadata.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("division").alias("_filled"),
        F.min("division").alias("_lo"),
        F.max("division").alias("_hi"),
    )
    agree = (F.col("_filled") == 0) | ((F.col("_filled") == F.col("_rows")) & (F.col("_lo") == F.col("_hi")))
    return grouped.where(agree).select("product_id", F.col("_lo").alias("division"))


def view_conversion(unit_sales: DataFrame, glance_views: DataFrame, product_metadata: DataFrame) -> DataFrame:
    """Monthly units per page view for each division.

    Both feeds are summed per (product, month) before the join, and the two
    sides are combined by a union and one aggregation instead of an outer join.
    """
    month = F.trunc("activity_day", "month")
    units = unit_sales.groupBy("product_id", month.alias("month")).agg(
        F.sum("ordered_units").cast("long").alias("units"), F.lit(None).cast("long").alias("views")
    )
    views = glance_views.groupBy("product_id", month.alias("month")).agg(
        F.lit(None).cast("long").alias("units"), F.sum("glance_views").cast("long").alias("views")
    )
    both = units.unionByName(views).join(product_divisions(product_metadata), "product_id")
    grouped = both.groupBy("division", "month").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"),
    )
    return grouped.withColumn("conversion", F.when(F.col("views") != 0, F.col("units") / F.col("views")))


def _distinct_changes(price_changes: DataFrame) -> DataFrame:
    # Rows equal in (product_id, change_date) are copies of one change.
    return price_changes.groupBy("product_id", "change_date").agg(
        F.first("price_from", ignorenulls=True).alias("price_from"), F.first("price_to", ignorenulls=True).alias("price_to")
    )


def price_change_windows(price_changes: DataFrame, unit_sales: DataFrame, days: int = 14) -> DataFrame:
    """Units in the ``days`` days up to and including each change versus the ``days`` days after it.

    Each change is expanded to its 2 x ``days`` calendar days and equi-joined
    with daily sales on (product, day): no range join, and the fan-out is
    bounded by the window length.
    """
    changes = price_changes.select("product_id", "change_date").distinct()
    offsets = F.sequence(F.lit(1 - days), F.lit(days))
    expanded = changes.select("product_id", "change_date", F.explode(offsets).alias("_offset")).withColumn(
        "activity_day", F.date_add("change_date", F.col("_offset"))
    )
    daily = _daily_units(unit_sales)
    joined = expanded.join(daily, ["product_id", "activity_day"], "left")
    grouped = joined.groupBy("product_id", "change_date").agg(
        F.coalesce(F.sum(F.when(F.col("_offset") <= 0, F.col("units"))), F.lit(0)).cast("long").alias("bef_units"),
        F.coalesce(F.sum(F.when(F.col("_offset") > 0, F.col("units"))), F.lit(0)).cast("long").alias("aft_units"),
    )
    return grouped.withColumn("pct", round_pct(F.col("aft_units") - F.col("bef_units"), F.col("bef_units")))


def price_history(price_changes: DataFrame, period_start: str = PERIOD_START) -> DataFrame:
    """Validity ranges of each product's price: an opening range, then one per change.

    The change day still sells at the old price, so a change's range starts
    the next day.  The opening range (from ``period_start``, at the earliest
    change's price_from) is omitted when the earliest change precedes it.
    """
    start = dt.date.fromisoformat(period_start)
    changes = _distinct_changes(price_changes)
    first = changes.groupBy("product_id").agg(F.min_by(F.struct("change_date", "price_from"), F.col("change_date")).alias("_f"))
    opening = first.where(F.col("_f.change_date") >= F.lit(start)).select(
        "product_id", F.lit(start).alias("valid_from"), F.col("_f.price_from").alias("price")
    )
    later = changes.select("product_id", F.date_add("change_date", 1).alias("valid_from"), F.col("price_to").alias("price"))
    ranges = opening.unionByName(later)
    w = Window.partitionBy("product_id").orderBy("valid_from")
    valid_to = F.date_sub(F.lead("valid_from").over(w), 1)
    return ranges.select("product_id", "valid_from", valid_to.alias("valid_to"), "price")


def single_price_products(product_metadata: DataFrame) -> DataFrame:
    """Products whose catalogue rows carry exactly one distinct price (null counting as a price)."""
    grouped = product_metadata.groupBy("product_id").agg(
        F.count_distinct("price").alias("_prices"),
        F.max(F.col("price").isNull().cast("int")).alias("_null"),
        F.max("price").alias("price"),
    )
    return grouped.where(F.col("_prices") + F.col("_null") == 1).select("product_id", "price")


def with_price(rows: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Replace the catalogue ``price`` of each (product_id, activity_day) row by the price in effect that day.

    The price on day d is the price_to of the latest change dated before d, if
    there is one.  Each product's few changes are gathered into a sorted array
    (bounded by the change log of one product) and joined once per product, so
    each row picks its price without a range join.
    """
    changes = _distinct_changes(price_changes).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("change_date", "price_to"))).alias("_changes")
    )
    joined = rows.join(changes, "product_id", "left")
    earlier = F.filter(F.col("_changes"), lambda c: c["change_date"] < F.col("activity_day"))
    latest = F.try_element_at(earlier, F.lit(-1))
    return joined.withColumn("price", F.when(F.size(earlier) > 0, latest["price_to"]).otherwise(F.col("price"))).drop("_changes")


def effective_price_revenue(unit_sales: DataFrame, product_metadata: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Daily revenue at the price in effect on the sales day, for products with one catalogue price."""
    priced = with_price(unit_sales.join(single_price_products(product_metadata), "product_id"), price_changes)
    out = priced.select("activity_day", "product_id", "ordered_units", "price")
    return out.withColumn("revenue", F.col("price") * F.col("ordered_units"))


__all__ = [
    "units_day_over_day",
    "sales_trend_all",
    "top_day_per_product",
    "calendar_week_mean",
    "calendar_day_increase",
    "top_titles_by_division",
    "imprint_totals",
    "product_divisions",
    "view_conversion",
    "price_change_windows",
    "price_history",
    "single_price_products",
    "with_price",
    "effective_price_revenue",
    "weekly_division_trend",
    "product_lifecycle",
    "sales_with_catalogue",
]


def weekly_division_trend(unit_sales: DataFrame, product_metadata: DataFrame) -> DataFrame:
    """Units per division and ISO week (weeks start on Monday), with the change from the division's previous week.

    Sales join the catalogue row by row, as the division totals do.  Units
    are summed per (product, week) before the join; the change compares with
    the division's previous reported week (null on its first week).
    """
    week = F.date_trunc("week", F.col("activity_day")).cast("date")
    per_product = unit_sales.groupBy("product_id", week.alias("week_start")).agg(F.sum("ordered_units").alias("_units"))
    joined = per_product.join(product_metadata.select("product_id", "division"), "product_id")
    weekly = joined.groupBy("division", "week_start").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("total_units")
    )
    w = Window.partitionBy("division").orderBy("week_start")
    return weekly.select(
        "division", "week_start", "total_units", (F.col("total_units") - F.lag("total_units").over(w)).alias("units_change")
    )


def product_lifecycle(unit_sales: DataFrame) -> DataFrame:
    """Per product: first and last sales day, days with a sales row, days with units, and total units."""
    return unit_sales.groupBy("product_id").agg(
        F.min("activity_day").alias("first_day"),
        F.max("activity_day").alias("last_day"),
        F.count_distinct("activity_day").alias("reported_days"),
        F.count_distinct(F.when(F.col("ordered_units") > 0, F.col("activity_day"))).alias("selling_days"),
        F.coalesce(F.sum("ordered_units"), F.lit(0)).cast("long").alias("total_units"),
    )
