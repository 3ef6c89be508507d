"""Audits of the raw feeds: keys, copies, missing values and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import duplicate_keys, missing_condition, missing_rows, surplus_copies, value_counts
from .cleaning import with_copies_together

# The key of each feed, as the audit checks it.
FEED_KEYS = {
    "product_metadata": ["product_id"],
    "asin_lookup": ["product_id"],
    "price_changes": ["product_id"],
    "glance_views": ["activity_day", "product_id"],
    "unit_sales": ["activity_day", "product_id"],
}


def quality_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Seven violation counts: five key checks, the copy check and the missing-value check.

    ``feeds`` maps feed names to DataFrames.  A key check counts distinct key
    values held by more than one row; the copy check counts rows beyond the
    first of each set of equal rank scrapes; the missing-value check counts
    rank scrapes with a null field or an empty string field.
    """
    parts = []
    for table, keys in FEED_KEYS.items():
        dup = duplicate_keys(feeds[table], keys)
        parts.append(dup.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"), "violations"
        ))
    # Both rank checks come from one aggregate over the distinct rows: a
    # row's copies and whether it misses a value depend only on its columns.
    ranks = feeds["rank_scrapes"]
    distinct = with_copies_together(ranks).groupBy(*ranks.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = distinct.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("_surplus"),
        F.coalesce(F.sum(F.when(missing_condition(ranks), F.col("_copies"))), F.lit(0)).alias("_missing"),
    )
    parts.append(totals.select(
        F.lit("rank_scrapes").alias("table_name"), F.lit("duplicate_row").alias("check_name"), F.col("_surplus").alias("violations")
    ))
    parts.append(totals.select(
        F.lit("rank_scrapes").alias("table_name"), F.lit("missing_value").alias("check_name"), F.col("_missing").alias("violations")
    ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("violations", F.col("violations").cast("long"))


def duplicate_keys_report(unit_sales: DataFrame) -> DataFrame:
    """Day-and-product keys of the sales feed held by two or more rows."""
    return duplicate_keys(unit_sales, ["activity_day", "product_id"])


def duplicate_rows_report(rank_scrapes: DataFrame) -> DataFrame:
    """The surplus copies of equal rank scrapes, numbered 2..m within each set of m."""
    return surplus_copies(with_copies_together(rank_scrapes), number_name="row_num")


def missing_fields_report(rank_scrapes: DataFrame) -> DataFrame:
    """Rank scrapes (copies kept) with a null field or an exactly empty string field."""
    return missing_rows(rank_scrapes)


def restated_sales_report(unit_sales: DataFrame) -> DataFrame:
    """Day-and-product keys whose rows carry two or more distinct unit values (null counts as one)."""
    grouped = unit_sales.groupBy("activity_day", "product_id").agg(
        F.count_distinct("ordered_units").alias("_values"),
        F.max(F.col("ordered_units").isNull().cast("int")).alias("_has_null"),
        F.min("ordered_units").alias("min_units"),
        F.max("ordered_units").alias("max_units"),
    )
    versions = (F.col("_values") + F.col("_has_null")).cast("long")
    return grouped.select("activity_day", "product_id", versions.alias("versions"), "min_units", "max_units").where(
        F.col("versions") >= 2
    )


def orphan_keys_report(
    unit_sales: DataFrame,
    glance_views: DataFrame,
    price_changes: DataFrame,
    product_metadata: DataFrame,
    asin_lookup: DataFrame,
    rank_scrapes: DataFrame,
) -> DataFrame:
    """Five counts of references that point nowhere (anti-joins; copies count as rows)."""
    products = product_metadata.select("product_id").distinct()
    listed = asin_lookup.select("product_id").distinct()
    listings = asin_lookup.select("asin").distinct()

    def count(name, df):
        return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    parts = [
        count("sales_unknown_product", unit_sales.join(products, "product_id", "left_anti")),
        count("views_unknown_product", glance_views.join(products, "product_id", "left_anti")),
        count("change_unknown_product", price_changes.join(products, "product_id", "left_anti")),
        count("product_without_listing", products.join(listed, "product_id", "left_anti")),
        count("scrape_unknown_listing", rank_scrapes.join(listings, "asin", "left_anti")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def missing_scrape_days(rank_scrapes: DataFrame) -> DataFrame:
    """Calendar days between the first and last scrape date with no scrape at all.

    The calendar is generated from the scrape period (one row per day) and
    anti-joined with the distinct scrape dates, a table bounded by the days.
    """
    days = rank_scrapes.select(F.to_date("timestamp").alias("activity_day")).distinct()
    period = days.agg(F.min("activity_day").alias("_lo"), F.max("activity_day").alias("_hi")).where(F.col("_lo").isNotNull())
    calendar = period.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("activity_day"))
    return calendar.join(days, "activity_day", "left_anti")


def missing_view_days(unit_sales: DataFrame, glance_views: DataFrame) -> DataFrame:
    """Sales product-days without any page-view row, with the day's summed units."""
    keys = ["activity_day", "product_id"]
    sold = unit_sales.groupBy(*keys).agg(F.sum("ordered_units").cast("long").alias("units"))
    viewed = glance_views.select(*keys).distinct()
    return sold.join(viewed, keys, "left_anti")


def listing_category_pairs(rank_scrapes: DataFrame) -> DataFrame:
    """Distinct (asin, raw category) pairs with their scrape counts, copies included."""
    return value_counts(rank_scrapes, ["asin", "category"], "snapshots")
