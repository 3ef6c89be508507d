"""Catalogue and listing-map checks, the merged product dimension and the wide sales model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import label_key

CATALOGUE_COLUMNS = ["isbn", "product_title", "author_name", "price", "format", "division", "imprint"]


def catalogue_conflicts(product_metadata: DataFrame) -> DataFrame:
    """Products with two or more distinct catalogue rows, with their distinct prices and range."""
    versions = product_metadata.distinct()
    grouped = versions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("price").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return grouped.where(F.col("versions") >= 2)


def division_label_variants(product_metadata: DataFrame) -> DataFrame:
    """Division labels that differ only by case or surrounding blanks, grouped by their normal form.

    The variants of one normal form are few (they are spellings of one
    label), so they are gathered as a sorted array.
    """
    labelled = product_metadata.where(F.col("division").isNotNull()).select(
        label_key(F.col("division")).alias("division_key"), "division", "product_id"
    )
    grouped = labelled.groupBy("division_key").agg(
        F.array_sort(F.collect_set("division")).alias("variants"), F.count_distinct("product_id").alias("products")
    )
    return grouped.where(F.size("variants") >= 2)


def shared_isbn_products(product_metadata: DataFrame) -> DataFrame:
    """ISBNs claimed by two or more products, with the product ids ascending."""
    pairs = product_metadata.where(F.col("isbn").isNotNull()).select("isbn", "product_id").distinct()
    grouped = pairs.groupBy("isbn").agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"))
    return grouped.where(F.size("product_ids") >= 2)


def format_price_summary(product_metadata: DataFrame) -> DataFrame:
    """Per format: distinct products and the least, greatest and mean price of the distinct rows."""
    rows = product_metadata.distinct()
    return rows.groupBy("format").agg(
        F.count_distinct("product_id").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def metadata_asin_merge(product_metadata: DataFrame, asin_lookup: DataFrame) -> DataFrame:
    """The nine-column product dimension: catalogue rows joined to their listing ids."""
    return product_metadata.join(asin_lookup, "product_id").select(
        "product_id", *CATALOGUE_COLUMNS, "asin"
    )


def _unique_rows(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the values of ``cols`` when the key has exactly one distinct row, else nulls."""
    distinct = df.select(key, *cols).distinct()
    grouped = distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"), F.first(F.struct(*cols)).alias("_row")
    )
    return grouped.select(
        key,
        (F.col("_versions") > 1).alias(f"_{cols[-1]}_conflict"),
        *[F.when(F.col("_versions") == 1, F.col(f"_row.{c}")).alias(c) for c in cols],
    )


def dimension_conflicts(product_metadata: DataFrame, asin_lookup: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Product ids whose rows in a dimension disagree: (product_id, dimension, versions)."""
    parts = []
    for name, df, cols in [
        ("product_metadata", product_metadata, CATALOGUE_COLUMNS),
        ("asin_lookup", asin_lookup, ["asin"]),
        ("price_changes", price_changes, ["change_date", "price_from", "price_to"]),
    ]:
        versions = df.select("product_id", *cols).distinct().groupBy("product_id").agg(
            F.count(F.lit(1)).alias("versions")
        )
        parts.append(versions.where(F.col("versions") > 1).select("product_id", F.lit(name).alias("dimension"), "versions"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sales_model_wide(
    unit_sales: DataFrame, product_metadata: DataFrame, asin_lookup: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Every sales row with its product, listing and price change, keeping sales totals.

    Each dimension is reduced to one row per product first (values only where
    the product has exactly one distinct row), so the left joins never
    multiply sales rows.
    """
    catalogue = _unique_rows(product_metadata, "product_id", CATALOGUE_COLUMNS)
    listing = _unique_rows(asin_lookup, "product_id", ["asin"])
    change = _unique_rows(price_changes, "product_id", ["change_date", "price_from", "price_to"])
    model = (
        unit_sales.join(catalogue.drop("_imprint_conflict"), "product_id", "left")
        .join(listing.drop("_asin_conflict"), "product_id", "left")
        .join(change.drop("_price_to_conflict"), "product_id", "left")
    )
    return model.select(
        "activity_day", "product_id", "ordered_units", *CATALOGUE_COLUMNS, "asin", "change_date", "price_from", "price_to"
    )


def measure(model: DataFrame, by=(), where=None, name: str = "total_units") -> DataFrame:
    """The dashboard's total-units measure under any grouping and filter.

    ``by`` holds column names or Columns, ``where`` an optional condition.
    Sums ordered_units, nulls ignored (null if all null); because the wide
    model keeps every sales row once, the grand total equals the sales feed's.
    """
    rows = model.where(where) if where is not None else model
    return rows.groupBy(*by).agg(F.sum("ordered_units").cast("long").alias(name))


def units_measure(model: DataFrame) -> DataFrame:
    """Total units of the wide model by division and calendar month."""
    return measure(model, by=["division", F.trunc("activity_day", "month").alias("month")])


def listing_identity_groups(product_metadata: DataFrame, asin_lookup: DataFrame) -> DataFrame:
    """Products that are one title in practice: components linked by a shared ISBN or listing id.

    group_id is the smallest product id of the component, group_size the
    number of distinct products in it.
    """
    from ..operators.graph import connected_components, star_edges

    nodes = product_metadata.select(F.col("product_id").alias("node")).unionByName(
        asin_lookup.select(F.col("product_id").alias("node"))
    ).where(F.col("node").isNotNull())
    edges = star_edges(product_metadata, "product_id", "isbn").unionByName(star_edges(asin_lookup, "product_id", "asin"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("group_id"), "group_size"
    )
