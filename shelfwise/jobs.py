"""One entry point per report or job: ``name(spark, folder) -> DataFrame``.

``folder`` holds the feeds as Parquet tables (``<folder>/<feed>.parquet``).
Reports return lazy DataFrames.  Jobs whose work is to write tables (layers,
exports, merges, streams, models) write them under a warehouse folder
derived from the input folder (see ``shelfwise.sources.layers.dataset_root``)
and return a read of what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .operators.keys import minimal_keys
from .plans import (
    archive, audits, catalogue, cleaning, cube, deliveries, inbox, labels, marts, merge, pipeline, ranks, reports, sales, sheets, shifts,
)
from .session import checkpoint_dir, path_join
from .sources.feeds import Feeds
from .sources.inbox import decode_files
from .sources.layers import Layers, completed, dataset_root, input_identity

# Parameters of the standing reports.
REPORT_DAY = "2023-06-15"
REPORT_DIVISION = "Harbour Lane"
TREND_ISBN = "9790000000506"


def _stored(f: Feeds, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(rank scrapes)``, stored once per input as Parquet in the shared checkpoint folder."""
    # Keyed by the input files (paths, sizes, modification times): the same
    # input reuses its stored table, and a stored table is never rewritten
    # while a reader may still hold it.
    digest = input_identity(f.spark, f.rank_scrapes)[:20]
    folder = path_join(checkpoint_dir(f.spark), f"shelfwise-{name}-{digest}")
    table = build(f.rank_scrapes)
    if not completed(f.spark, folder):
        table.write.mode("overwrite").parquet(folder)
    return f.spark.read.schema(table.schema).parquet(folder)


def _clean(f: Feeds) -> DataFrame:
    """The cleaned rank table.

    Every report on cleaned ranks reads the stored one, so the copy check, which
    shuffles the whole scrape table, runs once and not in each report.
    """
    return _stored(f, "sales-rank", cleaning.clean_rank_scrapes)


def _current_sales(f: Feeds) -> DataFrame:
    """One row per day and product: the last one reported."""
    return merge.last_per_key(merge.with_storage_order(f.unit_sales), ["activity_day", "product_id"])


# ---- reports over sales and the catalogue -------------------------------------------

def division_day_sales(spark: SparkSession, folder: str, day: str = REPORT_DAY, division: str = REPORT_DIVISION) -> DataFrame:
    """One division's product sales on one day, with ISBN, title and imprint."""
    f = Feeds(spark, folder)
    return reports.division_day_sales(f.unit_sales, f.product_metadata, day, division)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue list price times ordered units for every sales row."""
    f = Feeds(spark, folder)
    return reports.daily_revenue(f.unit_sales, f.product_metadata)


def division_day_ranks(spark: SparkSession, folder: str, day: str = REPORT_DAY, division: str = REPORT_DIVISION) -> DataFrame:
    """One division's sales on one day, repeated for every cleaned snapshot of the product's listing."""
    f = Feeds(spark, folder)
    # Cleaning is row-wise apart from the copy check, whose key includes the
    # listing, so cleaning only the wanted listings' scrapes gives the same rows
    # as cleaning everything.  Spread over all columns, the busiest listing's
    # copy check does not fall to one task.
    sold = f.unit_sales.where(F.col("activity_day") == reports.day_literal(day)).select("product_id")
    products = f.product_metadata.where(F.col("division") == F.lit(division)).select("product_id")
    listings = sold.join(products, "product_id", "left_semi").join(f.asin_lookup, "product_id").select("asin")
    scrapes = f.rank_scrapes.join(listings, "asin", "left_semi")
    scrapes = scrapes.repartition(*f.rank_scrapes.columns)
    wanted = cleaning.clean_rank_scrapes(scrapes)
    return reports.division_day_ranks(f.unit_sales, f.product_metadata, f.asin_lookup, wanted, day, division)


def division_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total ordered units per division over the whole period, largest first."""
    f = Feeds(spark, folder)
    return reports.division_totals(f.unit_sales, f.product_metadata)


def biggest_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISBN, the sales row with the largest rise over its previous sales row."""
    f = Feeds(spark, folder)
    return reports.biggest_increase(f.unit_sales, f.product_metadata)


def sales_trend(spark: SparkSession, folder: str, isbn: str = TREND_ISBN) -> DataFrame:
    """One ISBN's sales with a running total by day and a seven-row moving mean."""
    f = Feeds(spark, folder)
    return reports.sales_trend(f.unit_sales, f.product_metadata, isbn)


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Units up to and including each price change date versus after it, with difference and percentage."""
    f = Feeds(spark, folder)
    return reports.price_change_impact(f.price_changes, f.unit_sales)


def top_titles_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling (ISBN, title) groups of each division."""
    f = Feeds(spark, folder)
    return sales.top_titles_by_division(f.unit_sales, f.product_metadata)


def imprint_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units per division and imprint, with the imprint's share of its division."""
    f = Feeds(spark, folder)
    return sales.imprint_totals(f.unit_sales, f.product_metadata)


def view_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units per page view for each division with an unambiguous catalogue division."""
    f = Feeds(spark, folder)
    return sales.view_conversion(f.unit_sales, f.glance_views, f.product_metadata)


def effective_price_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue at the price in effect on the sales day, following price changes."""
    f = Feeds(spark, folder)
    return sales.effective_price_revenue(f.unit_sales, f.product_metadata, f.price_changes)


def price_change_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Units in the fourteen days up to each price change versus the fourteen days after it."""
    f = Feeds(spark, folder)
    return sales.price_change_windows(f.price_changes, f.unit_sales)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity ranges of prices, written to the staging layer (replacing the previous version)."""
    f = Feeds(spark, folder)
    layers = Layers(spark, dataset_root(spark, folder, "history"), prefix="history_")
    return layers.write("staging", "price_history", sales.price_history(f.price_changes))


def weekly_division_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Units per division and ISO week, with the change from the previous week."""
    f = Feeds(spark, folder)
    return sales.weekly_division_trend(f.unit_sales, f.product_metadata)


def product_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: first and last sales day, reported and selling days, total units."""
    return sales.product_lifecycle(Feeds(spark, folder).unit_sales)


def units_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales row's change from the product's previous reported row."""
    return sales.units_day_over_day(Feeds(spark, folder).unit_sales)


def sales_trend_all(spark: SparkSession, folder: str) -> DataFrame:
    """Running total and seven-row moving mean of units for every product."""
    return sales.sales_trend_all(Feeds(spark, folder).unit_sales)


def top_day_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's best sales day by units, ties to the earliest day."""
    return sales.top_day_per_product(Feeds(spark, folder).unit_sales)


def calendar_week_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Units over the seven calendar days ending on each reported product-day, and their daily mean."""
    return sales.calendar_week_mean(Feeds(spark, folder).unit_sales)


def calendar_day_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's largest rise in daily units over the preceding calendar day."""
    return sales.calendar_day_increase(Feeds(spark, folder).unit_sales)


# ---- reports over rank snapshots --------------------------------------------------

def top_categories_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent cleaned categories, with counts and floored mean rank."""
    return reports.top_categories(_clean(Feeds(spark, folder)))


def top_categories_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent raw category labels, copies and blanks included."""
    return reports.top_categories(Feeds(spark, folder).rank_scrapes)


def product_mean_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Floored mean rank per ISBN and title over all cleaned snapshots, best first."""
    f = Feeds(spark, folder)
    return reports.product_mean_rank(f.product_metadata, f.asin_lookup, _clean(f))


def ranks_above_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots ranked above their day's floor-90 percent cutoff, with that day's units."""
    f = Feeds(spark, folder)
    return reports.ranks_above_percentile(_clean(f), f.asin_lookup, f.unit_sales, f.product_metadata)


def rank_cutoff_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's exact floor-90 percent rank cutoff over the cleaned snapshots."""
    return reports.daily_rank_cutoffs(_clean(Feeds(spark, folder)))


def category_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and category: snapshots, listings, mean rank and mean review score."""
    return ranks.category_daily_summary(_clean(Feeds(spark, folder)))


def availability_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and normalised stock message: snapshots and listings, to track stock-outs."""
    return ranks.availability_by_day(_clean(Feeds(spark, folder)))


def snapshots_per_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Number of cleaned snapshots per listing."""
    return ranks.snapshots_per_listing(_clean(Feeds(spark, folder)))


def latest_listing_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's newest cleaned snapshot, kept as a keyed state table in the staging layer."""
    layers = Layers(spark, dataset_root(spark, folder, "state"), prefix="state_")
    return layers.write("staging", "latest_listing_state", ranks.latest_listing_state(_clean(Feeds(spark, folder))))


def listing_category_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose cleaned category changed, with their first and last category."""
    return ranks.listing_category_changes(_clean(Feeds(spark, folder)))


def multi_snapshot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Listing-days with more than one cleaned snapshot, with the least and greatest rank."""
    return ranks.multi_snapshot_days(_clean(Feeds(spark, folder)))


def rank_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean best daily rank in the fourteen days up to each price change versus the fourteen after."""
    f = Feeds(spark, folder)
    return ranks.rank_price_elasticity(_clean(f), f.asin_lookup, f.price_changes)


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days on which a listing was scraped as out of stock."""
    return ranks.stockout_spells(_clean(Feeds(spark, folder)))


def same_day_ranks(spark: SparkSession, folder: str, division: str = REPORT_DIVISION) -> DataFrame:
    """Each sale of one division paired with its listing's snapshots of the same day."""
    f = Feeds(spark, folder)
    return ranks.same_day_ranks(f.unit_sales, f.product_metadata, f.asin_lookup, _clean(f), division)


def rank_units_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the correlation of best daily rank with daily units."""
    f = Feeds(spark, folder)
    return ranks.rank_units_correlation(_clean(f), f.asin_lookup, f.unit_sales)


def approx_daily_rank_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 90th percentile rank per day from mergeable sketches."""
    return ranks.approx_daily_rank_cutoff(_clean(Feeds(spark, folder)))


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile rank per cleaned category."""
    return ranks.approx_rank_quantiles(_clean(Feeds(spark, folder)))


def approx_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listings per cleaned category and month (HyperLogLog++)."""
    return ranks.approx_distinct_listings(_clean(Feeds(spark, folder)))


def category_fill_from_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning that fills a missing category from the listing's most frequent label."""
    return cleaning.fill_category_from_listing(_stored(Feeds(spark, folder), "unique-scrapes", cleaning.drop_copies))


def stock_text_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw stock message with its normalised form and row count."""
    return cleaning.stock_text_normalize(Feeds(spark, folder).rank_scrapes)


def category_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw category label with its standard group, null outside the mapping."""
    return cleaning.category_recode(Feeds(spark, folder).rank_scrapes)


def region_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct region values with row counts, to confirm the column is single-valued."""
    return cleaning.region_values(Feeds(spark, folder).rank_scrapes)


def listing_category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (listing, raw category) pairs with their scrape counts."""
    return audits.listing_category_pairs(Feeds(spark, folder).rank_scrapes)


def clean_rank_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rank table, always cleaned from raw, written to the staging layer."""
    layers = Layers(spark, dataset_root(spark, folder, "clean"), prefix="clean_")
    return layers.write("staging", "sales_rank", cleaning.clean_rank_scrapes(Feeds(spark, folder).rank_scrapes))


# ---- audits -------------------------------------------------------------------------

def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The seven audit counts over the raw feeds, written as the audit summary table."""
    f = Feeds(spark, folder)
    layers = Layers(spark, dataset_root(spark, folder, "audit"), prefix="audit_")
    return layers.write("audit", "quality_audit", audits.quality_audit(f.all_feeds()))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Day-and-product keys of the sales feed held by more than one row."""
    return audits.duplicate_keys_report(Feeds(spark, folder).unit_sales)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies of equal rank scrapes, numbered 2, 3, ..."""
    return audits.duplicate_rows_report(Feeds(spark, folder).rank_scrapes)


def missing_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank scrapes with a null field or an empty string field."""
    return audits.missing_fields_report(Feeds(spark, folder).rank_scrapes)


def restated_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Day-and-product keys reported with two or more different unit values."""
    return audits.restated_sales_report(Feeds(spark, folder).unit_sales)


def orphan_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of references between feeds that point nowhere."""
    f = Feeds(spark, folder)
    return audits.orphan_keys_report(
        f.unit_sales, f.glance_views, f.price_changes, f.product_metadata, f.asin_lookup, f.rank_scrapes
    )


def missing_scrape_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days inside the scrape period without any scrape."""
    return audits.missing_scrape_days(Feeds(spark, folder).rank_scrapes)


def missing_view_days(spark: SparkSession, folder: str) -> DataFrame:
    """Sales product-days without a page-view row, with their units."""
    f = Feeds(spark, folder)
    return audits.missing_view_days(f.unit_sales, f.glance_views)


# ---- catalogue ----------------------------------------------------------------------

def catalogue_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose catalogue rows disagree, with versions and price range."""
    return catalogue.catalogue_conflicts(Feeds(spark, folder).product_metadata)


def division_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Division labels that differ only by case or surrounding blanks."""
    return catalogue.division_label_variants(Feeds(spark, folder).product_metadata)


def shared_isbn_products(spark: SparkSession, folder: str) -> DataFrame:
    """ISBNs claimed by more than one product."""
    return catalogue.shared_isbn_products(Feeds(spark, folder).product_metadata)


def format_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per format: products and least, greatest and mean list price."""
    return catalogue.format_price_summary(Feeds(spark, folder).product_metadata)


def listing_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Products linked, however indirectly, by a shared ISBN or listing id."""
    f = Feeds(spark, folder)
    return catalogue.listing_identity_groups(f.product_metadata, f.asin_lookup)


def metadata_asin_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-column product dimension, written to the staging layer."""
    f = Feeds(spark, folder)
    layers = Layers(spark, dataset_root(spark, folder, "dimension"), prefix="dimension_")
    return layers.write("staging", "metadata_asin", catalogue.metadata_asin_merge(f.product_metadata, f.asin_lookup))


def sales_model_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales model, written as a table, with conflicting dimension keys reported beside it."""
    f = Feeds(spark, folder)
    layers = Layers(spark, dataset_root(spark, folder, "model"), prefix="model_")
    layers.write("model", "dimension_conflicts", catalogue.dimension_conflicts(f.product_metadata, f.asin_lookup, f.price_changes))
    wide = catalogue.sales_model_wide(f.unit_sales, f.product_metadata, f.asin_lookup, f.price_changes)
    return layers.write("model", "sales_model", wide)


def units_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Total units of the wide sales model by division and month."""
    f = Feeds(spark, folder)
    return catalogue.units_measure(catalogue.sales_model_wide(f.unit_sales, f.product_metadata, f.asin_lookup, f.price_changes))


# ---- merges -------------------------------------------------------------------------

def sales_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the sales feed into the current sales table, a later restatement winning."""
    f = Feeds(spark, folder)
    target = path_join(dataset_root(spark, folder, "merge"), "unit_sales_current")
    return merge.upsert_feed(
        spark, target, f.unit_sales, ["activity_day", "product_id"], schemas.UNIT_SALES, merge.month_partition
    )


def metadata_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Fold catalogue rows into the product dimension, a later row winning."""
    f = Feeds(spark, folder)
    target = path_join(dataset_root(spark, folder, "merge"), "product_dimension")
    return merge.upsert_feed(
        spark, target, f.product_metadata, ["product_id"], schemas.PRODUCT_METADATA, merge.bucket_partition("product_id")
    )


# ---- workbook sheets ----------------------------------------------------------------

def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows (workbook, sheet_name, row_no, cells) of every .xlsx workbook under ``folder``."""
    from .sources.workbooks import read_workbooks

    return read_workbooks(spark, folder)


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of every readable workbook among the landing folder's files (``inbox_files``)."""
    decoded = decode_files(Feeds(spark, folder).inbox_files, "xlsx")
    return decoded.where("problem is null").drop("problem")


def workbook_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing folder's new workbooks into the raw tables; report rows and nulled cells per workbook."""
    return inbox.load_files(spark, Feeds(spark, folder).inbox_files, "xlsx", dataset_root(spark, folder, "inbox"))


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing folder's new CSV feeds into the same raw tables; report rows and nulled cells per file."""
    loaded = inbox.load_files(spark, Feeds(spark, folder).inbox_files, "csv", dataset_root(spark, folder, "inbox"))
    return loaded.withColumnRenamed("workbook", "path")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store units and distinct products for every combination of division, imprint, format and month, and return them."""
    f = Feeds(spark, folder)
    path = path_join(dataset_root(spark, folder, "cube"), "totals")
    cube.write_cube(catalogue.sales_model_wide(f.unit_sales, f.product_metadata, f.asin_lookup, f.price_changes), path)
    return cube.read_cube(spark, path)


def sales_asof_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the latest known rank, category and stock message of its product's listings."""
    f = Feeds(spark, folder)
    return marts.sales_asof_snapshot(f.unit_sales, f.asin_lookup, _clean(f))


def category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Known labels for the scraped category labels that the mapping misses."""
    return labels.category_suggestions(Feeds(spark, folder).rank_scrapes)


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the raw tables and the cleaned ranks up to date with the landing folder's new deliveries; report each delivery."""
    return deliveries.refresh(spark, Feeds(spark, folder).inbox_files, dataset_root(spark, folder, "deliveries"))


def sanitize_sheet_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook sheet's file-safe dataset name, flagging empty and colliding names."""
    return sheets.sheet_names(Feeds(spark, folder).sheet_rows)


def sheet_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split sheet rows into datasets; write one headed CSV folder per dataset and a quarantine."""
    from .plans.sheet_export import write_sheet_datasets

    f = Feeds(spark, folder)
    return write_sheet_datasets(spark, f.sheet_rows, dataset_root(spark, folder, "sheets"))


def typed_rank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sheets typed positionally into the raw rank schema."""
    return sheets.typed_rank_rows(Feeds(spark, folder).sheet_rows)


def typed_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-sales sheets typed positionally into day, product and units."""
    return sheets.typed_sales_rows(Feeds(spark, folder).sheet_rows)


def raw_layer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Type the six feeds out of workbook sheets into raw tables; report rows and nulled cells."""
    f = Feeds(spark, folder)
    return pipeline.load_workbook_layers(spark, f.sheet_rows, dataset_root(spark, folder, "workbooks"))


# ---- whole runs ---------------------------------------------------------------------

def cleaned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the seven cleaned tables as headed CSV folders and count what reads back."""
    f = Feeds(spark, folder)
    root = path_join(dataset_root(spark, folder, "cleaned_export"), "export")
    return pipeline.export_tables(spark, pipeline.staged_tables(f.all_feeds()), root)


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch run: raw, audit, staging and export layers, safely re-runnable."""
    f = Feeds(spark, folder)
    return pipeline.refresh(spark, f.all_feeds(), dataset_root(spark, folder, "refresh"))


def product_day_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's fact table: units, revenue, page views and best rank of every product and day."""
    f = Feeds(spark, folder)
    mart = marts.product_day_mart(
        _current_sales(f), f.glance_views, _clean(f), f.asin_lookup, f.product_metadata, f.price_changes
    )
    return Layers(spark, dataset_root(spark, folder, "mart"), prefix="mart_").write("mart", "product_day", mart)


def stockout_lost_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each product lost on the days it was out of stock, against its mean of the 28 days before."""
    f = Feeds(spark, folder)
    return marts.stockout_lost_units(_clean(f), f.asin_lookup, _current_sales(f))


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The runs of days on which each product's sales kept their level, to date lasting shifts."""
    return shifts.sales_level_shifts(_current_sales(Feeds(spark, folder)))


def rank_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned rank history for lookups by listing or day, and describe its parts."""
    return archive.write_archive(_clean(Feeds(spark, folder)), path_join(dataset_root(spark, folder, "archive"), "ranks"))


def feed_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of columns that identify a row in each feed, but for a few faulty rows."""
    found = [
        (name, ",".join(columns), share)
        for name, feed in Feeds(spark, folder).all_feeds().items()
        for columns, share in minimal_keys(feed)
    ]
    return spark.createDataFrame(found, "table_name string, key_columns string, unique_share double")


def business_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eleven standing reports as tables, from one cleaned rank table; return their row counts."""
    f = Feeds(spark, folder)
    units, products, listings, cleaned = f.unit_sales, f.product_metadata, f.asin_lookup, _clean(f)
    tables = {
        "division_day_sales": reports.division_day_sales(units, products, REPORT_DAY, REPORT_DIVISION),
        "daily_revenue": reports.daily_revenue(units, products),
        "division_day_ranks": reports.division_day_ranks(units, products, listings, cleaned, REPORT_DAY, REPORT_DIVISION),
        "division_totals": reports.division_totals(units, products),
        "top_categories_clean": reports.top_categories(cleaned),
        "top_categories_raw": reports.top_categories(f.rank_scrapes),
        "product_mean_rank": reports.product_mean_rank(products, listings, cleaned),
        "biggest_increase": reports.biggest_increase(units, products),
        "sales_trend": reports.sales_trend(units, products, TREND_ISBN),
        "ranks_above_percentile": reports.ranks_above_percentile(cleaned, listings, units, products),
        "price_change_impact": reports.price_change_impact(f.price_changes, units),
    }
    layers = Layers(spark, dataset_root(spark, folder, "reports"), prefix="business_")
    return pipeline.row_counts({name: layers.write("reports", name, df) for name, df in tables.items()}, "report", "rows")


# ---- streams ------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    target = path_join(dataset_root(spark, folder, "streams"), name)
    checkpoint = path_join(dataset_root(spark, folder, "stream_checkpoints"), name)
    return target, checkpoint


def stream_rank_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest rank scrape files as they arrive into the raw table, dropping re-sent copies."""
    from .streaming import ranks as rank_streams

    target, checkpoint = _stream_paths(spark, folder, "rank_ingest")
    rank_streams.ingest_ranks(spark, path_join(folder, "rank_scrapes.parquet"), target, checkpoint)
    return rank_streams.read_raw(spark, target)


def stream_clean_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the cleaned rank table current as scrape files arrive."""
    from .streaming import ranks as rank_streams

    target, checkpoint = _stream_paths(spark, folder, "rank_clean")
    rank_streams.ingest_ranks(spark, path_join(folder, "rank_scrapes.parquet"), target, checkpoint, clean=True)
    return rank_streams.read_clean(spark, target)


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running snapshot count and floored mean rank per cleaned category from the stream."""
    from .streaming import ranks as rank_streams

    target, checkpoint = _stream_paths(spark, folder, "rank_counts")
    rank_streams.ingest_ranks(spark, path_join(folder, "rank_scrapes.parquet"), target, checkpoint, counts=True)
    return rank_streams.read_category_counts(spark, target)


def stream_hourly_rank_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly best rank per listing, windows closed by an event-time watermark."""
    from .streaming import ranks as rank_streams

    target, checkpoint = _stream_paths(spark, folder, "hourly_windows")
    return rank_streams.hourly_rank_windows(spark, path_join(folder, "rank_scrapes.parquet"), target, checkpoint)


def stream_division_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running units per division as sales files arrive, against the static catalogue."""
    from .streaming import sales as sales_streams

    f = Feeds(spark, folder)
    target, checkpoint = _stream_paths(spark, folder, "division_totals")
    return sales_streams.division_totals_stream(
        spark, path_join(folder, "unit_sales.parquet"), f.product_metadata, target, checkpoint
    )


def stream_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every product's running total and seven-row mean current as sales files arrive, restated days included."""
    from .streaming import sales as sales_streams

    target, checkpoint = _stream_paths(spark, folder, "sales_trend")
    return sales_streams.sales_trend_stream(spark, path_join(folder, "unit_sales.parquet"), target, checkpoint)


def stream_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Split workbook rows into per-sheet datasets as new rows arrive."""
    from .streaming import sheets as sheet_streams

    target, checkpoint = _stream_paths(spark, folder, "sheet_datasets")
    sheet_streams.split_stream(spark, path_join(folder, "sheet_rows.parquet"), target, checkpoint)
    return sheet_streams.read_split(spark, target)


# ---- model --------------------------------------------------------------------------

def units_from_rank_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn daily units from best rank and page views; predict the last quarter."""
    from .plans import model

    f = Feeds(spark, folder)
    return model.fit_and_predict(
        spark, _clean(f), f.asin_lookup, f.unit_sales, f.glance_views, dataset_root(spark, folder, "models")
    )


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every product's daily units for the month after the sales history, saving the model and its errors."""
    from .plans import forecast

    return forecast.fit_and_forecast(spark, Feeds(spark, folder).unit_sales, dataset_root(spark, folder, "forecast"))
