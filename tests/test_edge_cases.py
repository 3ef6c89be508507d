"""Hand-built edge cases of cleaning and the reports."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from shelfwise.plans import audits, cleaning, sales

from .rows import d, frame, rank_row, ts


def test_copies_and_trailing_periods(spark):
    rows = [rank_row(ts(1), 5, stock="In stock.")] * 3 + [rank_row(ts(1), 5, stock="In stock")]
    raw = frame(spark, "rank_scrapes", rows)
    surplus = audits.duplicate_rows_report(raw).collect()
    assert sorted(r.row_num for r in surplus) == [2, 3]
    cleaned = cleaning.clean_rank_scrapes(raw).collect()
    assert len(cleaned) == 2 and {r.stock_message for r in cleaned} == {"In stock"}
    assert len(cleaned) + len(surplus) == raw.count()


def test_copies_are_not_sought_before_the_shuffle(spark, capsys):
    scrapes = frame(spark, "rank_scrapes", [rank_row(ts(1), 5), rank_row(ts(1), 5), rank_row(ts(2), 5)])
    for found, rows in ((cleaning.drop_copies(scrapes), 2), (audits.duplicate_rows_report(scrapes), 1)):
        assert found.count() == rows
        capsys.readouterr()
        found.explain()
        assert "Aggregate" not in capsys.readouterr().out.split("Exchange hashpartitioning")[-1]


def test_blank_and_unknown_categories(spark):
    rows = [
        rank_row(ts(1), 1, category=None),
        rank_row(ts(2), 2, category=""),
        rank_row(ts(3), 3, category="Unlisted Topic"),
        rank_row(ts(4), 4, category="Home & Garden (Books)", stock="..."),
    ]
    cleaned = cleaning.clean_rank_scrapes(frame(spark, "rank_scrapes", rows)).orderBy("sales_rank").collect()
    assert [(r.sales_rank, r.category, r.stock_message) for r in cleaned] == [
        (3, None, "In stock"),
        (4, "Lifestyle/Family", "Unknown"),
    ]
    filled = cleaning.fill_category_from_listing(cleaning.drop_copies(frame(spark, "rank_scrapes", rows))).orderBy("sales_rank").collect()
    assert [r.sales_rank for r in filled] == [1, 2, 3, 4]
    # Both labels occur once; the smaller one in binary order fills the blanks.
    assert filled[0].category == "Lifestyle/Family"


def _catalogue(spark, isbns):
    return frame(spark, "product_metadata", [(pid, isbn, f"T{pid}", "A", 10.0, "Paperback", "North", "Imp") for pid, isbn in isbns])


def test_effective_price_follows_changes(spark):
    catalogue = _catalogue(spark, [(1, "A")])
    changes = frame(spark, "price_changes", [(1, d(10), 10.0, 8.0), (1, d(10), 10.0, 8.0)])
    units = frame(spark, "unit_sales", [(d(10), 1, 2), (d(11), 1, 2)])
    got = sorted((r.activity_day, r.price, r.revenue) for r in sales.effective_price_revenue(units, catalogue, changes).collect())
    assert got == [(d(10), 10.0, 20.0), (d(11), 8.0, 16.0)]


def test_restatements_and_keys(spark):
    units = frame(spark, "unit_sales", [(d(1), 1, 3), (d(1), 1, 3), (d(2), 1, 3), (d(2), 1, None), (d(3), 1, 1)])
    assert sorted((r.activity_day, r.row_count) for r in audits.duplicate_keys_report(units).collect()) == [(d(1), 2), (d(2), 2)]
    restated = audits.restated_sales_report(units).collect()
    assert [(r.activity_day, r.versions, r.min_units, r.max_units) for r in restated] == [(d(2), 2, 3, 3)]


def test_measure_slices_the_model(spark):
    from shelfwise.plans.catalogue import measure, sales_model_wide

    units = frame(spark, "unit_sales", [(d(1), 1, 3), (d(2), 1, None), (d(1), 2, 4), (d(1), 9, 5)])
    catalogue = frame(spark, "product_metadata", [(1, "A", "T", "A", 1.0, "P", "North", "I"), (2, "B", "T", "A", 1.0, "P", "South", "I")])
    model = sales_model_wide(units, catalogue, frame(spark, "asin_lookup", []), frame(spark, "price_changes", []))
    assert measure(model).collect()[0].total_units == 12
    by_division = {r.division: r.total_units for r in measure(model, by=["division"]).collect()}
    assert by_division == {"North": 3, "South": 4, None: 5}
    assert measure(model, where=F.col("division") == "North").collect()[0].total_units == 3
