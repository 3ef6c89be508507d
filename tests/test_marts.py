"""The written business reports equal the single ones, and the forecast beats repeating the last day."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from shelfwise import jobs
from shelfwise.plans.cleaning import clean_rank_scrapes
from shelfwise.plans.cube import slice_totals

from .conftest import dirty_set, tables_dir
from .rows import d, frame


def test_written_reports_hold_what_the_single_reports_return(spark):
    folder = tables_dir(dirty_set())
    for _ in range(2):
        counts = {r.report: r.rows for r in jobs.business_reports(spark, folder).collect()}
    assert len(counts) == 11
    assert counts == {name: getattr(jobs, name)(spark, folder).count() for name in counts}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_is_no_worse_than_the_last_day_repeated(spark, folder):
    rows = jobs.sales_forecast(spark, tables_dir(folder)).collect()
    assert len({(r.product_id, r.activity_day) for r in rows}) == len(rows) == 31 * len({r.product_id for r in rows})
    assert all(r.forecast_units >= 0 for r in rows)
    errors = spark.read.parquet(os.path.join(jobs.dataset_root(spark, tables_dir(folder), "forecast"), "errors")).first()
    print(folder, errors)
    assert errors.forecast_error <= errors.repeat_last_error


def test_rises_of_products_without_an_isbn_run_over_days(spark):
    # Made-up products 1 to 40 without an ISBN: the largest rise is from one day's last row to the next day's first.
    products = frame(spark, "product_metadata", [(n, None, "t", "a", 1.0, "p", "d", "i") for n in range(1, 41)])
    sold = [(d(day), n, 100 if (day, n) == (3, 1) else n % 3) for day in (1, 2, 3) for n in range(1, 41)]
    best = jobs.reports.biggest_increase(frame(spark, "unit_sales", sold), products).collect()
    assert [tuple(r) for r in best] == [(d(3), None, 99)]


def test_stored_totals_answer_any_slice(spark):
    folder = tables_dir(dirty_set())
    cube_rows = jobs.sales_cube(spark, folder).collect()
    keys = [(r.grouped_by, r.division, r.imprint, r.format, r.month) for r in cube_rows]
    assert len(set(keys)) == len(keys) and len({r.grouped_by for r in cube_rows}) == 16
    sales = [r for r in jobs.sales_model_wide(spark, folder).collect()]
    units = sum(r.ordered_units or 0 for r in sales)
    for level in {r.grouped_by for r in cube_rows}:
        assert sum(r.total_units or 0 for r in cube_rows if r.grouped_by == level) == units
    path = os.path.join(jobs.dataset_root(spark, folder, "cube"), "totals")
    months = [dt.date(2023, m, 1) for m in (2, 3, 7)]
    wanted = {"month": months, "division": ["Harbour Lane", None]}
    got = {r.format: (r.total_units, r.products) for r in slice_totals(spark, path, ["format"], wanted).collect()}
    groups = defaultdict(list)
    for r in sales:
        if r.activity_day.replace(day=1) in months and r.division in ("Harbour Lane", None):
            groups[r.format].append(r)
    assert got.keys() == groups.keys() and len(groups) > 2
    for name, rows in groups.items():
        assert got[name][0] == sum(r.ordered_units or 0 for r in rows)
        assert got[name][1] == pytest.approx(len({r.product_id for r in rows}), rel=0.05)
