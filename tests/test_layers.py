"""CSV export round trips, layered batch runs that re-run to the same tables, and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import jobs, schemas
from shelfwise.sources.csv import export_csv, read_csv
from shelfwise.sources.layers import Layers, input_identity

from .compare import multiset
from .conftest import dirty_set, tables_dir


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up catalogue rows with commas, quotes, accents, blanks, empty text and nulls.
    rows = [
        (1, "978", ' Tale, "the" Second ', "Émile Ørsted", 20.0, "", "Harbour Lane ", None),
        (2, None, "Line one", None, None, "Paperback", "  ", "Quill"),
        (3, "X1", "", "A", 1e-5, None, "North", "Ïmprint, Ltd"),
    ]
    df = spark.createDataFrame(rows, schemas.PRODUCT_METADATA)
    path = os.path.join(scratch_dir, "meta")
    export_csv(df, path)
    assert multiset(read_csv(spark, path, schemas.PRODUCT_METADATA).collect()) == multiset(rows)
    ranks = spark.createDataFrame(
        [(dt.datetime(2023, 2, 3, 4, 5, 6), 1, "B1", "Fiction", 10, "In stock", 4.5, 3)], schemas.SALES_RANK
    )
    export_csv(ranks, os.path.join(scratch_dir, "ranks"))
    text = "".join(open(os.path.join(scratch_dir, "ranks", f)).read() for f in os.listdir(os.path.join(scratch_dir, "ranks")) if f.endswith(".csv"))
    assert "2023-02-03 04:05:06" in text


def test_cleaned_export_counts_what_reads_back(spark):
    got = {r.table_name: r.rows_written for r in jobs.cleaned_export(spark, tables_dir(dirty_set())).collect()}
    assert len(got) == 7 and got["sales_rank"] == jobs.clean_rank_scrapes(spark, tables_dir(dirty_set())).count()


def test_end_to_end_refresh_is_repeatable(spark):
    folder = tables_dir(dirty_set())
    first = multiset(jobs.end_to_end_refresh(spark, folder).collect())
    second = multiset(jobs.end_to_end_refresh(spark, folder).collect())
    assert first == second
    raw = jobs.Layers(spark, jobs.dataset_root(spark, folder, "refresh")).read("raw", "rank_scrapes")
    assert multiset(raw.collect()) == multiset(spark.read.parquet(os.path.join(folder, "rank_scrapes.parquet")).collect())


def test_raw_layer_load_reports_every_loaded_row(spark):
    report = jobs.raw_layer_load(spark, tables_dir("sf0.001")).collect()
    loaded = {r.target_table: 0 for r in report}
    for r in report:
        loaded[r.target_table] += r.rows_loaded
    assert jobs.typed_sales_rows(spark, tables_dir("sf0.001")).count() == loaded["sales"]
    assert jobs.typed_rank_rows(spark, tables_dir("sf0.001")).count() == loaded["sales_rank"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["division_totals", "ranks_above_percentile", "product_mean_rank", "biggest_increase", "rank_cutoff_by_day", "same_day_ranks"],
)
def test_reports_have_no_cartesian_product_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.division_day_sales(spark, tables_dir("sf0.001")))
    assert "EqualTo(activity_day,2023-06-15)" in plan
    assert "EqualTo(division,Harbour Lane)" in plan
    totals = _plan(jobs.division_totals(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,division:string>" in totals
    assert "ReadSchema: struct<product_id:bigint,ordered_units:int>" in totals


def test_csv_blanks_can_load_as_zero(spark, scratch_dir):
    rows = [(dt.date(2023, 2, 1), 7, None), (None, None, 3)]
    df = spark.createDataFrame(rows, schemas.UNIT_SALES)
    path = os.path.join(scratch_dir, "sales")
    export_csv(df, path)
    assert multiset(read_csv(spark, path, schemas.UNIT_SALES).collect()) == multiset(rows)
    zero = read_csv(spark, path, schemas.UNIT_SALES, blanks="zero").collect()
    assert multiset(zero) == multiset([(dt.date(2023, 2, 1), 7, 0), (None, 0, 3)])


def test_declared_tables_start_empty(spark, scratch_dir):
    from shelfwise.sources.layers import Layers, input_identity

    layers = Layers(spark, os.path.join(scratch_dir, "wh"), prefix="declared_")
    layers.create_table("raw", "glance_views", schemas.GLANCE_VIEWS)
    table = spark.table("declared_raw.glance_views")
    assert table.count() == 0 and table.schema == schemas.GLANCE_VIEWS


def test_csv_columns_load_by_position(scratch_dir, spark):
    # Made-up export whose header names differ from the schema's and whose integers are written as floats.
    path = os.path.join(scratch_dir, "glance")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("day,product,views\n2023-02-01,500000.0,185.0\n2023-02-02,,abc\n")
    rows = read_csv(spark, path, schemas.GLANCE_VIEWS).collect()
    assert multiset(rows) == multiset([(dt.date(2023, 2, 1), 500000, 185), (dt.date(2023, 2, 2), None, None)])


def test_copy_check_of_pruned_scrapes_spreads_over_all_columns(spark):
    # The busiest listing must not land whole in one task: the copy check has
    # to shuffle on all nine columns, not reuse a shuffle by listing.
    df = jobs.division_day_ranks(spark, tables_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "hashpartitioning(timestamp" in plan


def test_layers_follow_new_input_and_the_catalog_follows_the_root(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    one, two = (Layers(spark, os.path.join(scratch_dir, name), prefix="renewed_") for name in ("one", "two"))
    for total in (5, 5, 9):
        if not os.path.isdir(folder) or spark.read.parquet(folder).count() != total:
            have = spark.read.parquet(folder).count() if os.path.isdir(folder) else 0
            spark.range(have, total).write.mode("append").parquet(folder)
        assert one.write_once("raw", "ids", spark.read.parquet(folder)).count() == total
        assert spark.table("renewed_raw.ids").count() == total
    two.write_once("raw", "ids", spark.range(3).repartition(1))
    assert spark.table("renewed_raw.ids").count() == 3
    one.write_once("raw", "ids", spark.read.parquet(folder))
    assert spark.table("renewed_raw.ids").count() == 9


def test_a_merge_stopped_before_its_swap_loses_no_row(spark, scratch_dir, monkeypatch):
    from shelfwise.plans import merge

    target, fields = os.path.join(scratch_dir, "table"), T.StructType().add("k", "long").add("v", "long")
    put = lambda rows, name: merge.upsert(spark, target, spark.createDataFrame(rows, fields), ["k"], fields, lambda df: F.col("k") % 2, name)
    put([(1, 1), (2, 1), (3, 1)], "first")
    with monkeypatch.context() as stopped:
        stopped.setattr(merge, "write_marker", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            put([(3, 2), (5, 2)], "second")
    assert sorted(map(tuple, put([(2, 3)], "third").collect())) == [(1, 1), (2, 3), (3, 2), (5, 2)]


def test_sheets_export_their_values_in_header_order_also_without_data_rows(spark, scratch_dir):
    from shelfwise.plans.sheet_export import write_sheet_datasets

    # Made-up sheets: one with data, one with a header only.
    rows = [
        ("w.xlsx", "Unit Sales", 0, ["units", "day"]), ("w.xlsx", "Unit Sales", 1, ["7", 'a "b", c']),
        ("w.xlsx", "Unit Sales", 2, ["8"]), ("w.xlsx", "Empty", 0, ["z", "a"]),
    ]
    write_sheet_datasets(spark, spark.createDataFrame(rows, schemas.SHEET_ROWS), scratch_dir)

    def exported(name):
        folder = os.path.join(scratch_dir, "datasets", name)
        return "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))

    assert exported("UnitSales") == 'units,day\n7,"a ""b"", c"\n8,\n'
    assert exported("Empty") == "z,a\n"


def test_input_identity_follows_the_files_also_below_odd_folder_names(spark, scratch_dir):
    path = f"{scratch_dir}/a folder+100%"
    spark.range(3).write.parquet(path)
    before = input_identity(spark, spark.read.parquet(path))
    assert before == input_identity(spark, spark.read.parquet(path))
    spark.range(3).write.mode("append").parquet(path)
    assert before != input_identity(spark, spark.read.parquet(path))
