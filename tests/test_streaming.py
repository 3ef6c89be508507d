"""Streams fed in several files, in shuffled order with copies across files, end equal to the batch jobs."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.plans import cleaning
from shelfwise.sources.feeds import Feeds
from shelfwise.streaming import ranks as rank_streams
from shelfwise.streaming import sales as sales_streams
from shelfwise.streaming import sheets as sheet_streams
from shelfwise.plans.sheets import sheet_split

from .compare import multiset
from .conftest import dirty_set, tables_dir


def split_into_files(source: str, folder: str, parts: int, seed: int = 3) -> list[str]:
    """Write the table at ``source`` as ``parts`` files of shuffled rows, re-sending some rows in a later file."""
    table = pq.read_table(source)
    rows = list(range(table.num_rows))
    rnd = random.Random(seed)
    rnd.shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    chunks[-1] = chunks[-1] + chunks[0][:25]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(chunk, type=pa.int64())), path)
        paths.append(path)
    return paths


def test_stored_batch_is_cleaned_without_a_shuffle(spark, scratch_dir, capsys):
    folder = tables_dir("sf0.001")
    target, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    rank_streams.ingest_ranks(spark, os.path.join(folder, "rank_scrapes.parquet"), target, checkpoint, clean=True)
    cleaned = rank_streams.cleaned_batch(spark, os.path.join(target, "raw"), 0)
    cleaned.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan
    expected = cleaning.clean_rank_scrapes(Feeds(spark, folder).rank_scrapes).collect()
    assert multiset(cleaned.select(*cleaning.CLEAN_COLUMNS).collect()) == multiset(expected)


def test_sheet_stream_matches_batch_split(spark, scratch_dir):
    folder = tables_dir(dirty_set())
    source = os.path.join(scratch_dir, "sheets")
    split_into_files(os.path.join(folder, "sheet_rows.parquet"), source, 3)
    target, checkpoint = os.path.join(scratch_dir, "split"), os.path.join(scratch_dir, "ck")
    sheet_streams.split_stream(spark, source, target, checkpoint, files_per_batch=1)
    expected = sheet_split(Feeds(spark, folder).sheet_rows).collect()
    assert multiset(sheet_streams.read_split(spark, target).collect()) == multiset(expected)


def test_hourly_windows_drop_rows_behind_the_watermark(spark, scratch_dir):
    import datetime as dt

    from shelfwise import schemas

    source = os.path.join(scratch_dir, "scrapes")
    os.makedirs(source)
    first = [(dt.datetime(2023, 5, 1, 10, 5), 7, "B1"), (dt.datetime(2023, 5, 1, 10, 50), 3, "B1"), (dt.datetime(2023, 5, 1, 15, 0), 9, "B1")]
    later = [(dt.datetime(2023, 5, 1, 15, 20), 5, "B1")]
    late = [(dt.datetime(2023, 5, 1, 10, 30), 1, "B1"), (dt.datetime(2023, 5, 1, 15, 10), 2, "B1")]
    # Spark judges lateness by the watermark of the batch before, so the late
    # file comes two batches after the one that moved the watermark past 11:00.
    for i, rows in enumerate([first, later, late]):
        full = [(t, r, a, "Fiction", "UK", 100, "In stock", 4.0, 1) for t, r, a in rows]
        path = os.path.join(source, f"part-{i}.parquet")
        names = [f.name for f in schemas.RANK_SCRAPES.fields]
        kinds = [pa.timestamp("us"), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.float64(), pa.int32()]
        arrow_schema = pa.schema(list(zip(names, kinds)))
        pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in full], schema=arrow_schema), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    out = rank_streams.hourly_rank_windows(
        spark, source, os.path.join(scratch_dir, "w"), os.path.join(scratch_dir, "ck"), lateness="1 hour", files_per_batch=1
    )
    got = {(r.window_start.hour, r.best_rank) for r in out.collect()}
    # The 10:00 window closed when 15:00 arrived, so the late 10:30 rank 1 is dropped.
    assert (10, 3) in got and (10, 1) not in got


def test_sales_trend_stream_matches_the_stored_order(spark, scratch_dir):
    from shelfwise.plans.merge import last_per_key, with_storage_order
    from shelfwise.plans.sales import sales_trend_all

    source = os.path.join(scratch_dir, "sales")
    paths = split_into_files(os.path.join(tables_dir(dirty_set()), "unit_sales.parquet"), source, 4)
    # The files arrive in another order than their names, the second one only after a stop.
    for place, i in enumerate([2, 0, 3, 1]):
        os.utime(paths[i], (1_700_000_000 + place * 100, 1_700_000_000 + place * 100))
    held_back = os.path.join(scratch_dir, "later.parquet")
    os.rename(paths[1], held_back)
    target, checkpoint = os.path.join(scratch_dir, "trend"), os.path.join(scratch_dir, "ck")

    def expected():
        return sales_trend_all(last_per_key(with_storage_order(spark.read.parquet(source)), ["activity_day", "product_id"]))

    columns = ["product_id", "activity_day", "ordered_units", "running_total", "mean_sales"]
    for step in range(3):
        got = sales_streams.sales_trend_stream(spark, source, target, checkpoint, files_per_batch=1)
        assert got.columns == columns
        assert multiset(got.collect()) == multiset(expected().select(columns).collect())
        if step == 0:
            os.rename(held_back, paths[1])
        elif step == 1:  # a copy whose name comes first, so that all its rows are restated already
            shutil.copy(paths[0], os.path.join(source, "a.parquet"))
