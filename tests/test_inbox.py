"""Landing files: CSV records, damaged files, and deliveries that add up to the same raw tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from shelfwise import jobs, schemas
from shelfwise.plans import inbox
from shelfwise.sources.inbox import decode_files

from .compare import multiset
from .conftest import dirty_set, tables_dir
from .test_workbooks import build

# Made-up feeds: quoted commas, quotes and line breaks, a missing last cell, stray text.
SALES = b"day,product,units\n2023-02-01,7,185.0\n2023-02-02,8\n2023-02-03,x,-\n"
LOOKUP = 'id,asin\n7,"B,""1""\né"\n8,\n'.encode()


def test_deliveries_add_up_and_damaged_files_stay_out(spark, scratch_dir):
    build(os.path.join(scratch_dir, "book.xlsx"))
    with open(os.path.join(scratch_dir, "book.xlsx"), "rb") as fh:
        book = fh.read()
    files = [
        ("a/sales.csv", SALES), ("a/sales.csv", SALES), ("a/Asin Lookup.CSV", LOOKUP), ("a/sales2.csv", SALES),
        ("b/sales.csv", b"a,b\n\xff,1\n"), ("b/metadata.csv", b"only,a,header\n"),
        ("c/book.xlsx", book), ("c/cut.xlsx", book[: len(book) // 2]),
    ]
    frame = lambda rows: spark.createDataFrame(rows, schemas.INBOX_FILES)
    at_once, in_parts = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "many")
    for kind in ("csv", "xlsx"):
        whole = multiset(inbox.load_files(spark, frame(files), kind, at_once).collect())
        for part in (files[:1], files[:5], files, files):
            report = multiset(inbox.load_files(spark, frame(part), kind, in_parts).collect())
        assert report == whole
    for table in schemas.LAYER_TABLES:
        assert multiset(inbox.read_raw(spark, at_once, table).collect()) == multiset(inbox.read_raw(spark, in_parts, table).collect())
    assert multiset(inbox.read_raw(spark, at_once, "asin_lookup").collect()) == multiset([(7, 'B,"1"\né'), (8, "")])
    day = lambda n: dt.date(2023, 2, n)
    from_book = [(day(15), 500000, 185), (day(16), None, None), (None, None, None)]
    from_csv = [(day(1), 7, 185), (day(2), 8, None), (day(3), None, None)]
    assert multiset(inbox.read_raw(spark, at_once, "sales").collect()) == multiset(from_book + from_csv)
    aside = {r.workbook for r in spark.read.parquet(os.path.join(at_once, "quarantine")).collect()}
    assert aside == {"a/sales2.csv", "b/sales.csv", "c/cut.xlsx"}


def test_csv_report_counts_every_record(spark):
    folder = tables_dir(dirty_set())
    files = {r.path: bytes(r.content) for r in spark.read.parquet(os.path.join(folder, "inbox_files.parquet")).collect()}
    records = {}
    for path, content in files.items():
        if path.endswith(".csv"):
            count = len(list(csv.reader(io.StringIO(content.decode(), newline="")))) - 1
            records |= {path: count} if count > 0 else {}
    for _ in range(2):
        assert {r.path: r.rows_loaded for r in jobs.csv_load(spark, folder).collect()} == records


def test_workbook_load_reports_what_the_sheets_hold(spark):
    folder = tables_dir(dirty_set())
    report = jobs.workbook_load(spark, folder).collect()
    assert report and len({(r.target_table, r.workbook) for r in report}) == len(report)
    problems = decode_files(jobs.Feeds(spark, folder).inbox_files, "xlsx").where("problem is not null")
    assert not {r.workbook for r in problems.collect()} & {r.workbook for r in report}
