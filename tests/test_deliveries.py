"""Deliveries taken in one by one, all at once or again leave the same tables, and read only the days they touch."""

from __future__ import annotations

import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.plans import deliveries
from shelfwise.plans.cleaning import clean_rank_scrapes
from shelfwise.plans.sheets import routed_rows, type_cells
from shelfwise.sources.feeds import Feeds
from shelfwise.sources.inbox import decode_files

from .compare import multiset
from .conftest import dirty_set, tables_dir

# Made-up rank scrapes: a copy, a row that differs only by a period, and one without a category.
HEAD = "timestamp,sales_rank,asin,category,region,pages,stockmessage,avg_review_score,no_reviews\n"
ROW = "2023-02-{:02} 10:00:00,{}.0,B1,{},UK,300.0,{},4.5,10.0\n"


def frame(spark, files):
    return spark.createDataFrame([(p, t.encode()) for p, t in files], schemas.INBOX_FILES)


def test_each_delivery_adds_its_new_rows(spark, scratch_dir):
    first = HEAD + ROW.format(1, 5, "Fiction (Books)", "In stock") + ROW.format(1, 5, "Fiction (Books)", "In stock.") + ROW.format(2, 6, "", "x")
    second = HEAD + ROW.format(1, 5, "Fiction (Books)", "In stock") + ROW.format(3, 7, "Tarot", "In stock") * 2
    files = frame(spark, [("in/2023/w1/salesrank.csv", first), ("in/2023/w2/salesrank.csv", second), ("salesrank.csv", first), ("in/2023/w2/other.csv", second)])
    expected = [("", 3, 3, 2), ("in/2023/w1", 3, 0, 2), ("in/2023/w2", 3, 1, 3)]
    for _ in range(2):
        report = deliveries.refresh(spark, files, scratch_dir).orderBy("delivery").collect()
        assert [(r.delivery, r.rows_loaded, r.rows_new, r.rows_current) for r in report] == expected
    assert [r.stock_message for r in deliveries.current_table(spark, scratch_dir, "sales_rank").collect()] == ["In stock"] * 3
    aside = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert [r.workbook for r in aside.collect()] == ["in/2023/w2/other.csv"]


def test_deliveries_one_by_one_match_all_at_once(spark, scratch_dir):
    files = Feeds(spark, tables_dir(dirty_set())).inbox_files
    at_once, in_turn = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "many")
    report = multiset(deliveries.refresh(spark, files, at_once).collect())
    names = sorted(r[0] for r in files.select(deliveries.delivery_of(F.col("path"))).distinct().collect())
    for upto in (names[2], names[-3], names[-1]):
        last = deliveries.refresh(spark, files.where(deliveries.delivery_of(F.col("path")) <= upto), in_turn)
    assert multiset(last.collect()) == report
    decoded = decode_files(files, "csv").unionByName(decode_files(files, "xlsx")).where("problem is null").drop("problem")
    routed = routed_rows(decoded).cache()
    seen, expected = defaultdict(set), []
    for table, schema in schemas.LAYER_TABLES.items():
        raw = type_cells(routed.where(F.col("target_table") == table), schema)
        whole = clean_rank_scrapes(raw) if table == "sales_rank" else raw.dropDuplicates()
        rows = multiset(whole.collect())
        assert rows == multiset(deliveries.current_table(spark, at_once, table).collect())
        assert rows == multiset(deliveries.current_table(spark, in_turn, table).collect())
        by_delivery = defaultdict(list)
        for r in type_cells(routed.where(F.col("target_table") == table), schema, keep=["workbook"]).collect():
            by_delivery["/".join(r[0].split("/")[:3])].append(str(r[1:]))
        for name in sorted(by_delivery):
            new = set(by_delivery[name]) - seen[table]
            seen[table] |= new
            expected.append((name, table, len(by_delivery[name]), len(new)))
    assert sorted((r[:4] for r in report)) == sorted(expected)


def test_other_days_are_not_read(spark, scratch_dir):
    for day in (1, 2, 3):
        deliveries.refresh(spark, frame(spark, [(f"a/b/{day}/salesrank.csv", HEAD + ROW.format(day, 1, "Tarot", "x"))]), scratch_dir)
    known = deliveries.known_hashes(spark, scratch_dir, "sales_rank", ["2023-02-02"])
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part", plan) and re.search(r"ReadSchema: struct<row_hash:bigint,row_hash_2:bigint>", plan)
    assert known.count() == 1
