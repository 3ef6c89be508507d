"""Examples are dealt to training tasks in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import parts
from shelfwise.operators.parts import in_small_parts
from shelfwise.plans.cleaning import drop_copies
from shelfwise.plans.merge import last_per_key

from .rows import d, frame, rank_row, ts


def test_no_part_holds_many_more_rows_than_asked(spark):
    examples = spark.range(0, 10_000, numPartitions=1)
    dealt = in_small_parts(examples, 10_000, part_rows=500)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 600


def test_few_examples_stay_as_they_are(spark):
    examples = spark.range(100)
    assert in_small_parts(examples, 100, part_rows=100) is examples


def test_copies_are_dropped_in_parts_that_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(parts, "GROUPED_ROWS", 100)
    scrapes = frame(spark, "rank_scrapes", [rank_row(ts(1), rank, asin=f"B{rank}") for rank in range(4_000)] * 2)
    unique = drop_copies(scrapes)
    sizes = [r["count"] for r in unique.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4_000 and max(sizes) <= 150


def test_restatements_are_resolved_in_parts_that_do_not_grow_with_the_feed(spark, monkeypatch):
    monkeypatch.setattr(parts, "GROUPED_ROWS", 100)
    rows = [(d(1), product, units) for units in (1, 2) for product in range(4_000)]
    sales = frame(spark, "unit_sales", rows).withColumn("_row", F.col("ordered_units"))
    latest = last_per_key(sales, ["activity_day", "product_id"], order=["_row"])
    assert {r.ordered_units for r in latest.collect()} == {2}
    sizes = [r["count"] for r in latest.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4_000 and max(sizes) <= 150
