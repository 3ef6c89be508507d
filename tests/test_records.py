"""Huge CSV files: records are the same wherever a file is divided, and faulty ones are found by line."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from shelfwise.plans.dumps import load_dumps, read_dump
from shelfwise.sources.records import read_records

from .compare import multiset

# Made-up records with quotes, line breaks and commas in many places.
FIELDS = ["", "a", "185.0", 'a "quoted" word', "two\nlines", "\n", '"', '",\n"', "x,y", "é🙂", "line\n\n\nbreaks " * 3]


def expected(text: str) -> list[tuple[int, tuple[str, ...]]]:
    """(line, cells) of each record, read from start to end."""
    stream = io.StringIO(text, newline="\n")
    reader, found, line = csv.reader(stream), [], 1
    for cells in reader:
        found += [(line, tuple(cells))] if cells else []
        line = reader.line_num + 1
    return found


def write(path: str, rows: list[list[str]]) -> str:
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator="\n").writerows(rows)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(out.getvalue())
    return out.getvalue()


@pytest.mark.parametrize("chunk", [1, 7, 64, 2**20])
def test_records_do_not_depend_on_where_a_file_is_divided(spark, scratch_dir, chunk):
    rng = random.Random(chunk)
    rows = [rng.choices(FIELDS, k=rng.randint(2, 4)) for _ in range(12 if chunk == 1 else 60)]
    texts = [write(os.path.join(scratch_dir, f"{n}.csv"), part) for n, part in enumerate((rows, rows[::-1], [["only", "one"]]))]
    found = read_records(spark, scratch_dir, chunk).collect()
    for n, text in enumerate(texts):
        own = [(r.line, tuple(r.cells)) for r in found if r.path.endswith(f"/{n}.csv")]
        assert sorted(own) == expected(text)


def test_one_file_is_read_by_many_tasks(spark, scratch_dir):
    write(os.path.join(scratch_dir, "big.csv"), [["a\nb", str(n)] for n in range(5_000)])
    tasks = read_records(spark, scratch_dir, 4_000).selectExpr("spark_partition_id() as task").distinct().count()
    assert tasks > 5


def test_faulty_records_are_reported_and_loaded(spark, scratch_dir):
    file, root = os.path.join(scratch_dir, "lookup.csv"), os.path.join(scratch_dir, "out")
    write(file, [["id", "asin"], ["7", "two\nlines"], ["x", "B1"], ["8"], ["9", "B2", "more"], ["1\n", "B3"], ["", ""]])
    for _ in range(2):
        report = load_dumps(spark, {"asin_lookup": file}, root, 16).collect()
        assert sorted(map(tuple, report)) == [("asin_lookup", 4, 2, 1), ("asin_lookup", 5, 1, 0), ("asin_lookup", 6, 3, 0), ("asin_lookup", 7, 2, 1)]
    rows = [(7, "two\nlines"), (None, "B1"), (8, None), (9, "B2"), (None, "B3"), (None, "")]
    assert multiset(read_dump(spark, root, "asin_lookup").collect()) == multiset(rows)
    texts = {r.line: r.record for r in spark.read.parquet(os.path.join(root, "faulty")).collect()}
    assert texts == {4: "x,B1", 5: "8", 6: "9,B2,more", 7: '"1\n",B3'}


def test_an_empty_file_has_no_records(spark, scratch_dir):
    open(os.path.join(scratch_dir, "none.csv"), "w").close()
    assert read_records(spark, scratch_dir).count() == 0
