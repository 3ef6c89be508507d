"""Queries without a SQL statement, checked against brute-force Python over the same tables."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfwise import jobs

from .compare import multiset
from .conftest import table_sets, tables_dir

FOLDERS = table_sets()


def table(folder, name):
    return pq.read_table(os.path.join(tables_dir(folder), f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_identity_groups_match_union_find(spark, folder):
    meta, lookup = table(folder, "product_metadata"), table(folder, "asin_lookup")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(set)
    for r in meta:
        find(r["product_id"])
        if r["isbn"] is not None:
            by_key[("isbn", r["isbn"])].add(r["product_id"])
    for r in lookup:
        find(r["product_id"])
        by_key[("asin", r["asin"])].add(r["product_id"])
    for members in by_key.values():
        members = sorted(members)
        for m in members[1:]:
            union(members[0], m)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = [(n, min(g), len(g)) for g in groups.values() for n in g]
    got = jobs.listing_identity_groups(spark, tables_dir(folder)).collect()
    assert multiset(got) == multiset(expected)


@pytest.mark.parametrize("order", ["ascending", "descending", "random"])
def test_connected_components_on_long_chains(spark, order):
    """Chains of 1,000 nodes end within a few rounds, in whatever order their nodes are linked."""
    from shelfwise.operators.graph import connected_components

    n = 1000
    chain = {
        "ascending": list(range(n)),
        "descending": [0, *range(n - 1, 0, -1)],
        "random": random.Random(3).sample(range(n), n),
    }[order]
    nodes = spark.range(n + 2).toDF("node")
    edges = spark.createDataFrame([*zip(chain, chain[1:], strict=False), (n + 1, n + 1)], "src long, dst long")
    rounds = []
    got = {r.node: r.component for r in connected_components(nodes, edges, rounds.append).collect()}
    assert got == {i: 0 if i < n else i for i in range(n + 2)}
    assert len(rounds) <= 15


@pytest.mark.parametrize("folder", FOLDERS)
def test_upserts_keep_the_last_row_in_storage_order(spark, folder):
    sales = table(folder, "unit_sales")
    last = {}
    for r in sales:
        last[(r["activity_day"], r["product_id"])] = r["ordered_units"]
    got = jobs.sales_upsert_merge(spark, tables_dir(folder)).collect()
    assert multiset(got) == multiset([(k[0], k[1], v) for k, v in last.items()])
    again = jobs.sales_upsert_merge(spark, tables_dir(folder)).collect()
    assert multiset(again) == multiset(got)
    meta = table(folder, "product_metadata")
    latest = {r["product_id"]: tuple(r.values()) for r in meta}
    assert multiset(jobs.metadata_upsert_merge(spark, tables_dir(folder)).collect()) == multiset(latest.values())


def _safe(name):
    return "".join(c for c in name if c.isalnum() or c == "-")


def _sheets(folder):
    rows = table(folder, "sheet_rows")
    names = defaultdict(set)
    for r in rows:
        names[r["workbook"]].add(r["sheet_name"])
    status = {}
    for wb, sheets in names.items():
        safe = defaultdict(list)
        for s in sheets:
            safe[_safe(s)].append(s)
        for s in sheets:
            status[(wb, s)] = "empty" if _safe(s) == "" else ("collision" if len(safe[_safe(s)]) > 1 else "ok")
    return rows, status


@pytest.mark.parametrize("folder", FOLDERS)
def test_sheet_split_matches_python(spark, folder):
    rows, status = _sheets(folder)
    unique = {(r["workbook"], r["sheet_name"], r["row_no"]): r["cells"] for r in rows}
    headers = {(wb, s): cells for (wb, s, n), cells in unique.items() if n == 0}
    expected = []
    for (wb, s, n), cells in unique.items():
        if n < 1 or status[(wb, s)] != "ok":
            continue
        record = {}
        for i, h in enumerate(headers.get((wb, s), [])):
            if h is not None and h not in record:
                record[h] = cells[i] if i < len(cells) else None
        expected.append((_safe(s), wb, s, n, record))
    got = jobs.sheet_split(spark, tables_dir(folder)).collect()
    assert multiset(got) == multiset(expected)


def _int_cell(text):
    import re
    from decimal import ROUND_HALF_UP, Decimal

    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    value = int(Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return value if -(2**31) <= value < 2**31 else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_sales_rows_match_python(spark, folder):
    import datetime as dt
    import re

    rows, status = _sheets(folder)
    expected = []
    for r in rows:
        if r["row_no"] < 1 or status[(r["workbook"], r["sheet_name"])] != "ok":
            continue
        if _safe(r["sheet_name"]).lower() not in ("sales", "unitsales"):
            continue
        cells = list(r["cells"]) + [None] * 3
        day = None
        if cells[0] is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cells[0]):
            try:
                day = dt.date.fromisoformat(cells[0])
            except ValueError:
                day = None
        pid = _int_cell(cells[1])
        expected.append((r["workbook"], r["sheet_name"], r["row_no"], day, pid, _int_cell(cells[2])))
    got = jobs.typed_sales_rows(spark, tables_dir(folder)).collect()
    assert multiset(got) == multiset(expected)


def test_approximations_are_within_their_bounds(spark):
    folder = tables_dir("sf0.01")
    from shelfwise.plans.cleaning import clean_rank_scrapes
    from shelfwise.sources.feeds import Feeds

    clean = clean_rank_scrapes(Feeds(spark, folder).rank_scrapes).toPandas()
    clean["day"] = clean["timestamp"].dt.date
    clean["month"] = clean["timestamp"].dt.to_period("M").dt.to_timestamp().dt.date

    def within(values, q, got):
        values = sorted(values)
        m = len(values)
        t = math.ceil(q * m)
        first = values.index(got) + 1
        last = m - values[::-1].index(got)
        return first - 0.01 * m <= t <= last + 0.01 * m

    for r in jobs.approx_daily_rank_cutoff(spark, folder).collect():
        ranks = clean.loc[(clean.day == r.activity_day) & clean.sales_rank.notna(), "sales_rank"].astype(int).tolist()
        assert within(ranks, 0.9, r.approx_cutoff)
    for r in jobs.approx_rank_quantiles(spark, folder).collect():
        sel = clean.category.isna() if r.category is None else clean.category == r.category
        ranks = clean.loc[sel & clean.sales_rank.notna(), "sales_rank"].astype(int).tolist()
        assert within(ranks, 0.5, r.p50) and within(ranks, 0.9, r.p90)
    for r in jobs.approx_distinct_listings(spark, folder).collect():
        sel = clean.category.isna() if r.category is None else clean.category == r.category
        exact = clean.loc[sel & (clean.month == r.month), "asin"].nunique()
        assert r.approx_listings >= 1 and abs(r.approx_listings - exact) <= 0.05 * exact


def test_units_model_beats_the_baseline(spark):
    folder = tables_dir("sf0.01")
    predictions = jobs.units_from_rank_model(spark, folder)
    assert predictions.columns == ["product_id", "activity_day", "predicted_units"]
    rows = predictions.collect()
    assert rows and all(r.predicted_units >= 0 for r in rows)
    from shelfwise.sources.layers import dataset_root

    errors = spark.read.parquet(dataset_root(spark, folder, "models") + "/units_from_rank_errors").first()
    assert errors.test_error <= 0.8 * errors.baseline_error


def test_upsert_replaces_only_updated_keys(spark, scratch_dir):
    import datetime as dt

    from shelfwise import schemas
    from shelfwise.plans import merge

    target = os.path.join(scratch_dir, "current_sales")
    first = spark.createDataFrame([(dt.date(2023, 1, 5), 1, 3), (dt.date(2023, 2, 5), 1, 4), (dt.date(2023, 3, 5), 2, 5)], schemas.UNIT_SALES)
    merge.upsert(spark, target, first, ["activity_day", "product_id"], schemas.UNIT_SALES, merge.month_partition, "a")
    # Made-up restatement: February's row changes to null units, a new key arrives in January.
    second = spark.createDataFrame([(dt.date(2023, 2, 5), 1, None), (dt.date(2023, 1, 6), 1, 9)], schemas.UNIT_SALES)
    out = merge.upsert(spark, target, second, ["activity_day", "product_id"], schemas.UNIT_SALES, merge.month_partition, "b").collect()
    assert multiset(out) == multiset(
        [(dt.date(2023, 1, 5), 1, 3), (dt.date(2023, 1, 6), 1, 9), (dt.date(2023, 2, 5), 1, None), (dt.date(2023, 3, 5), 2, 5)]
    )
    again = merge.upsert(spark, target, second, ["activity_day", "product_id"], schemas.UNIT_SALES, merge.month_partition, "b")
    assert multiset(again.collect()) == multiset(out)


def _parse_cell(text, kind):
    import datetime as dt
    import re

    if kind == "string":
        return text
    if text is None:
        return None
    if kind in ("int", "long"):
        value = _int_cell(text)
        return value if kind == "int" or value is None else value
    if kind == "double":
        return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if kind == "timestamp":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    raise AssertionError(kind)


RANK_KINDS = ["timestamp", "int", "string", "string", "string", "int", "string", "double", "int"]
TARGET_KINDS = {
    "sales": (["sales", "unitsales"], ["date", "long", "int"]),
    "glance_views": (["glanceviews"], ["date", "long", "int"]),
    "sales_rank": (["salesrank"], RANK_KINDS),
    "metadata": (["metadata"], ["long", "string", "string", "string", "double", "string", "string", "string"]),
    "price_changes": (["pricechanges"], ["long", "date", "double", "double"]),
    "asin_lookup": (["asinlookup"], ["long", "string"]),
}


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_rank_rows_match_python(spark, folder):
    rows, status = _sheets(folder)
    expected = []
    for r in rows:
        if r["row_no"] < 1 or status[(r["workbook"], r["sheet_name"])] != "ok" or _safe(r["sheet_name"]).lower() != "salesrank":
            continue
        cells = list(r["cells"]) + [None] * 9
        expected.append((r["workbook"], r["row_no"], *[_parse_cell(cells[i], k) for i, k in enumerate(RANK_KINDS)]))
    got = jobs.typed_rank_rows(spark, tables_dir(folder)).collect()
    assert multiset(got) == multiset(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_layer_load_report_matches_python(spark, folder):
    rows, status = _sheets(folder)
    report = defaultdict(lambda: [0, 0])
    for r in rows:
        if r["row_no"] < 1 or status[(r["workbook"], r["sheet_name"])] != "ok":
            continue
        for table, (names, kinds) in TARGET_KINDS.items():
            if _safe(r["sheet_name"]).lower() not in names:
                continue
            entry = report[(table, r["workbook"])]
            entry[0] += 1
            cells = list(r["cells"]) + [None] * len(kinds)
            for i, kind in enumerate(kinds):
                cell = cells[i]
                if kind != "string" and cell not in (None, "") and _parse_cell(cell, kind) is None:
                    entry[1] += 1
    expected = [(t, wb, n, bad) for (t, wb), (n, bad) in report.items()]
    got = jobs.raw_layer_load(spark, tables_dir(folder)).collect()
    assert multiset(got) == multiset(expected)


def test_sheet_datasets_are_written_as_headed_csv(spark):
    import csv
    import glob

    from shelfwise.sources.layers import dataset_root

    folder = tables_dir("sf0.001")
    split = jobs.sheet_split(spark, folder).collect()
    root = dataset_root(spark, folder, "sheets").replace("file:", "")
    for dataset in {r.dataset for r in split}:
        files = glob.glob(os.path.join(root, "datasets", dataset, "*.csv"))
        written = []
        for path in files:
            with open(path, newline="", encoding="utf-8") as fh:
                reader = csv.reader(fh)
                header = next(reader, None)
                written += [dict(zip(header, row)) for row in reader]
        expected = [r.record for r in split if r.dataset == dataset]
        assert len(written) == len(expected)
        first_header = [k for k in expected[0]]
        assert all(k in header for k in first_header)
