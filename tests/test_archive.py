"""The rank archive returns what was stored, and a listing's or a day's rows lie in few parts."""

from __future__ import annotations

import glob
import math
import os

import pyarrow.parquet as pq

from shelfwise import jobs
from shelfwise.plans import archive
from shelfwise.plans.cleaning import clean_rank_scrapes
from shelfwise.sources.feeds import Feeds

from .compare import multiset
from .conftest import dirty_set, tables_dir
from .rows import frame


def test_lookups_skip_most_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archive, "PART_ROWS", 1_000)  # so that small tables fill several files
    ranks = jobs.clean_rank_scrapes(spark, tables_dir("sf0.01"))
    path = os.path.join(scratch_dir, "ranks")
    parts = archive.write_archive(ranks, path).collect()
    rows = ranks.collect()
    n = len(parts)
    assert sum(p.rows for p in parts) == len(rows) and 16 <= n <= len(rows) / 900
    for value, first, last in (("asin", "first_asin", "last_asin"), ("day", "first_day", "last_day")):
        values = {r.asin if value == "asin" else r.timestamp.date() for r in rows}
        met = sum(sum(p[first] <= v <= p[last] for p in parts) for v in values) / len(values)
        assert met <= 3 * math.sqrt(n), value
    # The parts are the row groups that readers skip by.
    files = glob.glob(os.path.join(path, "*.parquet"))
    groups = [pq.ParquetFile(f).metadata.row_group(i).num_rows for f in files for i in range(pq.ParquetFile(f).num_row_groups)]
    assert len(files) > 1 and sorted(groups) == sorted(p.rows for p in parts)
    some = rows[0]
    listing = [r for r in rows if r.asin == some.asin]
    assert multiset(archive.read_archive(spark, path, asin=some.asin).collect()) == multiset(listing)
    day = some.timestamp.date()
    assert multiset(archive.read_archive(spark, path, day=day).collect()) == multiset(r for r in rows if r.timestamp.date() == day)


def test_stored_ranks_read_back_unchanged(spark, scratch_dir):
    ranks = clean_rank_scrapes(Feeds(spark, tables_dir(dirty_set())).rank_scrapes)
    path = os.path.join(scratch_dir, "ranks")
    for _ in range(2):
        archive.write_archive(ranks, path)
    assert multiset(archive.read_archive(spark, path).collect()) == multiset(ranks.collect())
    assert archive.write_archive(clean_rank_scrapes(frame(spark, "rank_scrapes", [])), path).count() == 0
