"""Keys found by sketches and exact counts are those that trying every set of columns finds."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from shelfwise import jobs
from shelfwise.sources.feeds import Feeds

from .conftest import dirty_set, tables_dir


def keys_by_trying(columns, rows, percent=99, most=3):
    rows = set(rows)
    keys = {}
    for size in range(1, most + 1) if rows else ():
        for places in combinations(range(len(columns)), size):
            if any(set(key) <= set(places) for key in keys):
                continue
            counts = Counter(tuple(row[i] for i in places) for row in rows)
            unique = sum(1 for n in counts.values() if n == 1)
            if 100 * unique >= percent * len(rows):
                keys[places] = unique / len(rows)
    return {(tuple(columns[i] for i in places), share) for places, share in keys.items()}


def test_keys_of_every_feed(spark):
    folder = tables_dir(dirty_set())
    expected = set()
    for name, feed in Feeds(spark, folder).all_feeds().items():
        rows = [tuple(r) for r in feed.collect()]
        expected |= {(name, ",".join(columns), share) for columns, share in keys_by_trying(feed.columns, rows)}
    assert expected and {tuple(r) for r in jobs.feed_key_discovery(spark, folder).collect()} == expected
