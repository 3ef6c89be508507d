"""Suggested categories against comparisons with every known label."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

from shelfwise import jobs
from shelfwise.functions.text import CATEGORY_GROUPS
from shelfwise.plans.labels import category_suggestions

from .compare import multiset
from .conftest import dirty_set, tables_dir
from .rows import frame, rank_row, ts

GROUPS = {label: group for group, labels in CATEGORY_GROUPS.items() for label in labels}


def triples(text: str) -> set[str]:
    text = text.strip(" ").lower()
    return {text[i : i + 3] for i in range(max(len(text) - 2, 1))}


def expected(counts: Counter) -> list[tuple]:
    found = []
    for label, rows in counts.items():
        plain = label.replace(" (Books)", "").replace("&", "and")
        if plain in GROUPS:
            continue
        own = triples(plain)
        near = {k: Fraction(len(own & triples(k)), len(own | triples(k))) for k in GROUPS}
        most = max(near.values())
        best = [k for k, v in near.items() if v == most] if most >= Fraction(3, 10) else [None]
        found += [(label, k, GROUPS.get(k), float(most) if k else None, rows) for k in best]
    return found


def test_suggestions_match_all_pairs(spark):
    folder = tables_dir(dirty_set())
    counts = Counter(r.category for r in jobs.Feeds(spark, folder).rank_scrapes.collect() if r.category)
    assert multiset(jobs.category_suggestions(spark, folder).collect()) == multiset(expected(counts))
    # Made-up labels: blanks, other case, too short, like two known ones.
    labels = [" Tarot", "ROMANCES", "x", "  ", "Literary", "Biographies", "Stress & Strain", "Food and Drink (Books)", "Art", "日本語"]
    rows = frame(spark, "rank_scrapes", [rank_row(ts(1), 1, category=c) for c in [*labels, None, ""]])
    got = category_suggestions(rows).collect()
    assert multiset(got) == multiset(expected(Counter(labels)))
    assert (" Tarot", "Tarot", "Tarot", 1.0, 1) in map(tuple, got)
