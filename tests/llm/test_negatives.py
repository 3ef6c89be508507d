"""Hard negatives against scores of all pairs of rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import negatives
from shelfwise.llm.negatives import embedding_negatives, mine_negatives
from tests.conftest import dirty_set, tables_dir


def expected(rows: list[tuple[int, int, list[int]]], step: int) -> set[tuple]:
    ids, labels, vectors = (np.array(x) for x in zip(*sorted(rows), strict=True))
    scores, found = vectors @ vectors.T, set()
    order = [np.lexsort((ids, -s)) for s in scores]
    for a in np.flatnonzero(ids % step == 0):
        for p in [k for k in order[a] if labels[k] == labels[a] and ids[k] != ids[a]][:5]:
            high = int(scores[a, p])
            fits = [k for k in order[a] if labels[k] != labels[a] and 80 * high <= 100 * int(scores[a, k]) <= 100 * high]
            found |= {(int(ids[a]), int(ids[p]), r, int(ids[k]), high, int(scores[a, k])) for r, k in enumerate(fits[:5], 1)}
    return found


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "id long, label long, vector array<int>, leaf string").repartition(3)


@pytest.mark.parametrize(("spread", "components"), [(3, 16_000_000), (40, 16_000_000), (3, 500)])
def test_negatives_match_all_pairs(spark, monkeypatch, spread, components):
    """Clustered rows, a third of them alike, with many ties; also with leaves cut into parts."""
    monkeypatch.setattr(negatives, "LEAF_COMPONENTS", components)
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", 100)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (12, 6))
    rows = [(i, int(rng.integers(0, 4)), (centres[0 if i % 3 == 0 else i % 12] + (i % 9 > 0) * rng.integers(-spread, spread, 6)).tolist()) for i in range(900)]
    got = [tuple(r) for r in mine_negatives(frame(spark, [*rows, *rows[:50]]), F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 10)


def test_embeddings_match_all_pairs(spark):
    embeddings = spark.read.parquet(os.path.join(tables_dir(dirty_set()), "embeddings.parquet"))
    rows = []
    for r in embeddings.collect():
        if r.label is None or r.embedding is None or not all(x is not None and np.isfinite(x) for x in r.embedding):
            continue
        rows.append((r.vec_id, r.label if r.vec_id % 7 else (r.label + 1) % 10, [int(np.floor(256 * x)) for x in r.embedding]))
    got = [tuple(r) for r in embedding_negatives(embeddings).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 100)


def test_subtrees_without_results_drop_out():
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.integers(-5, 5, (50, 4)) + 100 * c for c in rng.integers(-9, 9, (20, 4))]).astype(float)
    tree = negatives.choose_points(rows)
    for node, distances, child in tree.path(rows):
        for i, (n, k) in enumerate(zip(node, child, strict=True)):
            tree.near[n, :, k] = np.minimum(tree.near[n, :, k], distances[i])
            tree.far[n, :, k] = np.maximum(tree.far[n, :, k], distances[i])
    leaves, scores = tree.leaves(rows), rows @ rows.T
    high = scores.max(axis=1)
    which, leaf = tree.within(rows, high - 50, high)
    kept = set(zip(which.tolist(), leaf.tolist(), strict=True))
    needed = {(i, int(leaves[k])) for i, k in zip(*np.nonzero(scores >= high[:, None] - 50), strict=True)}
    assert needed <= kept and len(kept) < len(rows) * len(set(leaves.tolist())) / 3


def test_empty_table_and_rows_with_nulls(spark):
    assert mine_negatives(frame(spark, []), F.lit(True)).count() == 0
    rows = [(0, 1, [2, 0]), (1, 1, [2, 1]), (None, 2, [2, 0]), (3, None, [2, 0]), (4, 2, None), (5, 2, [2, 5]), (0, 1, [2, 0])]
    assert {tuple(r) for r in mine_negatives(frame(spark, rows), F.col("id") == 0).collect()} == {(0, 1, 1, 5, 4, 4)}
