"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from shelfwise.llm.exact_dedup import exact_duplicates
from shelfwise.llm.simhash import cluster_links, document_components, fingerprint_links
from tests.llm.rows import documents, odd_texts, prose

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_duplicates_match_brute_force(spark):
    texts = odd_texts() + [prose(50, 5)] * 40 + [prose(50, 5).replace(" ", "  ")] * 2
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(documents(spark, texts)).collect()} == expected


def test_exact_duplicates_of_no_rows_and_of_rows_without_keys(spark):
    assert exact_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (7, "b"), (7, "b")], "doc_id long, text string")
    got = sorted(map(str, (tuple(r[:4]) for r in exact_duplicates(rows).collect())))
    assert got == sorted(map(str, [(None, None, 1, True), (None, 7, 3, False), (7, 7, 3, True), (7, 7, 3, True)]))


def slow_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in SPACE.split(lower) if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if (a ^ b).bit_count() <= bits and label[i] < label[j]:
                    label[j], changed = label[i], True
    return label


def test_near_duplicate_components_match_brute_force(spark):
    base = prose(400, 9).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 120, 3)]
    texts = odd_texts()[:9] + odd_texts()[10:] + near + [prose(60, s) for s in range(20, 30)]
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    expected = {i: (f"{prints[i]:016x}", c) for i, c in components(prints, 3).items()}
    assert {r[0]: tuple(r[1:]) for r in document_components(documents(spark, texts)).collect()} == expected
    assert document_components(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_links_connect_all_close_fingerprints(spark, seed):
    rng = random.Random(seed)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    expected = components(dict(enumerate(sorted(values))), 3)
    points = np.array(sorted(values), np.uint64)
    frame = spark.createDataFrame([(int(x),) for x in points.view(np.int64)], "fingerprint long")
    spread = [(r.src, r.dst) for r in fingerprint_links(frame, 3).collect()]
    alone = list(zip(*(x.view(np.int64).tolist() for x in cluster_links(points, 3)), strict=True))
    number = {int(x): i for i, x in enumerate(points.view(np.int64))}
    for links in (spread, alone):
        label = {i: i for i in number.values()}
        find = lambda i, label=label: i if label[i] == i else find(label[i])
        for a, b in links:
            a, b = sorted((find(number[a]), find(number[b])))
            label[b] = a
        assert {i: find(i) for i in label} == expected
    assert len(alone) < len(points)
