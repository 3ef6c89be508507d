"""Removal of repeated passages against brute force over all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shelfwise.llm.substrings import REACH, document_repeats, find_anchors, meeting_places
from shelfwise.llm.words import split_words
from tests.llm.rows import documents, odd_texts, prose


def slow_removal(texts: list[str | None], window: int = 50) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple[bytes, ...], int] = {}
    out = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            if first.setdefault(tuple(words[k : k + window]), i) < i:
                gone.update(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def pasted(seed: int) -> list[str]:
    """Texts that share passages of 30 to 120 words in other surroundings, some from a tiny vocabulary or all one word."""
    rng = random.Random(seed)
    passages = [prose(rng.randint(30, 120), rng.random(), rng.choice([1, 2, 5, 300])).split() for _ in range(8)]
    texts = []
    for _ in range(80):
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            cut = rng.choice([0, 0, rng.randint(0, 20)])
            words += prose(rng.randint(0, 60), rng.random(), rng.choice([2, 300])).split() + passage[cut:]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_removal_matches_brute_force(spark, seed):
    texts = pasted(seed) + odd_texts() + [prose(50, 77), prose(50, 77), prose(49, 78), prose(49, 78)]
    random.Random(seed).shuffle(texts)
    got = {r.doc_id: tuple(r)[1:] for r in document_repeats(documents(spark, texts)).collect()}
    assert got == slow_removal(texts)


def test_no_documents(spark):
    assert document_repeats(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("vocabulary", [1, 2, 50, 10_000])
def test_every_window_has_an_anchor_inside(vocabulary):
    found = split_words([prose(n, n, vocabulary).encode() for n in (0, 10, 49, 50, 51, 700, 3000)])
    at, low, high, _, _ = find_anchors(found.hashes(), found.firsts)
    covered = np.zeros(len(found.starts), bool)
    for a, b, q in zip(low, high, at, strict=True):
        assert b - a >= 50 and REACH <= q - a and REACH <= b - q
        covered[a : b - 49] = True
    for a, b in zip(found.firsts, found.firsts[1:], strict=False):
        assert covered[a : max(a, b - 49)].all()


def test_equal_passages_meet_under_the_same_symbol_names():
    rng = np.random.default_rng(5)
    words = lambda n: rng.integers(1, 1 << 63, n).astype(np.uint64)
    passage, found = words(200), []
    for before in (31, 64):
        names = np.concatenate([words(before), passage, words(40)])
        places, meeting = meeting_places(names, np.zeros(len(names), int))
        inside = (places >= before + REACH) & (places <= before + 200 - REACH)
        found.append(list(zip(places[inside] - before, meeting[inside], strict=True)))
    assert found[0] == found[1] and len(set(found[0])) > 50
