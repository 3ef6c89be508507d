"""Packing: whole texts' tokens, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.packing import fit_patterns, pack_documents, plan_packing
from tests.llm.rows import documents, odd_texts, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [64, 4096])
def test_every_token_has_its_place(spark, size):
    texts = odd_texts() + [prose(n % 90, n) for n in range(200)]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {}
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), size):
            part = np.array(ids[k : k + size], "<u4")
            expected[i, k // size] = (k, len(part), zlib.crc32(part.tobytes()))
    rows = pack_documents(documents(spark, texts), VOCABULARY, size=size).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= size
    tokens = sum(n for _, n, _ in expected.values())
    assert len(sequences) <= -(-tokens // size) * 1.02 + 1


def test_no_documents_make_no_sequences(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("lengths", ["even", "long", "equal"])
def test_plans_need_hardly_more_than_the_least_possible(lengths):
    rng = random.Random(1)
    draw = {"even": lambda: rng.randint(1, 4095), "long": lambda: rng.choice([3000, 2900, 300, 600]), "equal": lambda: 1365}[lengths]
    histogram = defaultdict(int)
    for _ in range(20_000):
        histogram[draw()] += 1
    plan = plan_packing(histogram)
    tokens = sum(k * n for k, n in histogram.items())
    halves = sum(n for k, n in histogram.items() if k > 2048)
    assert plan.total <= max(-(-tokens // 4096), halves) * 1.01
    numbers = np.concatenate([np.arange(n) for n in histogram.values()])
    sizes = np.repeat(list(histogram), list(histogram.values()))
    sequence, offset = plan.place(sizes, numbers)
    assert len(set(zip(sequence.tolist(), offset.tolist(), strict=True))) == len(sizes)
    assert np.bincount(sequence, sizes).max() <= 4096 and len(np.unique(sequence)) == plan.total


def test_pattern_counts_reproduce_a_histogram_made_of_patterns():
    counts = np.zeros(17, np.int64)
    for pattern, repeat in (((8, 5, 3), 40), ((12, 4), 25), ((6, 6, 4), 10)):
        for length in pattern:
            counts[length] += repeat
    patterns, repeats = fit_patterns(counts, steps=3000)
    made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), minlength=17)
    assert np.abs(made - counts)[1:].max() < 0.5 and repeats.min() >= 0
