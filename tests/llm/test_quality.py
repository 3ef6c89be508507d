"""Defect counts against brute force, the line model against enumeration, and held-out accuracy."""

from __future__ import annotations

import os
import re
from itertools import product

import numpy as np
import pytest

from shelfwise.llm.quality import FEATURES, LineModel, _gradient, fit_lines, judge, keep_good, learn_lines, quality_report
from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts, prose


def slow_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark):
    texts = [t for t in odd_texts() if t is None or len(t) < 10_000]
    texts += [prose(30, s, 3) for s in range(40)] + ["a b\n\na b\n \n \na b\r\n#*é$%&|<>", "\n\n", (prose(9, 3) + "\n") * 5]
    model = fit_lines([])
    got = {r.doc_id: r for r in quality_report(documents(spark, texts), model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        expected = slow_counts(text or "")
        assert tuple(got[i][1:6]) == expected, text
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert (got[i].base_failed, got[i].kept) == (failed, not failed)
    kept = keep_good(documents(spark, texts), model).collect()
    assert {r.doc_id for r in kept} == {i for i, r in got.items() if r.kept} and kept[0].lang == "en"
    assert quality_report(documents(spark, ["x"]).limit(0), model).count() == 0


def test_labelling_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(0)
    model = LineModel(rng.normal(size=(len(FEATURES), 2)), rng.normal(size=(2, 2)))
    firsts = np.array([0, 3, 3, 10, 11])
    features = rng.normal(size=(11, len(FEATURES)))
    scores, got = features @ model.emission, model.labels(features, firsts)
    for a, b in zip(firsts, firsts[1:], strict=False):
        value = lambda y, a=a: sum(scores[a + i, k] for i, k in enumerate(y)) + sum(model.transition[p, q] for p, q in zip(y, y[1:], strict=False))
        assert tuple(got[a:b]) == max(product((0, 1), repeat=b - a), key=value)


def test_gradient_matches_small_differences():
    rng = np.random.default_rng(1)
    scores, transition = rng.normal(size=(1, 4, 2)), rng.normal(size=(2, 2))

    def likelihood(scores, transition):
        total = [sum(scores[0, i, k] for i, k in enumerate(y)) + sum(transition[p, q] for p, q in zip(y, y[1:], strict=False)) for y in product((0, 1), repeat=4)]
        return total[-1] - np.logaddexp.reduce(total)  # the last sequence has label 1 throughout

    by_line, by_pair = _gradient(scores, transition, 1)
    for at in np.ndindex(2, 2):
        step = np.zeros((2, 2))
        step[at] = 1e-6
        assert by_pair[at] == pytest.approx((likelihood(scores, transition + step) - likelihood(scores, transition)) / 1e-6, abs=1e-4)
        step = np.zeros((1, 4, 2))
        step[0, at[0], at[1]] = 1e-6
        assert by_line[0, at[0], at[1]] == pytest.approx((likelihood(scores + step, transition) - likelihood(scores, transition)) / 1e-6, abs=1e-4)


def test_verdicts_on_documents_that_the_model_has_not_seen(spark):
    folder = tables_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = learn_lines(docs, labels.where("doc_id % 2 = 0"))
    held = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").select("text", "quality").collect()
    found = judge([(r.text or "").encode() for r in held], model)
    good = np.array([r.quality == 1 for r in held])
    assert found["kept"][good & ~found["base_failed"]].mean() > 0.98
    assert found["kept"][~good].mean() < 0.2
