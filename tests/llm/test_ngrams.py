"""The model against the published formulas, its sum, and held-out texts."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm.ngrams import _counts, _find, _table, contexts_of, document_scores, fit_model, score_texts, text_tokens
from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts, prose


def tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*(w.decode() for w in lower.encode().split()), "</s>"]


def slow_model(texts: list[str | None], order: int):
    """Probability of a word after others, straight from the published formulas.

    Below the highest order, a sequence counts as often as there are different words before it; one that
    starts a text has none before it and keeps its own count.
    """
    padded = [["<s>", *tokens(t)] for t in texts]
    raw = {n: Counter(tuple(t[i : i + n]) for t in padded for i in range(len(t) - n + 1)) for n in range(1, order + 1)}
    counts = {order: raw[order]}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in raw[n + 1])
        counts[n].update({g: c for g, c in raw[n].items() if g[0] == "<s>" and n > 1})

    def discount(counts):
        n = [0, *(sum(c == k for c in counts) for k in (1, 2, 3, 4))]
        if not all(n[1:]):
            return [0, 0.5, 0.5, 0.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k) for k in (1, 2, 3))]

    less = {n: discount(c.values()) for n, c in counts.items()}
    follow = defaultdict(list)
    for n in range(2, order + 1):
        for g, c in counts[n].items():
            follow[g[:-1]].append(c)
    words, pairs = counts[1], sum(counts[1].values())
    rest = sum(less[1][min(c, 3)] for c in words.values()) / pairs

    def probability(before: tuple[str, ...], word: str) -> float:
        n, c = len(before) + 1, counts[len(before) + 1][*before, word]
        if n == 1:
            return (c - less[1][min(c, 3)]) / pairs + rest / (len(words) + 1)
        lower = probability(before[1:], word)
        if before not in follow:
            return lower
        total = sum(follow[before])
        return (c - less[n][min(c, 3)]) / total + sum(less[n][min(x, 3)] for x in follow[before]) / total * lower

    return probability, [w for w, in words]


@pytest.mark.parametrize(("vocabulary", "order"), [(3, 2), (60, 2), (3, 3), (60, 3), (12, 4)])
def test_scores_match_the_formulas(spark, vocabulary, order):
    learned = [prose(n, n, vocabulary) for n in range(60)] + [None, "", "A b", "a B"]
    probability, words = slow_model(learned, order)
    model = fit_model(documents(spark, learned), order=order)
    texts = [t for t in odd_texts() if t is None or len(t) < 10_000] + learned[:20] + ["unknown w1 w2 unknown"]
    got = {r.doc_id: r for r in score_texts(documents(spark, texts), model).collect()}
    count = Counter(w for t in learned for w in tokens(t))
    total = sum(count.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        padded = ["<s>", *own]
        assert got[i].score == pytest.approx(sum(math.log10(probability(tuple(padded[max(k + 2 - order, 0) : k + 1]), w)) for k, w in enumerate(own)))
        assert got[i].base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own))
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in count for w in own))
    for before in (("<s>",), ("<s>", "w1")[: order - 1], ("w1",) * (order - 1), ("never seen",) * (order - 1)):
        assert sum(probability(before, b) for b in [*words, "unknown"]) == pytest.approx(1)


def test_scores_depend_on_more_than_the_word_before(spark):
    learned = ["a x c", "b x d"] * 20
    scored = {r.doc_id: r.score for r in score_texts(documents(spark, ["a x c", "a x d"]), fit_model(documents(spark, learned))).collect()}
    assert scored[0] > scored[1] + 0.5


def test_held_out_texts_score_better_than_by_single_words(spark):
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet"))
    held = document_scores(docs).where("held_out").agg({"score": "sum", "base_score": "sum", "n_tokens": "sum"}).first()
    assert held["sum(score)"] > held["sum(base_score)"]


def test_an_empty_table_and_a_model_of_nothing(spark):
    none = documents(spark, ["x"]).limit(0)
    assert document_scores(none).count() == 0
    rows = score_texts(documents(spark, ["a b", None]), fit_model(none)).collect()
    assert all(np.isfinite(r.score) and r.n_known == 0 for r in rows)


def test_contexts_stay_within_their_texts():
    hashes, bounds = text_tokens([b"a b", b"", b"B"])
    assert bounds.tolist() == [0, 3, 4, 6] and hashes[1] == hashes[4] and hashes[[2, 3, 5]].tolist() == [2, 2, 2]
    assert contexts_of(np.arange(1, 7, dtype=np.uint64), bounds, 3).tolist() == [[0, 1, 2, 0, 0, 5], [0, 0, 1, 0, 0, 0]]


def test_sequences_of_a_frequent_word_are_spread(spark):
    texts = [" ".join(f"the w{n * 37 % 900}" for n in range(i, i + 200)) for i in range(0, 2000, 50)]
    one, many = (fit_model(documents(spark, texts), parts=parts) for parts in (1, 40))
    assert not len(one.vocabulary.frequent) and many.vocabulary.spread.max() == 40
    scores = [{r.doc_id: round(r.score, 6) for r in score_texts(documents(spark, [*texts, "the new w1"]), m).collect()} for m in (one, many)]
    assert scores[0] == scores[1]


def test_files_grow_in_number_and_not_in_size(spark, monkeypatch):
    texts = [prose(200, n) for n in range(60)]
    few = fit_model(documents(spark, texts).coalesce(1))
    monkeypatch.setattr("shelfwise.llm.ngrams.PART_TOKENS", 500)
    many = fit_model(documents(spark, texts).coalesce(1))
    assert len(few.files) == 4 and len(many.files) == -(-few.vocabulary.tokens // 500) > 20
    scores = [{r.doc_id: round(r.score, 6) for r in score_texts(documents(spark, [*texts, "w1 new w2"]), m).collect()} for m in (few, many)]
    assert scores[0] == scores[1]


def test_tables_find_what_they_hold():
    rng = np.random.default_rng(1)
    for size in (0, 1, 7, 8, 5_000):
        hashes, counts = np.unique(rng.integers(0, 2**64, size, np.uint64)), rng.integers(1, 600, size)
        table = _table(hashes, counts[: len(hashes)])
        place, there = _find(table, hashes)
        assert there.all() and _counts(table[2:], place).tolist() == counts[: len(hashes)].tolist()
        assert not _find(table, rng.integers(0, 2**64, 500, np.uint64))[1].any()
