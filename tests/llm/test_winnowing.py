"""Fingerprints against the definition, their match guarantee, and neighbours in key order."""

from __future__ import annotations

import hashlib
import random

import pytest

from shelfwise.llm.winnowing import compare_neighbours, fingerprint_texts, likeness, winnow
from tests.llm.rows import documents, odd_texts, prose


def chosen(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    """Hash and place of the smallest run of each window, the rightmost of equal ones."""
    spans = [text[i : i + gram] for i in range(max(len(text) - gram + 1, min(len(text), 1)))]
    hashes = {s: int(winnow([s], gram, 1)[0][0]) for s in set(spans)}
    values = [hashes[s] for s in spans]
    found = []
    for i in range(max(len(values) - window + 1, min(len(values), 1))):
        own = [(values[k], -k) for k in range(i, min(i + window, len(values)))]
        if not found or found[-1] != min(own):
            found.append(min(own))
    return [(v, -k) for v, k in found]


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (3, 4), (5, 64), (16, 33)])
def test_runs_follow_the_definition(gram, window):
    rng = random.Random(gram)
    texts = ["", "a", "ab" * 40, "🙂é" * 9, *("".join(rng.choices("abc ", k=rng.randrange(200))) for _ in range(40)), ""]
    hashes, places, bounds = winnow(texts, gram, window)
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        assert list(zip(hashes[a:b].tolist(), places[a:b].tolist(), strict=True)) == chosen(text, gram, window)


def test_shared_passages_share_a_run_at_their_places():
    rng = random.Random(4)
    for _ in range(200):
        shared, first, second = ("".join(rng.choices("abcdefgh ", k=k)) for k in (48, rng.randrange(300), rng.randrange(300)))
        hashes, places, bounds = winnow([first + shared + first, second + shared])
        runs = [dict(zip(places[a:b].tolist(), hashes[a:b].tolist(), strict=True)) for a, b in zip(bounds, bounds[1:], strict=False)]
        assert any(runs[1].get(k + len(second)) == runs[0].get(k + len(first), -1) for k in range(33))


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    found, order = {}, sorted(((k, t or "") for k, t in rows), reverse=True)
    prints = {t: winnow([t])[0] for _, t in order}
    for (key, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        new = winnow([edited])[0]
        found[key] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), *("".join(f"{h:016x}" for h in x) for x in (prints[text], new)),
                      *(likeness(set(prints[text].tolist()), set(x.tolist())) for x in (new, prints[after])))
    return found


def test_neighbours_match_brute_force(spark):
    texts = odd_texts() + [prose(n, n) for n in range(0, 400, 7)]
    got = compare_neighbours(documents(spark, texts, first=-20)).collect()
    assert len(got) == len(texts)
    assert {r[0]: tuple(r[1:7]) for r in got} == expected([(i - 20, t) for i, t in enumerate(texts)])


def test_single_empty_and_repeated_rows(spark):
    assert compare_neighbours(documents(spark, ["x"]).limit(0)).count() == 0
    alone = compare_neighbours(documents(spark, ["word" * 50])).first()
    assert (alone.near_next, alone.n_chars) == (1.0, 200)
    rows = spark.createDataFrame([(None, "a", 1, "x"), (3, "b", 2, "y"), (3, "b", 2, "y"), (3, None, None, None)], "doc_id long, text string, id int, guest string")
    got = compare_neighbours(rows).collect()
    assert sorted(map(str, ((r.doc_id, r.n_chars) for r in got))) == ["(3, 0)", "(3, 1)", "(3, 1)", "(None, 1)"]
    assert fingerprint_texts(rows).count() == 4


def test_half_edited_texts_stay_near(spark):
    texts = [prose(300, n, 5_000) for n in range(50)]
    for row in compare_neighbours(documents(spark, texts)).collect():
        assert 0.3 < row.near_edited < 0.7 and row.near_next < 0.1
