"""Spelling variants against comparisons of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from shelfwise.llm.spelling import count_words, document_variants, group_variants, minimised, one_edit_pairs
from tests.llm.rows import documents, odd_texts, prose


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character makes one word the other."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    found, forms = {}, {}
    for word, n in counts.items():
        others = [(-m, w) for w, m in counts.items() if near(word, w)]
        most, form = min(others, default=(0, None))
        forms[word] = form if form and -most >= 2 * n else None
        found[word] = (n, len(others), -most if forms[word] else None)
    root = lambda w: root(forms[w]) if forms[w] else w
    return {w: (forms[w], root(w), *found[w]) for w in counts}


def strings(seed: int, letters: str, n: int, longest: int, shortest: int = 0) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(shortest, longest))) for _ in range(n)})


@pytest.mark.parametrize("seed", range(6))
def test_composition_accepts_exactly_the_near_pairs(seed):
    words = strings(seed, "ab" if seed % 2 else "abcé", 150, 7)
    states, first = minimised(words)
    assert states[first][1] == len(words)
    got = [frozenset((words[i], words[j])) for i, j in one_edit_pairs(states, first)]
    assert len(got) == len(set(got))
    assert set(got) == {frozenset((a, b)) for a in words for b in words if near(a, b)}


def test_equal_endings_share_their_states():
    assert len(minimised(["baking", "making", "taking"])[0]) == 7


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    counts = {w: int(3 * 1.3 ** rng.randrange(40)) for a, n in (("ab", 400), ("abcdé", 600)) for w in strings(n, a, n, 8, 5)}
    counts |= {"y" * 60_000: 3, "y" * 60_001: 6, "y" * 30_000 + "z" + "y" * 30_000: 12}
    got = {r[0]: tuple(r[1:]) for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got == expected(counts)
    assert any(v[0] and v[0] != v[1] for v in got.values())


def test_documents_match_brute_force(spark):
    letters = lambda n: " ".join(strings(n, "aeinrst", 300, 7, 4)).replace("a", "À" if n == 2 else "A", 9)
    texts = [*odd_texts(), *(letters(n % 4) for n in range(40)), "×naïve÷ 日本naïve_NAÏVE" * 3]
    counts: Counter = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = {r[0]: tuple(r[1:]) for r in document_variants(documents(spark, texts)).collect()}
    assert got == expected(counts) and len(got) > 300


def test_empty_tables_missing_keys_and_other_columns(spark):
    assert document_variants(documents(spark, [prose(9, 1)]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "Letter letter", 1), (None, None, 2), (1, "letter", None)], "doc_id long, text string, n int")
    assert [tuple(r) for r in count_words(rows).collect()] == [("letter", 3)]
    assert [tuple(r) for r in document_variants(rows).collect()] == [("letter", None, "letter", 3, 0, None)]
