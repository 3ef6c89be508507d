"""Spelling variants: words of a corpus that differ by one character, found by composing finite-state machines.

The vocabulary as a minimised acceptor is composed with a transducer that
allows one edit, and with the acceptor again; the pairs that this accepts are the
near words.  An edit leaves the first or the last half of a word as it is, so the
composition splits by the state that it is in after the unchanged half.  Spark deals
the words out by that half, read forwards or backwards, and each task composes
the machines of its own halves.  A common half fixes most of a word, so its words
stay few however large the corpus is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .words import text_slices

MIN_CHARS, MIN_COUNT = 5, 3
#: Distinct words that a task counts before it sends them on.
HELD_WORDS = 500_000
_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(df: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, noise: int | None = None) -> DataFrame:
    """How often each ``word`` of at least ``min_chars`` characters occurs (``n``); missing texts have none.

    A word is a run of Latin letters (or a sign among U+00C0 to U+00FF) with A-Z in
    lower case.  With ``noise``, about one in so many words of a document loses a letter, as typing
    errors would have it: the crc32 of ``key:word`` decides which word and letter.  Missing keys count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        send = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for rows, texts in text_slices(batches, text):
            for name, data in zip(rows.column(key).to_pylist(), texts, strict=True):
                start = zlib.crc32(f"{'' if name is None else name}:".encode())
                for word, n in Counter(_RUN.findall(data.lower().decode())).items():
                    if noise and (value := zlib.crc32(word.encode(), start)) % noise == 0:
                        at = value % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= min_chars:
                        counts[word] = counts.get(word, 0) + n
            if len(counts) >= HELD_WORDS:
                yield send()
                counts.clear()
        yield send()

    return df.select(key, text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


#: Whether a state accepts, how many words it accepts in all, and its arcs: character -> (next state, words before the arc's).
State = tuple[bool, int, dict[str, tuple[int, int]]]


def minimised(words: list[str], start: int = 0) -> tuple[list[State], int]:
    """The smallest acceptor of sorted, distinct words without their first ``start`` characters, and its initial state.

    Its paths number the words: the counts before the arcs of a word's path, and one for each accepting state passed, add up to its place.
    """
    states: list[State] = []
    known: dict[tuple, int] = {}

    def close(accepts: bool, arcs: list[tuple[str, int]]) -> int:
        name = (accepts, *arcs)
        if name not in known:
            size, out = int(accepts), {}
            for letter, after in arcs:
                out[letter] = after, size
                size += states[after][1]
            known[name] = len(states)
            states.append((accepts, size, out))
        return known[name]

    # States of the last word's path that may still get arcs; equal states become one when they close.
    path: list[tuple[bool, list[tuple[str, int]]]] = [(False, [])]
    letters: list[str] = []
    for word in [*words, None]:
        same = 0
        if word is not None:
            tail = word[start:]
            while same < len(letters) and same < len(tail) and letters[same] == tail[same]:
                same += 1
        while len(letters) > same:
            closed = close(*path.pop())
            path[-1][1].append((letters.pop(), closed))
        if word is not None:
            letters += tail[same:]
            path += [(False, []) for _ in tail[same:]]
            path[-1] = (True, path[-1][1])
    return states, close(*path.pop())


def _both(states: list[State], p: int, q: int, i: int, j: int) -> Iterator[tuple[int, int]]:
    """Numbers of the words that go on alike from two states; ``i`` and ``j`` are those of the words before them."""
    ahead = [(p, q, i, j)]
    while ahead:
        p, q, i, j = ahead.pop()
        (end, _, arcs), (other_end, _, others) = states[p], states[q]
        if end and other_end:
            yield i, j
        for letter in arcs.keys() & others.keys():
            (a, before), (b, other_before) = arcs[letter], others[letter]
            ahead.append((a, b, i + before, j + other_before))


def one_edit_pairs(states: list[State], first: int) -> Iterator[tuple[int, int]]:
    """Numbers of all words of an acceptor that differ by one replaced character, or by one missing in the second; each pair once."""
    ahead = [(first, 0)]
    while ahead:
        p, i = ahead.pop()
        accepts, _, arcs = states[p]
        ahead += [(after, i + before) for after, before in arcs.values()]
        if len(arcs) + accepts < 2:
            continue
        found = list(arcs.items())
        for k, (letter, (after, before)) in enumerate(found):
            for _, (other, other_before) in found[k + 1 :]:
                yield from _both(states, after, other, i + before, i + other_before)
            # The letter is missing: in a run of equal letters, the last one.
            ends, _, onward = states[after]
            if ends and accepts:
                yield i + before, i
            for then in onward.keys() & arcs.keys() - {letter}:
                (a, further), (b, other_before) = onward[then], arcs[then]
                yield from _both(states, a, b, i + before + further, i + other_before)


def _near_in_group(size: int, backwards: bool, words: list[str], counts: list[int]) -> dict[str, tuple[int, int, str]]:
    """Of words with a common half: how many of the others are near, and the most frequent of these.

    The words have ``size`` characters or one more, and are sorted, reversed if ``backwards``.
    """
    half = size // 2
    found: dict[str, tuple[int, int, str]] = {}
    for i, j in one_edit_pairs(*minimised(words, size - half if backwards else half)):
        a, b = words[i], words[j]
        if len(a) > size and len(b) > size:
            continue  # these meet among words of their own size
        if backwards:
            a, b = a[::-1], b[::-1]
            if a[:half] == b[:half]:
                continue  # these meet by their first half
        for word, other, n in ((a, b, counts[j]), (b, a, counts[i])):
            number, most, name = found.get(word, (0, 0, ""))
            if n > most or (n == most and other < name):
                most, name = n, other
            found[word] = number + 1, most, name
    return found


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["word", "n_near", "form_n", "form"]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    out: list[tuple] = []
    for (size, backwards, _), group in groupby(rows, key=lambda row: row[:3]):
        _, _, _, words, counts = zip(*group, strict=True)
        if len(words) > 1:
            out += [(word, *found) for word, found in _near_in_group(size, backwards, words, counts).items()]
        if len(out) > 10_000:
            yield batch(out)
            out = []
    if out:
        yield batch(out)


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` that has near ones: ``n_near``, how many, and ``form``, the most frequent (ties: the first in order), with ``form_n``.

    ``words`` has distinct words of two characters at least, with their counts ``n``.  Words are near if one inserted, deleted or replaced
    character makes one the other.
    """
    length = F.length("word")
    halves = []
    for size in (length, length - 1):  # with words of the same size and one more, and with the words it is one longer than
        half = F.floor(size / 2).cast("int")
        for backwards in (False, True):
            text = F.reverse("word") if backwards else F.col("word")
            shared = F.substring(text, F.lit(1), size - half if backwards else half)
            halves.append(F.struct(size.alias("size"), F.lit(backwards).alias("backwards"), shared.alias("half"), text.alias("text")))
    dealt = words.select(F.explode(F.array(*halves)).alias("_"), "n").select("_.*", "n")
    dealt = dealt.repartition("size", "backwards", "half").sortWithinPartitions("size", "backwards", "half", "text")
    found = dealt.mapInArrow(_near_words, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", (-F.col("_best.less")).alias("form_n"), F.col("_best.form").alias("form")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """The ``root`` of each ``word`` that has a ``form``: the last word that forms lead to.  Forms must not lead in circles."""
    checkpoint_dir(forms.sparkSession)
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # Each round doubles how many forms have been followed.
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        further = reached.join(ahead, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved"))
        further = further.checkpoint()
        reached = further.select("word", "root")
        if further.where("_moved").isEmpty():
            return reached


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Every word's usual spelling: its most frequent near word, if that is at least ``ratio`` (2 or more) times as frequent.

    ``words`` has distinct words and their counts ``n``.  Returns ``word``, ``form``
    (null if none), ``root`` (where following forms ends; the word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    """
    if ratio < 2:
        raise ValueError("with a ratio below 2, two words could be each other's form")
    checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    found = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= ratio * F.col("n")
    found = found.select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(documents: DataFrame) -> DataFrame:
    """Spelling variants among the words that all documents use at least three times, with one word in 97 mistyped."""
    return group_variants(count_words(documents, noise=97).where(F.col("n") >= MIN_COUNT))
