"""Substring deduplication by recompression.

Rounds of recompression rewrite every text into symbols: a word that stands
exactly twice in a row becomes one symbol, then neighbouring symbols become one
wherever the first falls in the left and the second in the right half of all
names.  A symbol's name is a 64-bit fingerprint of its parts, so all tasks give
the same symbols the same names without exchanging a dictionary.  Whether two
symbols meet at some place depends only on the few words around it.  Equal
passages therefore have equal symbols inside, wherever they stand.

Where two high-level symbols meet, their names name the place, and the smallest
such name inside a window marks the window.  Only these anchors are shuffled,
about one in twenty words.  Where documents share an anchor, by its symbols and
the words near it, equal surroundings settle all its
windows at once; what is left, the ends of repeated passages, is compared window
by window.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, path_join
from .words import mix, span_hashes, split_words, text_slices

WINDOW_WORDS = 50
PAIR_ROUNDS = 2
#: Symbols have at most so many words, and a meeting place depends on so many words on either side.
REACH = 2 << PAIR_ROUNDS

_FIRST, _SECOND = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def meeting_places(names: np.ndarray, texts: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Words at which two high-level symbols of a text meet, and the names of these pairs of symbols."""
    starts = np.arange(len(names))
    for number in range(rounds + 1):
        together = texts[1:] == texts[:-1]
        if number:
            half = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
            joined = half[:-1] & ~half[1:] & together
        else:  # a word that stands exactly twice in a row
            same = np.concatenate([[False], (names[1:] == names[:-1]) & together, [False]])
            joined = same[1:-1] & ~same[:-2] & ~same[2:]
        pairs = mix(names[:-1] * _FIRST + (names[1:] ^ (names[1:] >> np.uint64(29))) * _SECOND)
        # The last round's pairs that did not become one symbol name the places between symbols.
        apart = ~joined & together
        places, meeting = starts[1:][apart], pairs[apart]
        names[:-1] = np.where(joined, pairs, names[:-1])
        stays = np.ones(len(names), bool)
        stays[1:] = ~joined
        names, starts, texts = names[stays], starts[stays], texts[stays]
    return places, meeting


def sliding(values: np.ndarray, width: int, best: np.ufunc, empty: int) -> np.ndarray:
    """best(values[i : i + width]) for every i; ``empty`` stands beyond the end."""
    out = np.concatenate([values, np.full(width, empty, values.dtype)])
    size = 1
    while size * 2 <= width:
        out = best(out[:-size], out[size:])
        size *= 2
    return best(out[: len(values)], out[width - size : width - size + len(values)])


def find_anchors(hashes: np.ndarray, firsts: np.ndarray, window: int = WINDOW_WORDS) -> tuple[np.ndarray, ...]:
    """Anchors of the texts' windows: word, first window, end of the last window, and hashes of near and wide surroundings."""
    counts = np.diff(firsts)
    texts = np.repeat(np.arange(len(counts)), counts)
    places, names = meeting_places(hashes.copy(), texts)
    within = (places - REACH >= firsts[texts[places]]) & (places + REACH <= firsts[1:][texts[places]])
    rank = np.full(len(hashes), _NONE, np.uint64)
    rank[places[within]] = np.minimum(names[within], _NONE - np.uint64(1))
    inside = window - 2 * REACH + 1
    # The smallest name inside each window; 0 where no window starts.
    least = np.zeros(len(hashes), np.uint64)
    shifted = sliding(rank, inside, np.minimum, int(_NONE))[REACH:]
    least[: len(shifted)] = shifted
    least[np.arange(len(hashes)) + window > firsts[1:][texts]] = 0
    # An anchor is the smallest of some window that starts up to window - REACH words before it.
    behind = np.concatenate([np.zeros(window - REACH, np.uint64), least])
    chosen = (sliding(behind, inside, np.maximum, 0)[: len(hashes)] == rank) & (rank != _NONE)
    at = np.flatnonzero(chosen)
    text = texts[at]
    low = np.maximum(at - (window - REACH), firsts[text])
    high = np.minimum(at + window - REACH, firsts[1:][text])
    wide = mix(span_hashes(hashes, low, high) + (at - low).astype(np.uint64) * _FIRST)
    # Neighbours with the same surroundings stand in a run of equal words: one row says the same of all.
    starts = np.flatnonzero(np.concatenate([[True], (wide[1:] != wide[:-1]) | (text[1:] != text[:-1])])[: len(at)])
    ends = np.append(starts[1:], len(at)) - 1
    # Symbols may be as short as a word each, so the words around them are part of what documents share.
    near = mix(rank[at] + span_hashes(hashes, at - REACH, at + REACH) * _SECOND)
    return at[starts], low[starts], high[ends] if len(at) else high, near[starts], wide[starts]


def _anchor_rows(key: str, text: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            found = split_words(texts)
            at, low, high, near, wide = find_anchors(found.hashes(), found.firsts, window)
            row = found.texts[at]
            first = found.firsts[row]
            columns = {
                "doc": rows.column(key).take(pa.array(row)),
                "low": pa.array((low - first).astype(np.int32)),
                "high": pa.array((high - first).astype(np.int32)),
                "near": pa.array(near.view(np.int64)),
                "wide": pa.array(wide.view(np.int64)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _covered(spans: list[dict], size: int) -> np.ndarray:
    """Flags of the words (or windows) in any of the spans."""
    steps = np.zeros(size + 1, np.int64)
    for span in spans:
        steps[min(span["low"], size)] += 1
        steps[min(span["high"], size)] -= 1
    return np.cumsum(steps[:-1]) > 0


def _window_rows(text: str, window: int):
    """Hashes of the windows inside each text's spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            found = split_words(texts)
            hashes, spans = found.hashes(), rows.column("spans").to_pylist()
            wanted = []
            for first, count, own in zip(found.firsts, found.counts, spans, strict=False):
                starts = [{"low": s["low"], "high": s["high"] - window + 1} for s in own]
                wanted.append(first + np.flatnonzero(_covered(starts, max(int(count) - window + 1, 0))))
            at = np.concatenate(wanted)
            row = found.texts[at]
            columns = {
                "doc": rows.column("doc").take(pa.array(row)),
                "low": pa.array((at - found.firsts[row]).astype(np.int32)),
                "hash": pa.array(span_hashes(hashes, at, at + window).view(np.int64)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def repeated_spans(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Arrays of ``spans`` of words (``low``, ``high``, end exclusive) by ``doc`` whose windows all start in an earlier document too.

    ``texts`` has the columns ``doc``, never null, and ``text``.
    """
    if window < 3 * REACH:
        raise ValueError(f"windows must have {3 * REACH} words at least")
    spark, kind = texts.sparkSession, texts.schema["doc"].dataType.simpleString()
    anchors = texts.mapInArrow(_anchor_rows("doc", "text", window), f"doc {kind}, low int, high int, near bigint, wide bigint")
    # The wide surroundings hold the near ones, so their hash alone tells contexts apart.
    folder = path_join(checkpoint_dir(spark), f"repeats-{uuid.uuid4().hex}")
    stored = {name: path_join(folder, name) for name in ("contexts", "marks")}
    found = anchors.groupBy("wide").agg(F.min("near").alias("near"), F.min("doc").alias("first"), F.max("doc").alias("last"))
    found.write.parquet(stored["contexts"])
    contexts = spark.read.parquet(stored["contexts"])
    # Where several surroundings share an anchor, the first document of each has its windows compared.
    several = contexts.groupBy("near").agg(F.count("*").alias("_n")).where("_n > 1").select("near", F.lit(True).alias("open"))
    told = contexts.join(several, "near", "left").where("open or first < last").select("wide", "first", F.coalesce("open", F.lit(False)).alias("open"))
    settled = F.col("doc") > F.col("first")
    marks = anchors.select("wide", "doc", "low", "high").join(told, "wide").where(settled | F.col("open"))
    marks = marks.groupBy("doc").agg(F.collect_list(F.struct("low", "high", settled.alias("settled"))).alias("spans"))
    marks.write.parquet(stored["marks"])
    marks = spark.read.parquet(stored["marks"])
    by_doc = marks.select("doc", F.filter("spans", lambda s: ~s["settled"]).alias("spans")).where(F.size("spans") > 0)
    windows = texts.join(by_doc, "doc").mapInArrow(_window_rows("text", window), f"doc {kind}, low int, hash bigint")
    firsts = windows.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("_last")).where("first < _last")
    later = windows.join(firsts, "hash").where("doc > first").select("doc", "low", (F.col("low") + window).alias("high"))
    later = later.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    spans = F.transform(F.filter("spans", lambda s: s["settled"]), lambda s: F.struct(s["low"].alias("low"), s["high"].alias("high")))
    return marks.select("doc", spans.alias("spans")).unionByName(later)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Every row's text without the words that repeat an earlier document.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller key.  Returns ``key``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by single spaces; a missing text has no
    words.  Rows without a key keep all their words.  Keys name documents: rows
    that repeat a key lose words at the same places.
    """
    every = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    # The windows at the ends of passages are read from the same shuffled texts as the words that stay.
    texts = every.where("doc is not null")
    spans = repeated_spans(texts, window).groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    marked = texts.join(spans, "doc", "left")
    without_key = every.where("doc is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            counts, removed, kept = [], [], []
            for data, own in zip(texts, rows.column("spans").to_pylist(), strict=True):
                words = data.split()
                counts.append(len(words))
                if own:
                    words = list(compress(words, ~_covered(own, len(words))))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())}
            yield pa.RecordBatch.from_pydict({key: rows.column("doc"), **columns})

    fields = f"`{key}` {df.schema[key].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string"
    return marked.unionByName(without_key).mapInArrow(cut, fields)


def document_repeats(documents: DataFrame) -> DataFrame:
    """Word counts of every document before and after, with a digest of what is kept."""
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
