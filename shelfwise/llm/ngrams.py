"""Language-model scores: an interpolated modified Kneser-Ney model of word sequences.

Spark counts the words first and numbers them, frequent ones low, so that sequences of
numbers travel in a few bytes.  Tasks then combine their own counts of sequences of
``order`` words, which are shared out by the last word but one.  All shorter
sequences with the same end have that word too, so one merge yields the counts of every
length.  A word that is much more frequent than others has its sequences spread over several parts.

The counts are written as arrays sorted by hash to the cluster's shared folder.
Workers memory-map these files and look up the words they score; only the list of
files passes the driver.  A table keeps 32 bits of each hash beside its place in the
order, so of a thousand million lookups about four take one sequence for another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, path_join
from .files import map_arrays, write_arrays
from .words import mix, split_words, text_slices

#: Hash of the end of a text, which counts as a word; no other word's hash is as small.
END = np.uint64(2)
#: Numbers that are no word's: what stands before a text, and a word that the model doesn't have.
BEGIN, UNKNOWN = np.uint64(0), np.uint64((1 << 64) - 1)
#: Words in the longest sequences that are counted.
ORDER = 3
#: Tokens that a task holds before it sends their counts on.
HELD_TOKENS = 3_000_000
#: Bytes of text handled at once.  Each time, every part of the model is searched, so a large model scores up to MOST_SLICES times as many.
SLICE_BYTES = 2 << 20
MOST_SLICES = 4
#: Most files of the vocabulary.
MOST_PARTS = 1_000
#: Tokens whose sequences one file holds, about.  A task needs about 70 bytes a token to merge a file, however large the corpus is.
PART_TOKENS = 8_000_000
#: Frequent words that each part of the vocabulary names.
NAMED = 50
#: A count of this or more doesn't fit in its byte.
_WIDE = 255
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of the lower-cased texts (words, then an end), and the texts' bounds in them."""
    found = split_words([t.lower() for t in texts])
    hashes = np.maximum(found.hashes(), np.uint64(3))
    return np.insert(hashes, found.firsts[1:], END), found.firsts + np.arange(len(texts) + 1)


def contexts_of(tokens: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` - 1 tokens before each token, the nearest in the first row; beyond a text's start stands BEGIN."""
    rows = [tokens]
    while len(rows) < order:
        further = np.concatenate([[BEGIN], rows[-1][:-1]])
        further[bounds[:-1]] = BEGIN
        rows.append(further)
    return np.stack(rows[1:])


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _PAIR + second)


def context_hashes(contexts: Sequence[np.ndarray]) -> np.ndarray:
    """Hashes of the nearest token, the nearest two and so on."""
    rows = [mix(contexts[0])]
    for further in contexts[1:]:
        rows.append(pair_hash(rows[-1], further))
    return np.stack(rows)


def _sum_equal(keys: list[np.ndarray], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, and the values' sum for each."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    at = np.flatnonzero(new)
    return [k[at] for k in keys], np.add.reduceat(values[order], at) if len(at) else values


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers by their first bytes, then their second ones and so on: small numbers take little room."""
    data = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


_BLOBS = "part int, columns array<binary>"


def _blobs(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row for each part with its share of the columns, packed.  The first column must ascend."""
    order = np.argsort(part, kind="stable")
    bounds = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    for a, b in zip(bounds, bounds[1:], strict=False):
        first, *others = (c[order[a:b]] for c in columns)
        data = [_pack(np.diff(first, prepend=first.dtype.type(0))), *map(_pack, others)]
        yield pa.RecordBatch.from_arrays([pa.array([part[order[a]]], pa.int32()), pa.array([data], pa.list_(pa.binary()))], names=["part", "columns"])


def _columns(table: pa.Table) -> list[np.ndarray]:
    """The columns that several rows of blobs hold."""
    rows = [row for row in table["columns"].to_pylist() if row]
    unpacked = lambda n, c: np.cumsum(_unpack(c), dtype=np.uint64) if not n else _unpack(c)
    return [np.concatenate([unpacked(n, c) for c in column]) for n, column in enumerate(zip(*rows, strict=True))]


def _held(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and bounds of many texts at a time."""
    tokens, sizes, held = [], [], 0
    for _, texts in text_slices(batches, text, SLICE_BYTES):
        found, bounds = text_tokens(texts)
        tokens.append(found)
        sizes.append(np.diff(bounds))
        held += len(found)
        if held >= HELD_TOKENS:
            yield np.concatenate(tokens), np.cumsum(np.concatenate([[0], *sizes]))
            tokens, sizes, held = [], [], 0
    if tokens:
        yield np.concatenate(tokens), np.cumsum(np.concatenate([[0], *sizes]))


def _narrow(counts: np.ndarray) -> list[np.ndarray]:
    """Counts in a byte each, then the places and values of those that don't fit."""
    wide = np.flatnonzero(counts >= _WIDE)
    return [np.minimum(counts, _WIDE).astype(np.uint8), wide.astype(np.uint64), counts[wide].astype(np.uint64)]


def _counts(narrow: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    small, places, values = narrow
    found = small[at].astype(np.int64)
    wide = np.flatnonzero(found == _WIDE)
    found[wide] = values[np.searchsorted(places, at[wide].astype(np.uint64))]
    return found


def _table(hashes: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Distinct hashes with their counts: where each range of hashes starts, 32 bits of each hash, and the counts."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    bits = max(1, len(hashes).bit_length() - 3)
    starts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    rest = (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    return [starts.astype(np.uint64), rest, *(x for c in counts for x in _narrow(c[order]))]


def _find(table: list[np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes in a table, and whether they are there."""
    starts, rest = table[:2]
    bits = (len(starts) - 1).bit_length() - 1
    area, own = (wanted >> np.uint64(64 - bits)).astype(np.int64), (wanted << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    low, end = starts[area].astype(np.int64), starts[area + 1].astype(np.int64)
    high = end
    if not len(rest):
        return low, np.zeros(len(wanted), bool)
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) // 2
        less = (low < high) & (rest[np.minimum(middle, len(rest) - 1)] < own)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    place = np.minimum(low, len(rest) - 1)
    return place, (low < end) & (rest[place] == own)


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part.astype(np.uint16), kind="stable")  # numbers this short are sorted by counting
    bounds = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield int(part[order[a]]), order[a:b]


@dataclass
class Vocabulary:
    """The words' files.  In each part, words have ranks by how often they occur; rank and part together make a word's number."""

    parts: int
    files: dict[int, tuple[str, list[str]]]
    tokens: int
    words: int
    #: Files of the sequences, which grow faster than the vocabulary.
    sequence_parts: int
    #: Numbers of frequent words, in order, and over how many parts their sequences are spread.
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    spread: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @cached_property
    def _arrays(self) -> dict[int, list[np.ndarray]]:
        return {part: map_arrays(*file) for part, file in self.files.items()}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of words and how often they occur; unknown ones don't."""
        words, back = np.unique(hashes, return_inverse=True)
        numbers, times = np.full(len(words), UNKNOWN), np.zeros(len(words), np.int64)
        for part, at in _by_part(word_part(words, self.parts)):
            if part in self._arrays:
                keys, counts, ranks = self._arrays[part]
                place = np.minimum(np.searchsorted(keys, words[at]), len(keys) - 1)
                there = keys[place] == words[at]
                at, place = at[there], place[there]
                numbers[at], times[at] = ranks[place].astype(np.uint64) * np.uint64(self.parts) + np.uint64(part + 1), counts[place]
        return numbers[back], times[back]

    def spread_of(self, near: np.ndarray) -> np.ndarray:
        """Over how many parts the sequences with a last word but one are spread."""
        if not len(self.frequent):
            return np.ones(len(near), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, near), len(self.frequent) - 1)
        return np.where(self.frequent[at] == near, self.spread[at], 1)

    def sequence_part(self, near: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        step = mix(tokens) % self.spread_of(near).astype(np.uint64)
        return ((mix(near) % np.uint64(self.sequence_parts) + step) % np.uint64(self.sequence_parts)).astype(np.int32)


def word_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(parts)).astype(np.int32)


def number_words(df: DataFrame, text: str, parts: int, folder: str, sequence_parts: int | None = None) -> Vocabulary:
    """Count all words of ``df`` and give them numbers; by default the tokens' number sets how many files their sequences will fill."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _held(batches, text):
            words, times = np.unique(tokens, return_counts=True)
            yield from _blobs(word_part(words, parts), [words, times])

    def write(table: pa.Table) -> pa.Table:
        (words,), times = _sum_equal(*(lambda w, t: ([w], t.astype(np.int64)))(*_columns(table)))
        part, order = table["part"][0].as_py(), np.argsort(-times, kind="stable")
        ranks = np.empty(len(words), np.uint64)
        ranks[order] = np.arange(len(words), dtype=np.uint64)
        file, layout = write_arrays(folder, [words, times, ranks.astype(np.uint32) if len(words) < 1 << 32 else ranks])
        row = {"part": part, "file": file, "layout": layout, "total": int(times.sum()), "words": len(words), "most": times[order[:NAMED]].tolist()}
        return pa.Table.from_pylist([row], pa.schema([("part", pa.int32()), ("file", pa.string()), ("layout", pa.list_(pa.string())),
                                                      ("total", pa.int64()), ("words", pa.int64()), ("most", pa.list_(pa.int64()))]))

    fields = "part int, file string, layout array<string>, total bigint, words bigint, most array<bigint>"
    rows = df.select(text).mapInArrow(count, _BLOBS).groupBy("part").applyInArrow(write, fields).collect()
    total = sum(r.total for r in rows)
    shares = sequence_parts or min(max(parts, -(-total // PART_TOKENS)), 1 << 16)
    # A word with more than half a part's share of all tokens is spread over so many parts that each gets about half a share.
    often = sorted((rank * parts + r.part + 1, min(shares, -(-2 * times * shares // total))) for r in rows for rank, times in enumerate(r.most))
    often = [(number, spread) for number, spread in often if spread > 1]
    frequent, spread = np.array([n for n, _ in often], np.uint64), np.array([s for _, s in often], np.int64)
    return Vocabulary(parts, {r.part: (r.file, r.layout) for r in rows}, total, sum(r.words for r in rows), shares, frequent, spread)


def _count_sequences(text: str, vocabulary: Vocabulary, order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, bounds in _held(batches, text):
            tokens, _ = vocabulary.look_up(hashes)
            near, *far = contexts_of(tokens, bounds, order)
            (near, tokens, *far), seen = _sum_equal([near, tokens, *far], np.ones(len(tokens), np.int64))
            yield from _blobs(vocabulary.sequence_part(near, tokens), [near, tokens, *far, seen])

    return run


def _levels(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def _write_sequences(folder: str, vocabulary: Vocabulary, order: int):
    """Merge the sequences of a part and write tables for every length from ``order`` down to pairs.

    Of shorter sequences it counts how many words they follow; those that start a
    text follow none and keep their own counts.  What comes back says, by parts of the
    vocabulary, how many words each word follows.
    """
    schema = pa.schema([("part", pa.int32()), ("columns", pa.list_(pa.binary())), ("own", pa.int32()), ("file", pa.string()), ("layout", pa.list_(pa.string())), ("levels", pa.list_(pa.int64()))])

    def run(table: pa.Table) -> pa.Table:
        near, tokens, *far, seen = _columns(table)
        seen, spread = seen.view(np.int64), vocabulary.spread_of(near) > 1
        starts = sum((tokens_before == BEGIN).astype(np.int8) for tokens_before in (near, *far))
        hashes = context_hashes([near, *far])
        del near, far
        arrays, levels = [], []
        while len(hashes):
            by = np.lexsort((tokens, hashes[-1]))
            # One after the other, so that each old array is free before the next is copied.
            hashes = hashes[:, by]
            tokens = tokens[by]
            seen = seen[by]
            starts, spread = starts[by], spread[by]
            del by
            at = np.flatnonzero(np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (hashes[-1, 1:] != hashes[-1, :-1])]))
            hashes, tokens, seen, starts, spread = hashes[:, at], tokens[at], np.add.reduceat(seen, at), starts[at], spread[at]
            real = np.flatnonzero(starts < 2)  # one begin is enough
            context, counts = hashes[-1, real], seen[real]
            at = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[: len(real)])
            follow = [np.add.reduceat(x, at, dtype=np.int64) if len(at) else at for x in (counts, counts == 1, counts == 2, counts > 2)]
            # A context that was seen once needs no entry, unless other parts have it too.
            kept = (follow[0] > 1) | spread[real][at]
            arrays += _table(pair_hash(context, tokens[real]), counts) + _table(context[at][kept], *(x[kept] for x in follow))
            levels += _levels(counts).tolist()
            starts = np.maximum(starts - 1, 0)
            hashes, seen = hashes[:-1], np.where(starts > 0, seen, 1)
        (tokens,), firsts = _sum_equal([tokens], np.ones(len(tokens), np.int64))
        file, layout = write_arrays(folder, arrays)
        ranks, part = (tokens - np.uint64(1)) // np.uint64(vocabulary.parts), (tokens - np.uint64(1)) % np.uint64(vocabulary.parts)
        sent = pa.Table.from_batches(list(_blobs(part.astype(np.int32), [ranks, firsts]))).to_pylist()
        return pa.Table.from_pylist([*sent, {"own": table["part"][0].as_py(), "file": file, "layout": layout, "levels": levels}], schema)

    return run, f"{_BLOBS}, own int, file string, layout array<string>, levels array<bigint>"


def _write_firsts(folder: str):
    """By rank, how many words each word of a part of the vocabulary follows."""

    def run(table: pa.Table) -> pa.Table:
        ranks, counts = _columns(table)
        firsts = np.zeros(int(ranks.max()) + 1, np.int64)
        np.add.at(firsts, ranks.astype(np.int64), counts.astype(np.int64))
        file, layout = write_arrays(folder, _narrow(firsts))
        row = {"own": table["part"][0].as_py(), "file": file, "layout": layout, "levels": [*_levels(firsts).tolist(), int(firsts.sum())]}
        return pa.Table.from_pylist([row], pa.schema([("own", pa.int32()), ("file", pa.string()), ("layout", pa.list_(pa.string())), ("levels", pa.list_(pa.int64()))]))

    return run, "own int, file string, layout array<string>, levels array<bigint>"


def discounts(levels: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4.

    Where a small text lacks one of these counts, the usual half is taken off.
    """
    if not np.all(levels > 0):
        return np.array([0, 0.5, 0.5, 0.5])
    share = levels[0] / (levels[0] + 2 * levels[1])
    found = [k - (k + 1) * share * levels[k] / levels[k - 1] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.05, [1, 2, 3])])


@dataclass
class SequenceModel:
    """The model's files and totals.  Workers map the files when they first score a text.

    Lengths go from the longest sequences down to pairs, in the files and in ``levels``.
    """

    order: int
    vocabulary: Vocabulary
    files: dict[int, tuple[str, list[str]]]
    first_files: dict[int, tuple[str, list[str]]]
    levels: np.ndarray
    word_levels: np.ndarray
    pairs: int

    @cached_property
    def _sequences(self) -> dict[int, list[list[np.ndarray]]]:
        """By part and length, the arrays of both tables: 5 for the sequences and 14 for their contexts."""
        mapped = {part: map_arrays(*file) for part, file in self.files.items()}
        return {part: [arrays[i : i + 19] for i in range(0, len(arrays), 19)] for part, arrays in mapped.items()}

    @cached_property
    def _firsts(self) -> dict[int, list[np.ndarray]]:
        return {part: map_arrays(*file) for part, file in self.first_files.items()}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def word_chance(self, tokens: np.ndarray) -> np.ndarray:
        """Probability of each word by itself: by how many words it follows, with a share for unknown ones."""
        if not self.pairs:
            return np.ones(len(tokens))
        firsts = np.zeros(len(tokens), np.int64)
        known = np.flatnonzero(tokens != UNKNOWN)
        parts = np.uint64(self.vocabulary.parts)
        for part, at in _by_part(((tokens[known] - np.uint64(1)) % parts).astype(np.int32)):
            firsts[known[at]] = _counts(self._firsts[part], ((tokens[known[at]] - np.uint64(1)) // parts).astype(np.int64))
        less, words = discounts(self.word_levels), self.vocabulary.words
        rest = self.word_levels[:2] @ less[1:3] + (words - self.word_levels[:2].sum()) * less[3]
        return (firsts - less[np.minimum(firsts, 3)] + rest / (words + 1)) / self.pairs

    def log10(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each token of the texts after those before it, and the token's own count."""
        tokens, times = self.vocabulary.look_up(hashes)
        contexts = contexts_of(tokens, bounds, self.order)
        chance, known = self.word_chance(tokens), tokens != UNKNOWN
        place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
        for length, context in enumerate(context_hashes(contexts), 2):
            # A context is in the model if the sequence up to the token before is; a begin always is.
            there = np.concatenate([[True], known[:-1]]) | (place == 0)
            at = np.flatnonzero(there & (place >= length - 2)) if self.pairs else place[:0]
            known = np.zeros(len(tokens), bool)
            chance[at], known[at] = self._longer(self.order - length, context[at], contexts[0, at], tokens[at], chance[at])
        return np.log10(chance), times

    def _longer(self, level: int, context: np.ndarray, near: np.ndarray, tokens: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after a context that is in the model, from that after the context one shorter; and whether both were seen together."""
        less, vocabulary = discounts(self.levels[level]), self.vocabulary
        seen = np.zeros(len(tokens), np.int64)
        own = pair_hash(context, tokens)
        for part, at in _by_part(vocabulary.sequence_part(near, tokens)):
            if part in self._sequences:
                table = self._sequences[part][level][:5]
                place, there = _find(table, own[at])
                seen[at[there]] = _counts(table[2:], place[there])
        contexts, first, back = np.unique(context, return_index=True, return_inverse=True)
        follow, near = np.zeros((4, len(contexts)), np.int64), near[first]
        spread, base = vocabulary.spread_of(near), (mix(near) % np.uint64(vocabulary.sequence_parts)).astype(np.int64)
        for step in range(int(spread.max(initial=0))):
            wide = np.flatnonzero(spread > step)
            for part, at in _by_part(((base[wide] + step) % vocabulary.sequence_parts).astype(np.int32)):
                if part in self._sequences:
                    table = self._sequences[part][level][5:]
                    place, there = _find(table, contexts[wide[at]])
                    for n in range(4):
                        follow[n, wide[at[there]]] += _counts(table[2 + 3 * n : 5 + 3 * n], place[there])
        once = follow[0] == 0
        follow[:2, once] = 1
        total, share = follow[0][back], (less[1:] @ follow[1:] / follow[0])[back]
        return (seen - less[np.minimum(seen, 3)]) / total + share * lower, seen > 0


def fit_model(df: DataFrame, text: str = "text", parts: int | None = None, order: int = ORDER) -> SequenceModel:
    """Count all texts of ``df`` into a model of sequences of up to ``order`` words; a missing text counts as an end only.

    ``parts`` files hold the words' counts and as many those of the sequences.  By default there are as many as the input has
    partitions, up to MOST_PARTS, and more for the sequences of a large corpus, so that a file holds about PART_TOKENS tokens at most.
    Repeated rows count each time; other columns are ignored.
    """
    if order < 2:
        raise ValueError("sequences must have two words at least")
    spark = df.sparkSession
    if parts and parts > 1 << 16:
        raise ValueError("a model can't have more than 65,536 parts")
    sequence_parts, parts = parts, parts or min(max(4, df.rdd.getNumPartitions()), MOST_PARTS)
    folder = path_join(checkpoint_dir(spark), f"sequences-{uuid.uuid4().hex}")
    vocabulary = number_words(df, text, parts, folder, sequence_parts)
    merge, fields = _write_sequences(folder, vocabulary, order)
    counted = df.select(text).mapInArrow(_count_sequences(text, vocabulary, order), _BLOBS)
    merged = counted.groupBy("part").applyInArrow(merge, fields).checkpoint()
    files = merged.where("file is not null").select("own", "file", "layout", "levels").collect()
    write, fields = _write_firsts(folder)
    firsts = merged.where("file is null").select("part", "columns").groupBy("part").applyInArrow(write, fields).collect()
    add = lambda rows, size: np.sum([r.levels for r in rows] or [[0] * size], axis=0, dtype=np.int64)
    *word_levels, pairs = add(firsts, 5)
    return SequenceModel(
        order,
        vocabulary,
        {r.own: (r.file, r.layout) for r in files},
        {r.own: (r.file, r.layout) for r in firsts},
        add(files, 4 * (order - 1)).reshape(order - 1, 4),
        np.array(word_levels),
        int(pairs),
    )


def score_texts(df: DataFrame, model: SequenceModel, key: str = "doc_id", text: str = "text", smoothing: float = 0.1) -> DataFrame:
    """Log10 probability of every row's text, end included, under the model and under single words' smoothed shares.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens in the model), ``base_score`` and ``score``.
    A missing text is empty and still has its end to score.  Rows with repeated or missing keys are scored like others.
    """
    size = model.vocabulary.tokens + smoothing * (model.vocabulary.words + 1)
    slice_bytes = SLICE_BYTES * min(MOST_SLICES, 1 + model.vocabulary.sequence_parts // 50)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text, slice_bytes):
            tokens, bounds = text_tokens(texts)
            logs, times = model.log10(tokens, bounds)
            base = np.log10((times + smoothing) / size)
            sums = lambda x, bounds=bounds: np.add.reduceat(x, bounds[:-1])
            columns = {"n_tokens": np.diff(bounds), "n_known": sums((times > 0).astype(np.int64)), "base_score": sums(base), "score": sums(logs)}
            yield pa.RecordBatch.from_pydict({key: rows.column(key), **{k: pa.array(v) for k, v in columns.items()}})

    fields = f"`{key}` {df.schema[key].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double"
    return df.select(key, text).mapInArrow(score, fields)


def held_out(key: str = "doc_id") -> Column:
    """A tenth of the rows, by their keys."""
    return F.crc32(F.encode(F.coalesce(F.col(key).cast("string"), F.lit("")), "UTF-8")) % 10 == 0


def document_scores(documents: DataFrame) -> DataFrame:
    """Scores of all documents, learned from those that aren't held out."""
    model = fit_model(documents.where(~held_out()))
    scored = score_texts(documents, model)
    tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")
