"""Best-fit packing of documents into training sequences of a fixed length.

Spark tokenizes the documents, cuts those longer than a sequence and counts the
pieces by length.  That histogram has at most one entry a length, so its size
does not depend on the data.  From it the packing is planned:

1. patterns of up to three lengths that fill a sequence are enumerated on a grid,
2. non-negative least squares fits how often to repeat each to the histogram,
3. the counts are rounded, and the pieces left over are packed best fit first.

Pieces of one length are interchangeable, so the plan gives each length's pieces,
numbered within Spark, their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import checkpoint_dir
from .numbering import number_rows
from .words import split_words, text_slices

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Lengths are rounded up to this many steps a sequence when patterns are fitted.
GRID = 256


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and remembered; at ``most`` words the memory starts anew.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.clear()

    def clear(self) -> None:
        self.words = np.zeros(0, np.uint64)  # sorted hashes
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))])
        at = np.searchsorted(self.words, hashes)
        self.words, self.starts, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.words, hashes), (self.starts, starts), (self.sizes, sizes))
        )

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the bounds of the texts."""
        found = split_words(texts)
        hashes, first, inverse = np.unique(found.hashes(), return_index=True, return_inverse=True)
        if len(self.words) + len(hashes) > self.most:
            self.clear()
        known = np.searchsorted(self.words, hashes)
        new = np.ones(len(hashes), bool)
        inside = known < len(self.words)
        new[inside] = self.words[known[inside]] != hashes[inside]
        if new.any():
            spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)
            self.learn(hashes[new], [found.buffer[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.words, hashes)[inverse]
        # The end of a text is a word of one id, kept after all others.
        ids = np.append(self.ids, np.uint32(end_id))
        starts = np.insert(self.starts[at], found.firsts[1:], len(self.ids))
        sizes = np.insert(self.sizes[at], found.firsts[1:], 1)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        flat = ids[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return flat, bounds[found.firsts + np.arange(len(texts) + 1)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of up to ``size`` tokens of every row: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    Only texts longer than ``size`` are cut.  Missing and empty texts are one piece, their end token.
    ``tokenizer`` is the path of a vocabulary file of the tokenizers library that every worker can open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            ids, bounds = _tokenizer(tokenizer).encode(texts, END_ID)
            tokens = np.diff(bounds)
            pieces = -(-tokens // size)
            row = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(tokens[row] - start, size)
            data, begins = memoryview(ids.astype("<u4")).cast("B"), (bounds[row] + start) * 4
            sums = [zlib.crc32(data[a : a + n]) for a, n in zip(begins.tolist(), (length * 4).tolist(), strict=True)]
            columns = {"piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_pydict({key: rows.column(key).take(pa.array(row)), **columns})

    fields = f"`{key}` {df.schema[key].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return df.select(key, text).mapInArrow(cut, fields)


def fit_patterns(counts: np.ndarray, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of one to three lengths that sum to the grid's size, and how often to repeat each.

    ``counts[i]`` pieces have length i; index 0 stands for no piece.  The repeats
    minimise the squared difference to the counts, and none is negative.
    """
    size = len(counts) - 1
    first, second = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    third = size - first - second
    full = (first >= second) & (second >= third) & (third >= 0)
    patterns = np.column_stack([first[full], second[full], third[full]])
    present = np.append(True, counts[1:] > 0)
    patterns = patterns[present[patterns].all(axis=1)]
    wanted = counts.astype(np.float64)
    wanted[0] = 0

    def difference(repeats: np.ndarray) -> np.ndarray:
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), minlength=size + 1)
        made[0] = 0
        return made - wanted

    # Accelerated projected gradient; the step is the inverse of a bound on the largest curvature.
    uses = np.bincount(patterns.ravel(), minlength=size + 1)
    uses[0] = 0
    rate = 1 / max(3 * uses.max(initial=1), 1)
    repeats = ahead = np.zeros(len(patterns))
    for step in range(steps):
        after = np.maximum(ahead - rate * difference(ahead)[patterns].sum(axis=1), 0)
        ahead = after + step / (step + 3) * (after - repeats)
        repeats = after
    return patterns, repeats


@dataclass
class Plan:
    """Places of the pieces of each length: those numbered from ``first`` on go to sequences from ``sequence`` on."""

    keys: np.ndarray  #: length * 2^40 + first, sorted
    firsts: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    total: int  #: sequences

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (lengths << 40) + numbers, side="right") - 1
        return self.sequences[at] + numbers - self.firsts[at], self.offsets[at]


def plan_packing(histogram: dict[int, int], size: int = SEQUENCE_TOKENS, grid: int = GRID) -> Plan:
    """Plan sequences for pieces counted by length."""
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    made: list[tuple[tuple[int, ...], int]] = []  # lengths in a sequence, and how many such sequences
    made.append(((size,), int(left[size])))
    left[size] = 0
    rest = left.copy()
    step = -(-size // grid)
    cell = -(-np.arange(size + 1) // step)
    patterns, repeats = fit_patterns(np.bincount(cell, left, minlength=-(-size // step) + 1))
    for i in np.argsort(-repeats, kind="stable"):
        wanted = int(np.floor(repeats[i] + 0.5))
        while wanted > 0:
            lengths = _exact_lengths(patterns[i], step, left)
            if not lengths:
                break
            repeat = min(wanted, *(int(left[x]) // lengths.count(x) for x in lengths))
            for x in lengths:
                left[x] -= repeat
            made.append((lengths, repeat))
            wanted -= repeat
    made += _best_fit(left)
    # Where long pieces prevail, patterns may use up the short ones that fill the long ones' gaps.
    plain = [((size,), made[0][1]), *_best_fit(rest)]
    if sum(n for _, n in plain) < sum(n for _, n in made):
        made = plain

    numbers: dict[int, int] = defaultdict(int)
    places, total = [], 0
    for lengths, repeat in made:
        offset = 0
        for x in lengths if repeat else ():
            places.append(((x << 40) + numbers[x], numbers[x], total, offset))
            numbers[x] += repeat
            offset += x
        total += repeat
    columns = np.array(sorted(places), np.int64).reshape(-1, 4).T
    return Plan(*columns, total)


def _exact_lengths(pattern: np.ndarray, step: int, left: np.ndarray) -> tuple[int, ...]:
    """Lengths still there that follow the pattern and fill a sequence exactly, or none.

    The last length makes up for what the grid rounded off the others.
    """
    size = len(left) - 1
    cells = [[x for x in range(int(own) * step, (int(own) - 1) * step, -1) if x <= size and left[x]] for own in pattern[pattern > 0]]
    for others in product(*cells[:-1]):
        last = size - sum(others)
        lengths = (*others, last)
        if last > 0 and all(left[x] >= lengths.count(x) for x in lengths):
            return lengths
    return ()


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack the pieces left over, longest first, where the least room remains, many equal ones at a time."""
    size = len(left) - 1
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by free tokens
    rooms = np.zeros(size + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                lengths, repeat = bins[room].pop()
                used = min(count, repeat)
                if used < repeat:
                    bins[room].append((lengths, repeat - used))
                rooms[room] = bool(bins[room])
            else:
                others = min(size // length, count) - 1
                room, lengths, used = size - others * length, (length,) * others, count // (others + 1)
                count -= used * others
            bins[room - length].append(((*lengths, length), used))
            rooms[room - length] = True
            count -= used
    return [x for found in bins.values() for x in found]


def pack_documents(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every row's pieces with their ``sequence_id`` and ``offset``; the columns of ``token_pieces`` come before.

    No token is lost, and sequences have no gaps.  Repeated and missing keys are packed like others.
    """
    checkpoint_dir(df.sparkSession)
    pieces = token_pieces(df, tokenizer, key, text, size).checkpoint()
    plan = plan_packing(dict(pieces.groupBy("length").count().collect()), size)
    names = pieces.columns
    numbered = number_rows(pieces, "length", [key, "piece"], "number", blocks=64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict({**columns, "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")
