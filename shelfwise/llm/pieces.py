"""SentencePiece encoding and decoding, with giant documents split over tasks.

Of all ways to cut a text into pieces, the encoder's own is the one in which every
piece may follow the piece before it.  So it is the path of weight 0 where forbidden
neighbours weigh minus infinity, and a text can be encoded by a max-plus scan:

1. a document is cut into chunks of ``CHUNK`` characters, wherever these end, and Spark
   spreads the chunks over tasks;
2. each chunk yields a transfer matrix over the states at its two ends, which are the
   pieces that reach or cross them;
3. the small matrices of a document are combined, which leaves one state at each cut;
4. each chunk's pieces are traced between its two states, on their own.

No piece goes on after a space, so at a space that ends a word all paths meet.  Only the words at a
chunk's ends need states; those between are encoded by the library and remembered.  A document of a single chunk
has no cut, so it is encoded where it is read.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import checkpoint_dir
from .words import text_slices

CHUNK = 20_000
#: Stretches that a worker remembers at most.
REMEMBERED = 200_000

#: The end of a piece, counted from the text's start or from a cut, and the piece's text.
State = tuple[int, str]
#: For each state at a chunk's end, the states at its start (as bits) from which a path of weight 0 leads there.
Transfer = dict[State, int]

_STRETCH = re.compile(" +[^ ]*")
#: A space after something else: all paths meet here.
_MEETING = re.compile("(?<=[^ ]) ")


class PieceTokenizer(dict):
    """Ids by stretch: one or more spaces and what follows them up to the next space.

    Remembered ids share their numbers, since each worker remembers many.
    """

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = {self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        self.numbers = list(range(self.model.get_piece_size()))
        self.plain = lru_cache(1 << 16)(self._plain)
        self.follows = lru_cache(1 << 18)(self._follows)

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        # The model itself puts a space before what it encodes, unless that is empty.
        ids = self[stretch] = tuple([self.numbers[i] for i in self.model.encode(stretch[1:]) or self.plain(stretch)])
        return ids

    def between(self, text: str) -> Iterator[int]:
        """Ids of a text that starts with a space."""
        return chain.from_iterable(map(self.__getitem__, _STRETCH.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(self.between(written(text)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())

    def _plain(self, text: str) -> list[int]:
        """Ids of a text without the space that the model puts first: a line feed joins neither side."""
        return self.model.encode("\n" + text)[2:]

    def _follows(self, first: str, second: str) -> bool:
        """Whether the encoder cuts the two pieces' joint text between them."""
        return self.plain(first + second) == self.plain(first) + self.plain(second)

    def _from(self, text: str, at: int) -> Iterator[str]:
        """Pieces that may start at a place; a character that is no piece stands alone."""
        yield text[at]
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            piece = text[at:end]
            if piece.replace(" ", "▁") in self.pieces and len(self.plain(piece)) == 1:
                yield piece

    def entries(self, text: str, at: int) -> list[State]:
        """States in which a chunk can begin: pieces that start before it and end there or later."""
        if not at:
            return [(0, "")]
        starts = range(max(0, at - self.longest), at)
        return [(i + len(p), p) for i in starts for p in self._from(text, i) if i + len(p) >= at]

    def paths(self, text: str, start: int, stop: int) -> dict[int, dict[str, int]]:
        """By end and text, the pieces that start in a chunk or reach into it, with the entries that lead to them."""
        found: dict[int, dict[str, int]] = {}
        for number, (end, piece) in enumerate(self.entries(text, start)):
            found.setdefault(end, {})[piece] = 1 << number
        for at in range(start, stop):
            for piece in self._from(text, at) if at in found else ():
                if entries := sum(bits for last, bits in found[at].items() if not last or self.follows(last, piece)):
                    ends = found.setdefault(at + len(piece), {})
                    ends[piece] = ends.get(piece, 0) | entries
        return found

    def words(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """The first and the last place in a chunk where all paths meet, if there is one."""
        places = _MEETING.finditer(text, max(start - 1, 0), stop) if start else chain([None], _MEETING.finditer(text, 0, stop))
        found = [m.start() if m else 0 for m in places if not m or m.start() >= start]
        return (found[0], found[-1]) if found else None

    def transfer(self, text: str, start: int, stop: int) -> Transfer:
        """The states at a chunk's end, counted from there, by the entries that lead to them."""
        if not (meeting := self.words(text, start, stop)):
            found = self.paths(text, start, stop)
            return {(end - stop, piece): bits for end, ends in found.items() if end >= stop for piece, bits in ends.items()}
        first, last = meeting
        entries = reduce(int.__or__, self.paths(text, start, first).get(first, {}).values(), 0)
        found = self.paths(text[last:], 0, stop - last)
        return {(last + end - stop, piece): entries for end, ends in found.items() if last + end >= stop for piece in ends} if entries else {}

    def trace(self, text: str, start: int, stop: int, entry: State, state: State) -> list[int]:
        """Ids of the pieces that start in a chunk, between its states."""
        if not (meeting := self.words(text, start, stop)):
            return self.ids(self._trace(text, start, stop, entry, (stop + state[0], state[1])))
        first, last = meeting
        ids = self.ids(self._trace(text, start, first, entry, None))
        ids += self.between(text[first:last])
        return ids + self.ids(self._trace(text[last:], 0, stop - last, (0, ""), (stop - last + state[0], state[1])))

    def ids(self, pieces: list[str]) -> list[int]:
        return [i for piece in pieces for i in self.plain(piece)]

    def _trace(self, text: str, start: int, stop: int, entry: State, state: State | None) -> list[str]:
        """Pieces from an entry to a state, or to whichever state ends at ``stop``."""
        found, entries = self.paths(text, start, stop), self.entries(text, start)
        possible = 1 << entries.index((start + entry[0], entry[1]))
        end, piece = state or (stop, next(p for p, bits in found[stop].items() if bits & possible))
        pieces: list[str] = []
        while piece and end - len(piece) >= start:
            pieces.append(piece)
            end -= len(piece)
            piece = next(p for p, bits in found[end].items() if bits & possible and (not p or self.follows(p, piece)))
        return pieces[::-1]


def written(text: str) -> str:
    """A text as the vocabulary writes it, but with spaces for U+2581; empty texts stay empty."""
    return " " + text.replace("▁", " ") if text else ""


def combine(first: Transfer, second: Transfer, between: list[State]) -> Transfer:
    """Max-plus product of two neighbouring chunks' transfers; ``between`` names the second's entries."""
    rows = [first.get(state, 0) for state in between]
    product = {state: reduce(int.__or__, (row for n, row in enumerate(rows) if bits >> n & 1), 0) for state, bits in second.items()}
    return {state: bits for state, bits in product.items() if bits}


def states_at_cuts(transfers: list[Transfer], entries: list[list[State]]) -> list[State]:
    """The states of a whole text's path: at its start, at each cut and at its end."""
    reached = [transfers[0]]
    for own, between in zip(transfers[1:], entries[1:], strict=True):
        reached.append(combine(reached[-1], own, between))
    states = [next(iter(reached[-1]))]
    for number in range(len(transfers) - 1, 0, -1):
        bits = transfers[number][states[-1]]
        states.append(next(s for n, s in enumerate(entries[number]) if bits >> n & 1 and s in reached[number - 1]))
    return [(0, ""), *reversed(states)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def _cut(chunk: int, model: str):
    """Chunks of each text, with as many characters on either side as a piece can have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = _tokenizer(model).longest
        for rows, texts in text_slices(batches, "text"):
            for name, data in zip(rows.column("key"), texts, strict=True):
                text, doc = written(data.decode()), uuid.uuid4().hex
                starts = range(0, len(text), chunk)
                columns = {
                    "key": pa.array([name.as_py()] * len(starts), rows.schema.field("key").type),
                    "doc": pa.array([doc] * len(starts)),
                    "chunk": pa.array(range(len(starts)), pa.int32()),
                    "text": pa.array([text[max(i - reach, 0) : i + chunk + reach] for i in starts]),
                    "start": pa.array([min(i, reach) for i in starts], pa.int32()),
                    "stop": pa.array([min(i, reach) + min(chunk, len(text) - i) for i in starts], pa.int32()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _transfers(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for rows, texts in text_slices(batches, "text"):
            found = []
            for data, start, stop in zip(texts, *(rows.column(n).to_pylist() for n in ("start", "stop")), strict=True):
                text = data.decode()
                entries = [(end - start, piece) for end, piece in tokenizer.entries(text, start)]
                found.append(json.dumps([entries, list(tokenizer.transfer(text, start, stop).items())]))
            yield pa.RecordBatch.from_arrays([rows.column("doc"), rows.column("chunk"), pa.array(found, pa.string())], names=["doc", "chunk", "transfer"])

    return run


def _choose_states(table: pa.Table) -> pa.Table:
    rows = table.sort_by("chunk")
    data = [json.loads(x) for x in rows["transfer"].to_pylist()]
    transfers = [{(end, piece): bits for (end, piece), bits in own} for _, own in data]
    states = [json.dumps(s) for s in states_at_cuts(transfers, [[tuple(s) for s in entries] for entries, _ in data])]
    return pa.table({"doc": rows["doc"], "chunk": rows["chunk"], "entry": states[:-1], "exit": states[1:]})


def _traces(model: str):
    """Each chunk's ids, and whether they decode to the text from its first piece to its last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        before = tokenizer.model.encode("\n")  # else decoding drops a first space
        for rows, texts in text_slices(batches, "text"):
            ids, same = [], []
            for data, start, stop, entry, state in zip(texts, *(rows.column(n).to_pylist() for n in ("start", "stop", "entry", "exit")), strict=True):
                text, entry, state = data.decode(), tuple(json.loads(entry)), tuple(json.loads(state))
                found = tokenizer.trace(text, start, stop, entry, state)
                ids.append(np.array(found, np.int32))
                same.append(tokenizer.model.decode(before + found)[1:] == text[start + entry[0] : stop + state[0]])
            columns = [rows.column(n) for n in ("key", "doc", "chunk")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], names=["key", "doc", "chunk", "ids", "round_trip"])

    return run


def _encode_whole(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for rows, texts in text_slices(batches, "text"):
            plain = [t.decode() for t in texts]
            ids = [tokenizer.encode(t) for t in plain]
            same = [tokenizer.decode(x) == t.replace("▁", " ") for x, t in zip(ids, plain, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], names=["key", "ids", "round_trip"])

    return run


def encode_pieces(df: DataFrame, model: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``key``, ``ids`` and ``round_trip`` (whether the ids decode to the text) of every row.

    Missing and empty texts have no ids.  Rows with repeated or missing keys are encoded like others.  The
    vocabulary writes spaces as U+2581, so that character comes back as a space.  ``model`` is a file that every worker can open.
    """
    checkpoint_dir(df.sparkSession)
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    giant = F.coalesce(F.length("text") >= chunk, F.lit(False))  # a space comes first
    whole = rows.where(~giant).mapInArrow(_encode_whole(model), f"key {kind}, ids array<int>, round_trip boolean")
    chunks = rows.where(giant).mapInArrow(_cut(chunk, model), f"key {kind}, doc string, chunk int, text string, start int, stop int")
    chunks = chunks.repartition("doc", "chunk").checkpoint()
    transfers = chunks.mapInArrow(_transfers(model), "doc string, chunk int, transfer string")
    states = transfers.groupBy("doc").applyInArrow(_choose_states, "doc string, chunk int, entry string, exit string")
    traced = chunks.join(states, ["doc", "chunk"]).mapInArrow(_traces(model), f"key {kind}, doc string, chunk int, ids array<int>, round_trip boolean")
    joined = traced.groupBy("doc").agg(
        F.first("key").alias("key"), F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("_chunks"), F.bool_and("round_trip").alias("round_trip")
    )
    return whole.unionByName(joined.select("key", F.flatten("_chunks.ids").alias("ids"), "round_trip")).withColumnRenamed("key", key)


def decode_pieces(df: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text`` of every row of ids; missing ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [_tokenizer(model).model.decode(x or []) for x in rows.column(ids).to_pylist()]
            yield pa.RecordBatch.from_pydict({key: rows.column(key), "text": pa.array(texts, pa.string())})

    return df.select(key, ids).mapInArrow(decode, f"`{key}` {df.schema[key].dataType.simpleString()}, text string")


def document_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Number and checksum (of little-endian 32-bit ids) of every document's ids, and whether they decode to its text."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("ids")
            data, bounds = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64())
            sizes = pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sizes, sums, rows.column("round_trip")], names=["doc_id", "n_tokens", "ids_crc32", "round_trip"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return encode_pieces(documents, model).mapInArrow(report, f"doc_id {kind}, n_tokens bigint, ids_crc32 bigint, round_trip boolean")
