"""Document fingerprints by winnowing.

Every run of ``gram`` characters has a rolling hash.  Of each ``window``
neighbouring runs the one with the smallest hash is chosen, the rightmost of equal
ones.  Whatever ``gram + window - 1`` characters two texts share, they also share a
chosen run inside it, and its place in both texts is known.

To compare each document with the next one, Spark deals the documents out by ranges
of their keys and sorts each range; the first document of a range also goes to the
end of the range before it.  So the texts are shuffled once, and tasks read them in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .substrings import sliding
from .words import mix, powers, text_slices

#: Characters in a run, and runs in a window: 48 shared characters always show.
GRAM, WINDOW = 16, 33
#: Bytes of text handled at once: the arrays then stay in the processor's cache.
SLICE_BYTES = 1 << 17
_PLACE_BITS = np.uint64(31)
_PLACES = (1 << 31) - 1
_LAST = np.uint64((1 << 64) - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    counts = np.maximum(ends - starts, 0)
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def winnow(texts: list[str], gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places (in characters) of the chosen runs of all texts, and each text's bounds in them.

    A text shorter than a run is one run, and one with fewer runs than a window
    is one window.  An empty text has none.
    """
    if gram < 1 or window < 1:
        raise ValueError("runs and windows must have a size")
    gap = "\0" * (gram + window)
    codes = np.frombuffer(gap.join([*texts, ""]).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
    after = starts + sizes + len(gap)
    values = (codes + np.uint64(1)) * _SPREAD
    values ^= values >> np.uint64(32)
    values[_ranges(starts + sizes, after)] = 0  # gaps add nothing to a hash
    ups, downs = powers(len(values) + 1)
    sums = np.cumsum(values * ups[1:])
    hashes = sums[gram - 1 :].copy()
    hashes[1:] -= sums[:-gram]
    hashes = mix(hashes * downs[: len(hashes)])
    # The smallest key is that of the smallest hash, and of equal ones that of the last place.
    keys = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(_PLACES, _PLACES - len(hashes), -1).astype(np.uint64)
    runs = np.maximum(sizes - gram + 1, sizes > 0)
    keys[_ranges(starts + runs, np.minimum(after, len(keys)))] = _LAST
    least = sliding(keys, window, np.minimum, int(_LAST))
    least[_ranges(starts + np.maximum(runs - window + 1, runs > 0), np.minimum(after, len(keys)))] = _LAST
    new = np.flatnonzero(least[1:] != least[:-1]) + 1
    least = np.concatenate([least[:1], least[new]])
    chosen = _PLACES - (least[least != _LAST] & np.uint64(_PLACES)).astype(np.int64)
    bounds = np.searchsorted(chosen, np.append(starts, len(codes)))
    return hashes[chosen], chosen - np.repeat(starts, np.diff(bounds)), bounds


def likeness(first: set[int], second: set[int]) -> float:
    """Share of two fingerprints' distinct hashes that both have; 1 if both are empty."""
    return 2 * len(first & second) / (len(first) + len(second)) if first or second else 1.0


def fingerprint_texts(df: DataFrame, key: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``key`` and the chosen runs of every row, as arrays ``hashes`` and ``places``, in text order.

    Missing and empty texts have no runs.  Repeated rows and keys are handled row by row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text, SLICE_BYTES):
            hashes, places, bounds = winnow([t.decode() for t in texts], gram, window)
            offsets = pa.array(bounds.astype(np.int32))
            columns = {
                "hashes": pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64))),
                "places": pa.ListArray.from_arrays(offsets, pa.array(places.astype(np.int32))),
            }
            yield pa.RecordBatch.from_pydict({key: rows.column(key), **columns})

    fields = f"`{key}` {df.schema[key].dataType.simpleString()}, hashes array<bigint>, places array<int>"
    return df.select(key, text).mapInArrow(run, fields)


def in_order(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``id`` and ``text`` in partitions sorted from the largest numeric key down, each range closed by a guest.

    The guest (``guest`` is true) is the row that follows the range's last one; after the smallest key comes the largest.
    Missing keys count as larger than all others.  Rows with equal keys are in the order of their texts' hashes.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / shares for i in range(1, shares)] or [0.5]
    cuts = rows.agg(F.percentile_approx(F.col("id").cast("double"), steps, max(10_000, 20 * shares))).first()[0] or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *sorted(set(cuts)), float("inf")], inputCol="_id", outputCol="_range", handleInvalid="keep")
    rows = ranges.transform(rows.withColumn("_id", F.col("id").cast("double"))).drop("_id")
    rows = rows.withColumn("_order", F.struct(F.col("id").isNull().alias("missing"), "id", F.xxhash64("text").alias("hash")))
    # At most one row a range from here on.
    heads = rows.groupBy("_range").agg(F.max("_order").alias("_order"))
    down = Window.orderBy(F.desc("_range"))
    closes = F.coalesce(F.lag("_range").over(down), F.min("_range").over(Window.partitionBy()))
    heads = heads.select(F.col("_order").alias("_head"), closes.alias("_closes"))
    same = F.col("_order.hash").eqNullSafe(F.col("_head.hash")) & F.col("id").eqNullSafe(F.col("_head.id"))
    guests = rows.join(F.broadcast(heads), same).dropDuplicates(["_closes"])
    guests = guests.select("id", "text", F.col("_closes").alias("_range"), "_order", F.lit(True).alias("guest"))
    every = rows.select("id", "text", "_range", "_order", F.lit(False).alias("guest")).unionByName(guests)
    return every.repartition("_range").sortWithinPartitions("_range", "guest", F.desc("_order")).select("id", "text", "guest")


def compare_neighbours(df: DataFrame, key: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How every document's fingerprint changes when the next document's start replaces its second half.

    The next document has the next smaller key (see ``in_order`` for ties and
    missing keys); a single document is its own next one.  Missing texts are
    empty.  Returns, for each row, ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (16 hexadecimal digits for each
    chosen run, in text order), ``near_edited``, ``near_next`` (see ``likeness``)
    and ``places``, where the runs of ``fingerprint`` start.
    """
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "places"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for rows, data in text_slices(batches, "text", SLICE_BYTES):
            held += zip(rows.column("id").to_pylist(), rows.column("guest").to_pylist(), (t.decode() for t in data), strict=True)
            ids, guests, texts = zip(*held, strict=True)
            held = held[-1:]
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
            hashes, places, bounds = winnow([*texts, *edited], gram, window)
            own = [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
            sets = [set(x.tolist()) for x in own]
            digits = lambda found: found.astype(">u8").tobytes().hex()
            found = [
                (ids[i], len(texts[i]), hashlib.sha256(edited[i].encode()).hexdigest(), digits(own[i]), digits(own[n]),
                 likeness(sets[i], sets[n]), likeness(sets[i], sets[i + 1]), places[bounds[i] : bounds[i + 1]])
                for i, n in enumerate(range(len(texts), len(own)))
                if not guests[i]
            ]
            if found:
                columns = zip(*found, strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, [rows.schema.field("id").type, *types], strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[key, *names])

    fields = (
        f"`{key}` {df.schema[key].dataType.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double, places array<int>"
    )
    return in_order(df, key, text).mapInArrow(run, fields)
