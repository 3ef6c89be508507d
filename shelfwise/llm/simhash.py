"""Near-duplicate documents by SimHash fingerprints and a distributed vantage-point search.

A fingerprint is the bitwise majority of a text's shingle hashes.  Fingerprints
that differ in few bits are linked, exactly, in three steps:

1. Of ``bits + 2`` ranges of the 64 bits, at least two are equal in any linked
   pair, so pairs are sought among fingerprints at distance 0 in two ranges.
2. Each such group is split by the distance to its vantage point, in rings of
   ``bits + 1``.  By the triangle inequality, linked fingerprints lie in one ring
   or in neighbouring rings, so those near a ring's outer boundary are also
   sent to the next ring.
3. Inside a ring, a task compares only fingerprints whose distances to a second
   vantage point allow a link, and returns links that span each cluster (one per
   member, never all pairs).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_dir
from .words import text_slices

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of the hashes of all runs of ``shingle_words`` lower-case words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes)).view(np.uint64)[0])


def fingerprints(df: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """Columns ``key`` and ``fingerprint`` (the 64 bits as a bigint) of every row; a missing text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_pydict({key: rows.column(key), "fingerprint": pa.array(values.view(np.int64))})

    return df.select(key, text).mapInArrow(compute, f"`{key}` {df.schema[key].dataType.simpleString()}, fingerprint bigint")


def cluster_links(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between points within ``bits`` of each other that connect whatever all such links connect."""
    distance = np.bitwise_count(points ^ points[0]).astype(np.int16)
    order = np.argsort(distance, kind="stable")
    points, distance = points[order], distance[order]
    free = np.ones(len(points), bool)
    found, sources = [], []
    for first in range(len(points)):
        if not free[first]:
            continue
        free[first] = False
        reached = [first]
        while reached:
            i = reached.pop()
            low, high = np.searchsorted(distance, [distance[i] - bits, distance[i] + bits + 1])
            near = np.bitwise_count(points[low:high] ^ points[i]) <= bits
            near = low + np.flatnonzero(near & free[low:high])
            free[near] = False
            reached.extend(near.tolist())
            found.append(points[near])
            sources.append(np.full(len(near), points[i]))
    return np.concatenate(found), np.concatenate(sources)


def _shard_links(bits: int):
    """Task function over sorted shards of fingerprints; a shard may go on in the next batch."""

    def links(shard: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        sizes = np.diff(np.concatenate([edges, [len(shard)]]))
        pairs = edges[sizes == 2]
        pairs = pairs[np.bitwise_count(points[pairs] ^ points[pairs + 1]) <= bits]
        found = [(points[pairs], points[pairs + 1])]
        found += [cluster_links(points[i : i + n], bits) for i, n in zip(edges, sizes, strict=True) if n > 2]
        src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        if len(src):
            yield pa.RecordBatch.from_pydict({"src": pa.array(src), "dst": pa.array(dst)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            if not len(shard):
                continue
            # The last shard waits for the next batch.
            cut = int(np.searchsorted(shard, shard[-1])) if shard[0] != shard[-1] else 0
            if cut or (kept and kept[-1][0][-1] != shard[0]):
                kept.append((shard[:cut], points[:cut]))
                yield from links(*(np.concatenate(x) for x in zip(*kept, strict=True)))
                kept = []
            kept.append((shard[cut:], points[cut:]))
        if kept:
            yield from links(*(np.concatenate(x) for x in zip(*kept, strict=True)))

    return run


def fingerprint_links(points: DataFrame, bits: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fingerprint`` values that differ in at most ``bits`` bits."""
    ranges = bits + 2
    cuts = [64 * i // ranges for i in range(ranges + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:], strict=False)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    agreed = [signed(a | b) for a, b in combinations(masks, 2)]
    groups = F.explode(F.array(*(F.struct(F.lit(m).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for m in agreed)))
    members = points.select("fingerprint", groups.alias("group")).select("fingerprint", "group.*")
    vantage = members.groupBy("mask", "value").agg(F.min("fingerprint").alias("vantage"), F.max("fingerprint").alias("_last"))
    vantage = vantage.where("vantage != _last").drop("_last")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
    ring = F.floor(distance / (bits + 1)).cast("int")
    rings = F.when(distance % (bits + 1) > 0, F.array(ring, ring + 1)).otherwise(F.array(ring))
    shards = members.join(vantage, ["mask", "value"]).select("mask", "value", "fingerprint", F.explode(rings).alias("ring"))
    shards = shards.select(F.xxhash64("mask", "value", "ring").alias("shard"), "fingerprint")
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_shard_links(bits), "src bigint, dst bigint")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """Every row's ``fingerprint`` and ``component_id``, the smallest key that links reach from it.

    Rows link when their fingerprints differ in at most ``bits`` bits, in chains
    of any length.  Texts without words have fingerprint 0 and link like others.
    Rows without a key keep their fingerprint, and count for no component's id.
    """
    checkpoint_dir(df.sparkSession)
    marked = fingerprints(df, key, text, shingle_words).checkpoint()
    heads = marked.groupBy("fingerprint").agg(F.min(key).alias("_head"))
    nodes = heads.select(F.col("fingerprint").alias("node"))
    components = connected_components(nodes, fingerprint_links(heads.select("fingerprint"), bits))
    labelled = heads.join(components, heads["fingerprint"] == components["node"]).select("fingerprint", "component", "_head")
    smallest = labelled.groupBy("component").agg(F.min("_head").alias("component_id"))
    names = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(key, "fingerprint", "component_id")


def document_components(documents: DataFrame) -> DataFrame:
    """Near-duplicate components of all documents, with fingerprints as hexadecimal digits."""
    found = near_duplicates(documents)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
