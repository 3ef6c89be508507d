"""Jump consistent hashing against the published algorithm, and gapless slots."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.llm.sharding import assign_shards, document_shards, jump_shard
from tests.llm.rows import documents, odd_texts


def published(key: int, buckets: int) -> int:
    key, b, j = key % 2**64, -1, 0
    while j < buckets:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_shards_follow_the_published_algorithm(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(10**12, 10**12 + 300)]
    for n in (1, 2, 24, 25, 1000):
        rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", jump_shard(F.col("k"), n)).collect()
        assert all(s == published(k, n) for k, s in rows)


def test_growing_moves_rows_only_into_the_new_shard_and_slots_have_no_gaps(spark):
    rows = assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), shards=24).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    assert 500 < sum(r.grown_shard == 24 for r in rows) < 1100
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_all_keep_a_place(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in document_shards(documents(spark, texts)).collect()}
    assert {i: r["size"] for i, r in got.items()} == {i: len((t or "").encode()) + 8 for i, t in enumerate(texts)}
    keys = spark.createDataFrame([(None, 1), (5, 2), (5, 3)], "doc_id long, shard long")
    found = assign_shards(keys).collect()
    assert Counter(r.doc_id for r in found) == {None: 1, 5: 2}
    assert len({(r.shard, r.slot) for r in found}) == 3
    assert assign_shards(keys.limit(0)).count() == 0
