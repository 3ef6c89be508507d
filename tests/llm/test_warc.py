"""Archives: exact round trips, one gzip member a record, and foreign whole-file archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pyarrow.parquet as pq

from shelfwise.llm.files import locate
from shelfwise.llm.warc import archive_pages, normalise_archive, normalise_archives, page_record, read_records, write_archives

PAGES = [
    (5, "http://a.example/x y?q=é", "<p>one</p>"),
    (2, "http://b.example", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (3, "http://c.example\r\nX: y", "é🙂\r\n\r\nWARC/1.1\r\n\r\n" * 3),
    (4, "", ""),
    (7, "u", None),
    (8, "u", "x" * 3_000_000),
]


def test_pages_survive_the_round_trip(spark):
    first = {}
    for page, _, html in sorted(PAGES, key=lambda p: p[0]):
        first.setdefault(html or "", page)
    expected = {}
    for page, _, html in PAGES:
        data = (html or "").encode()
        origin = first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[page] = (len(data), digest, "response" if origin == page else "revisit", None if origin == page else origin)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    got = archive_pages(pages).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == expected and len(got) == len(PAGES)
    assert archive_pages(pages.limit(0)).count() == 0


def test_payloads_and_repeated_or_missing_keys(spark, scratch_dir):
    rows = [(1, "u", "same"), (1, "u", "same"), (2, "u", "same"), (None, "u", "other"), (1, "u", "third")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = normalise_archives(write_archives(pages, f"{scratch_dir}/whole"), f"{scratch_dir}/members")
    got = sorted((r.record_id, r.record_type, bytes(r.payload or b"").decode()) for r in read_records(index).collect())
    assert got == [("<urn:page:1>", "response", "same"), ("<urn:page:1>", "response", "same"), ("<urn:page:1>", "response", "third"),
                   ("<urn:page:2>", "revisit", ""), ("<urn:page:>", "response", "other")]


def test_every_record_becomes_a_member_of_its_own(scratch_dir):
    records = [page_record(i, f"http://x.example/{i}", os.urandom(i * 40_000)) for i in range(30)]
    whole = os.path.join(scratch_dir, "crawl.warc.gz")
    with open(whole, "wb") as out:
        # Two streams in one file, the second cut off within its last record.
        out.write(gzip.compress(b"".join(records[:20])) + gzip.compress(b"".join(records[20:])[:-10]))
    index = normalise_archive(whole, os.path.join(scratch_dir, "out")).to_pylist()
    assert len(index) == 29
    path = locate(index[0]["archive"])[1]
    data = open(path, "rb").read()
    assert [gzip.decompress(data[r["offset"] : r["offset"] + r["size"]]) for r in index] == records[:29]
    assert gzip.decompress(data) == b"".join(records[:29])
    assert pq.read_table(f"{path}.index.parquet").to_pylist() == index
