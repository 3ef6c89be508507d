"""Piece ids against the library's encoding of whole texts, and exact round trips."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.pieces import PieceTokenizer, _cut, _traces, _transfers, combine, decode_pieces, document_pieces, encode_pieces
from tests.llm.rows import documents, odd_texts, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def strings(seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = ["aab", "the in er on re at", "abcdefghijklmnopqrstuvwxyz", "01 \n\t-+/=", "éß字🙂a", "aaaa ", "<0x0A>s/"]
    return ["".join(rng.choices(rng.choice(letters), k=rng.randint(0, 150))) for _ in range(60)]


@pytest.mark.parametrize("chunk", [1, 7, 40])
def test_scan_gives_the_librarys_ids(spark, chunk):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = [*strings(chunk), "internationalization" * 9, "x" * 100, "notwithstanding" * 5, prose(60, chunk), "  two   spaces  ", " ", "a▁b " * 9]
    texts = [text.replace(" ", "") if len(text) % 3 == 0 else text for text in texts]
    got = {r.doc_id: r for r in encode_pieces(documents(spark, texts), MODEL, chunk=chunk).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text) and got[i].round_trip, text


def test_long_prose_is_encoded_in_chunks(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = [prose(20_000, 5), prose(9_000, 6).replace(" ", "\n", 50), "x" * 45_000]
    got = {r.doc_id: r.ids for r in encode_pieces(documents(spark, [*texts, *texts]), MODEL).collect()}
    assert got == {i: library.encode(t) for i, t in enumerate([*texts, *texts])}


def test_transfers_combine_in_any_order():
    text = " " + "recompressions and internationally" * 2
    tokenizer = PieceTokenizer(MODEL)
    cuts = [(0, 9), (9, 40), (40, len(text))]
    a, b, c = (tokenizer.transfer(text, i, j) for i, j in cuts)
    second, third = ([(end - at, piece) for end, piece in tokenizer.entries(text, at)] for at in (9, 40))
    assert combine(combine(a, b, second), c, third) == combine(a, combine(b, c, third), second)
    assert len(combine(combine(a, b, second), c, third)) == 1


def test_chunks_are_handled_a_few_at_a_time():
    texts = pa.RecordBatch.from_pydict({"key": range(40), "text": [prose(20_000, 5)] * 40})
    chunks = pa.Table.from_batches(_cut(1 << 20, MODEL)([texts])).combine_chunks()
    assert len(chunks.to_batches()) == 1 and chunks.nbytes > 3 << 20
    found = list(_transfers(MODEL)(chunks.to_batches()))
    exits = [json.dumps(json.loads(x)[1][0][0]) for rows in found for x in rows["transfer"].to_pylist()]
    chunks = chunks.append_column("entry", pa.array(['[0, ""]'] * 40)).append_column("exit", pa.array(exits))
    traced = list(_traces(MODEL)(chunks.combine_chunks().to_batches()))
    assert len(found) > 3 and len(traced) > 3
    assert all(all(rows["round_trip"].to_pylist()) for rows in traced)


def test_documents_round_trip(spark):
    texts = odd_texts() + strings(9) + [prose(500, 3), "a▁b  c "]
    library = SentencePieceProcessor(model_file=MODEL)
    docs = documents(spark, texts)
    encoded = encode_pieces(docs, MODEL)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, MODEL).collect()} == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    report = document_pieces(docs, MODEL).collect()
    assert len(report) == len(texts) and all(r.round_trip for r in report)
    assert document_pieces(docs.limit(0), MODEL).count() == 0
