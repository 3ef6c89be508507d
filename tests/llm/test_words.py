"""Hashes of words: also long ones that were made up to collide get different hashes."""

from __future__ import annotations

import os

from shelfwise.llm.packing import token_pieces
from shelfwise.llm.quality import quality_report, learn_lines
from shelfwise.llm.words import split_words
from tests.llm.rows import documents, prose

# Two made-up words of 1,024 letters that agree in every rolling hash modulo 2^64.
FIRST = "".join("ab"[i.bit_count() % 2] for i in range(1024))
SECOND = FIRST.translate(str.maketrans("ab", "ba"))


def test_made_up_words_get_hashes_of_their_own():
    a, b, c = split_words([f"{FIRST} {SECOND} {FIRST}".encode()]).hashes().tolist()
    assert a == c != b


def test_made_up_words_are_packed_and_compared_as_what_they_are(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sums = {r.doc_id: r.ids_crc32 for r in token_pieces(documents(spark, [f"{FIRST} {SECOND}", f"{FIRST} {FIRST}"]).coalesce(1), vocabulary).collect()}
    assert sums[0] != sums[1]
    docs = documents(spark, [f"{FIRST}\n{SECOND}\n{FIRST}", prose(50, 1)])
    labels = spark.createDataFrame([(0, 0, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.n_dup_lines for r in quality_report(docs, learn_lines(docs, labels)).collect()} == {0: 1, 1: 0}
