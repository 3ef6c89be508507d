"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, in
the columns of ``docs``; the last returns the packed pieces.  ``folder`` holds the
``labels`` table that the quality rules learn from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, jobs, packing, quality, secrets, simhash
from shelfwise.session import checkpoint_dir, path_join


def _identified(docs: DataFrame) -> DataFrame:
    """Each document as one column, beside a ``row`` that differs wherever ids or texts do.

    Ids alone may repeat or be missing.  Documents without an id come last in order.
    """
    # All parts can be null, as in what Python tasks return; else a join of the two would shuffle the texts again.
    no_id = F.when(F.col("doc_id").isNull(), True).alias("no_id")
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash")
    row = F.struct(no_id, "doc_id", text_hash)
    return docs.select(row.alias("row"), F.struct("*").alias("document"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents but those whose ``row`` is in ``dropped``; of several with equal ids and texts, one stays."""
    return rows.dropDuplicates(["row"]).join(dropped.select("row"), "row", "left_anti").select("document.*")


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    model = quality.learn_lines(docs, jobs.read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _identified(docs)
    copies = exact_dedup.exact_duplicates(rows.select("row", "document.text"), "row")
    return _without(rows, copies.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by id, of each near-duplicate component."""
    rows = _identified(docs)
    members = simhash.near_duplicates(rows.select("row", "document.text"), "row")
    return _without(rows, members.where("row != component_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets replaced by their kinds in brackets."""
    return secrets.redact_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, jobs.word_vocabulary())


STAGES = [
    ("quality rules", drop_poor_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored in the shared checkpoint folder."""
    docs = jobs.read_table(spark, folder, "documents")
    store = path_join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        out = path_join(store, str(number))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
