"""Exact duplicates by progressive refinement: length, then a prefix's hash, then the whole text's hash.

Texts are equal when they are identical without ASCII white space.  Only small
columns are shuffled; the texts stay where they are scanned.  Counts combine
before the shuffle, so a group that holds a third of all rows is no hot key.
They are stored first, so that all steps together read the texts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Characters of the normalised text that the second step compares.
PREFIX_CHARS = 256


def without_space(text: Column) -> Column:
    """The text without ASCII white space; a missing text is empty."""
    return reduce(lambda left, space: F.replace(left, F.lit(space), F.lit("")), " \n\t\r\v\f", F.coalesce(text, F.lit("")))


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's group of equal texts.

    Returns one row for each row of ``df``: ``key``, ``keep_id`` (the key of
    the row that stays: most characters in the original text, then smallest
    key), ``group_size``, ``kept`` and ``text_sha256``.  Missing texts count as
    empty and equal each other.  Rows that repeat the staying row's key are kept
    with it.  A missing key is larger than any other, and is kept only if its group
    has no other key.
    """
    checkpoint_dir(df.sparkSession)
    plain = without_space(F.col(text))
    rows = df.select(
        F.col(key).alias("_key"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"),
        F.length(plain).alias("_length"),
        F.xxhash64(F.substring(plain, 1, PREFIX_CHARS)).alias("_prefix"),
        F.sha2(plain, 256).alias("_hash"),
    ).checkpoint()
    repeated = F.count("*") > 1
    lengths = rows.groupBy("_length").agg(repeated.alias("_more")).where("_more")
    same_length = rows.join(lengths, "_length", "left_semi")
    prefixes = same_length.groupBy("_length", "_prefix").agg(repeated.alias("_more")).where("_more")
    same_prefix = same_length.join(prefixes, ["_length", "_prefix"], "left_semi")
    order = F.struct((-F.col("_chars")).alias("chars"), F.col("_key").isNull().alias("missing"), F.col("_key").alias("key"))
    groups = (
        same_prefix.groupBy("_hash")
        .agg(F.count("*").alias("group_size"), F.min(order)["key"].alias("keep_id"))
        .where("group_size > 1")
    )
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("_key")).otherwise(F.col("keep_id"))
    return rows.join(groups, "_hash", "left").select(
        F.col("_key").alias(key),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("_key").eqNullSafe(keep).alias("kept"),
        F.col("_hash").alias("text_sha256"),
    )
