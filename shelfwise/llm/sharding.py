"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: there is no
ring table, and when shards are appended only the rows that move into the new
ones change place.  The numbers are those of the published 64-bit algorithm
(Lamping and Veach, 2014), so other programs find a row's shard as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numbering import number_rows

#: Multiplier of the published algorithm's 64-bit generator, in two halves of 32 bits.
MULTIPLIER = 2862933555777941757
_HIGH, _LOW = MULTIPLIER >> 32, MULTIPLIER & 0xFFFFFFFF
_32, _16 = 0xFFFFFFFF, 0xFFFF


def _times(a: Column, b: int) -> Column:
    """The low 32 bits of a * b, for factors of 32 bits; a plain product would overflow."""
    low = a.bitwiseAND(F.lit(_16)) * F.lit(b)
    high = (F.shiftright(a, 16) * F.lit(b & _16)).bitwiseAND(F.lit(_16))
    return (low + F.shiftleft(high, 16)).bitwiseAND(F.lit(_32))


def _next(high: Column, low: Column) -> tuple[Column, Column]:
    """The generator's next state, key * MULTIPLIER + 1 modulo 2^64, as halves of 32 bits."""
    part = F.shiftright(low, 16) * F.lit(_LOW)
    total = low.bitwiseAND(F.lit(_16)) * F.lit(_LOW) + F.shiftleft(part.bitwiseAND(F.lit(_16)), 16) + F.lit(1)
    carry = F.shiftright(total, 32) + F.shiftright(part, 16)
    return (carry + _times(high, _LOW) + _times(low, _HIGH)).bitwiseAND(F.lit(_32)), total.bitwiseAND(F.lit(_32))


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a bigint key among ``shards``, from 0; a null key counts as 0."""
    if shards < 1:
        raise ValueError("there must be a shard at least")
    key = F.coalesce(key.cast("bigint"), F.lit(0).cast("bigint"))

    def jump(state: Column, _: Column) -> Column:
        high, low = _next(state["high"], state["low"])
        # The last jump that stays below the number of shards names the shard.
        target = (
            (state["next"] + 1).cast("double") * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1).cast("double"))
        ).cast("bigint")
        moved = F.struct(high.alias("high"), low.alias("low"), state["next"].alias("shard"), target.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    zero = F.lit(0).cast("bigint")
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(F.lit(_32)).alias("low"), zero.alias("shard"), zero.alias("next")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str = "doc_id", shards: int = 24) -> DataFrame:
    """Add ``shard``, the row's ``slot`` in it (gapless from 0), and ``grown_shard``, its place after one more shard is appended.

    Every row stays, repeated keys included; rows without a key share the shard
    of key 0.  Columns of ``df`` with these three names are replaced.
    """
    placed = df.drop("shard", "slot", "grown_shard").withColumns(
        {"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)}
    )
    return number_rows(placed, "shard", key, "slot")


def document_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in a shard by its id; a missing text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    columns = ["doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"]
    return assign_shards(sized, "doc_id", shards).select(*columns)
