"""Deal rows out to tasks in parts of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Examples that one training task holds in memory.
PART_ROWS = 250_000
#: Rows of a table that one task groups in memory, and as many as it may group before a shuffle gets over DIRECT_PARTS parts.
GROUPED_ROWS = 500_000
MOST_GROUPED_ROWS = 1_500_000
#: Up to this many parts, a shuffle writes rows straight to its files; for more, it first sorts them in memory.
DIRECT_PARTS = 200


def in_small_parts(examples: DataFrame, rows: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``examples``, which are ``rows`` many, in parts of about ``part_rows`` at most; few examples stay as they are.

    Stored columns take a few bytes a row and the vectors made of them a hundred, so
    parts that are small as files can be large for the tasks that train on them.
    """
    if rows <= part_rows:
        return examples
    return examples.repartition(max(math.ceil(rows / part_rows), examples.sparkSession.sparkContext.defaultParallelism))


def together(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out so that rows equal in ``keys`` meet, in more parts the more rows it has.

    A session's fixed number of shuffle partitions would let the parts grow with the table, until
    grouping them no longer fits in memory.  ``df`` is counted first, so it should be a stored table.
    """
    rows = df.count()
    parts = max(min(math.ceil(rows / GROUPED_ROWS), DIRECT_PARTS), math.ceil(rows / MOST_GROUPED_ROWS))
    if parts <= 1:
        return df.repartition(*keys)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)
