"""Known labels for the scraped category labels that the mapping misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import CATEGORY_GROUPS, replace_category_text
from .cleaning import category_recode

#: Least similarity of a suggestion, in tenths.
LEAST_TENTHS = 3


def triples(text: Column) -> Column:
    """The distinct runs of three characters in a text; a shorter text is its own only run."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def category_suggestions(raw: DataFrame) -> DataFrame:
    """Each unmapped raw label with the known labels most similar to it, their group, and the rows it would rescue.

    Labels are compared by their shared runs of three characters, without regard to case and outer
    blanks.  Equally similar known labels give a row each; a label without one that is similar enough gives
    one row of nulls.  The known labels are a fixed, short list, so they travel to the labels.
    """
    plain = lambda label: F.lower(F.trim(label))
    unknown = category_recode(raw).where("category_group is null").select("category", "rows")
    unknown = unknown.withColumn("_triples", triples(plain(replace_category_text(F.col("category")))))
    known = raw.sparkSession.createDataFrame([(label, group) for group, labels in CATEGORY_GROUPS.items() for label in labels], "suggestion string, category_group string")
    known = known.withColumn("_known", triples(plain(F.col("suggestion"))))
    shared = unknown.select("category", F.size("_triples").alias("_n"), F.explode("_triples").alias("_triple")).join(
        F.broadcast(known.select("suggestion", "category_group", F.size("_known").alias("_m"), F.explode("_known").alias("_triple"))), "_triple"
    )
    common = F.count("*")
    pairs = shared.groupBy("category", "suggestion", "category_group", "_n", "_m").agg(common.alias("_common"))
    pairs = pairs.withColumn("_all", F.col("_n") + F.col("_m") - F.col("_common")).where(10 * F.col("_common") >= LEAST_TENTHS * F.col("_all"))
    pairs = pairs.select("category", "suggestion", "category_group", (F.col("_common") / F.col("_all")).alias("similarity"))
    best = pairs.groupBy("category").agg(F.max("similarity").alias("similarity"))
    return unknown.join(pairs.join(best, ["category", "similarity"]), "category", "left").select("category", "suggestion", "category_group", "similarity", "rows")
