"""Load a landing folder's workbooks and CSV feeds into the six typed raw tables, delivery by delivery.

Under the loader's root lie ``raw/<table>``, ``quarantine``, ``report`` and
``files`` (the files loaded so far), each with one folder per kind of file and
delivery.  A run loads the files that ``files`` does not list yet as the next
delivery and lists them last.  A run that stops before that is repeated under
the same number and replaces what it left, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import path_join
from ..sources.inbox import decode_files, of_kind
from ..sources.layers import path_exists
from .sheets import load_report, routed_rows, sheet_names, type_cells

DELIVERY = "kind string, delivery int"
FILES = f"workbook string, {DELIVERY}"
REPORT = f"target_table string, workbook string, rows_loaded long, bad_cells long, {DELIVERY}"


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """The files loaded so far, with their deliveries."""
    path = path_join(root, "files")
    return spark.read.schema(FILES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], FILES)


def quarantine(decoded: DataFrame, rows: DataFrame, routed: DataFrame) -> DataFrame:
    """Damaged files, and sheets that feed no table, with the reason."""
    damaged = decoded.where("problem is not null").select("workbook", "sheet_name", F.col("problem").alias("reason"))
    reason = F.when(F.col("status") == "ok", "no such table").otherwise(F.concat("status", F.lit(" name")))
    unused = sheet_names(rows).where("data_rows > 0").join(
        routed.select("workbook", "sheet_name").distinct(), ["workbook", "sheet_name"], "left_anti"
    )
    return damaged.unionByName(unused.select("workbook", "sheet_name", reason.alias("reason")))


def load_files(spark: SparkSession, files: DataFrame, kind: str, root: str) -> DataFrame:
    """Load the new ones of ``files`` (path, content) of one kind, ``csv`` or ``xlsx``.

    Returns (target_table, workbook, rows_loaded, bad_cells) for all of
    ``files``, those that earlier runs loaded included.
    """
    done = _finished(spark, root).where(F.col("kind") == kind)
    paths = of_kind(files, kind).select(F.col("path").alias("workbook")).distinct()
    new = paths.join(done, "workbook", "left_anti")
    if not new.isEmpty():
        last = done.agg(F.max("delivery")).first()[0]
        delivery = 0 if last is None else last + 1

        def store(df: DataFrame, *table: str) -> DataFrame:
            path = path_join(root, *table, f"kind={kind}", f"delivery={delivery}")
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        fresh = files.join(new.withColumnRenamed("workbook", "path"), "path", "left_semi")
        decoded = store(decode_files(fresh, kind), "decoded")
        rows = decoded.where("problem is null").drop("problem")
        routed = store(routed_rows(rows).hint("rebalance", "target_table"), "routed")
        for table, schema in schemas.LAYER_TABLES.items():
            store(type_cells(routed.where(F.col("target_table") == table), schema), "raw", table)
        store(quarantine(decoded, rows, routed), "quarantine")
        store(load_report(routed), "report")
        store(new.coalesce(1), "files")  # one file, so the delivery counts as a whole or not at all
    if not path_exists(spark, path_join(root, "report")):
        return spark.createDataFrame([], REPORT).drop("kind", "delivery")
    report = spark.read.schema(REPORT).parquet(path_join(root, "report")).where(F.col("kind") == kind)
    return report.join(paths, "workbook", "left_semi").select("target_table", "workbook", "rows_loaded", "bad_cells")


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw table over all finished deliveries."""
    schema = schemas.LAYER_TABLES[table]
    path = path_join(root, "raw", table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    stored = spark.read.schema(f"{columns}, {DELIVERY}").parquet(path)
    finished = _finished(spark, root).select("kind", "delivery").distinct()
    return stored.join(finished, ["kind", "delivery"], "left_semi").select(*schema.names)
