"""Bring the raw tables and the cleaned ranks up to date with each delivery, reading only what it touches.

Under ``root`` lie ``rows/<table>``, every distinct row ever delivered with a hash
of itself, and ``clean``, the cleaned ranks.  Both are divided by run and by day (tables
without a day by a hash of their key).  New rows are told from known ones by
the hashes stored for the same days, so no other column and no other day is read.  A
run adds folders and lists its files last; until then it doesn't count, and the
next run replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.quality import row_hashes
from ..session import path_join
from ..sources.inbox import decode_files
from ..sources.layers import path_exists
from .cleaning import clean_distinct, has_category
from .inbox import quarantine
from .sheets import routed_rows, type_cells

#: What a table's stored rows are divided by: their day, or a hash of their key.
DAYS = {"sales": "activity_day", "glance_views": "activity_day", "price_changes": "change_date", "sales_rank": "timestamp"}
BUCKETS = 16
HASHES = ["row_hash", "row_hash_2"]
FILES = "path string, run int"
REPORT = "delivery string, target_table string, rows_loaded bigint, rows_new bigint, rows_kept bigint, run int"


def delivery_of(path: Column) -> Column:
    """The path before its third slash, or empty text."""
    return F.when(F.size(F.split(path, "/")) > 3, F.substring_index(path, "/", 3)).otherwise("")


def _part(table: str) -> Column:
    if table in DAYS:
        return F.coalesce(F.to_date(DAYS[table]).cast("string"), F.lit("none"))
    return F.pmod(F.xxhash64("product_id"), F.lit(BUCKETS)).cast("string")


def _finished(spark: SparkSession, root: str) -> DataFrame:
    path = path_join(root, "files")
    return spark.read.schema(FILES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], FILES)


def _stored(spark: SparkSession, root: str, schema, *table: str) -> DataFrame | None:
    """The rows of a table that finished runs stored, or None."""
    path = path_join(root, *table)
    if not path_exists(spark, path):
        return None
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    runs = [r.run for r in _finished(spark, root).select("run").distinct().collect()]
    rows = spark.read.schema(f"{columns}, delivery string, row_hash bigint, row_hash_2 bigint, run int, part string").parquet(path)
    return rows.where(F.col("run").isin(runs))


def known_hashes(spark: SparkSession, root: str, table: str, parts: list[str]) -> DataFrame | None:
    """Hashes of the stored rows in some parts of a table."""
    rows = _stored(spark, root, schemas.LAYER_TABLES[table], "rows", table)
    return None if rows is None else rows.where(F.col("part").isin(parts)).select(*HASHES)


def _write(rows: DataFrame, root: str, run: int, *table: str) -> None:
    rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(path_join(root, *table, f"run={run}"))


def _add_rows(spark: SparkSession, routed: DataFrame, root: str, table: str, run: int) -> None:
    """Store the distinct rows of one table that no earlier run stored, each with the first delivery that brought it."""
    schema = schemas.LAYER_TABLES[table]
    typed = type_cells(routed.where(F.col("target_table") == table), schema, keep=["delivery"])
    fresh = typed.groupBy(*schema.names).agg(F.min("delivery").alias("delivery"))
    hashes = [h.alias(name) for h, name in zip(row_hashes(schema.names), HASHES, strict=True)]
    fresh = fresh.select("*", *hashes, _part(table).alias("part"))
    if path_exists(spark, path_join(root, "rows", table)):
        touched = [r.part for r in typed.select(_part(table).alias("part")).distinct().collect()]
        fresh = fresh.join(known_hashes(spark, root, table, touched), HASHES, "left_anti")
    _write(fresh, root, run, "rows", table)


def refresh(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Load the new ones of ``files`` (path, content) and report every delivery so far.

    Returns (delivery, target_table, rows_loaded, rows_new, rows_current): rows
    delivered, distinct rows that no earlier delivery brought, and the size of the current table
    after the delivery.  Several new deliveries in one run give the
    same as one run each.  A file that comes after later deliveries were loaded counts towards its
    own delivery, but only its unknown rows are new.
    """
    paths = files.select("path").distinct().where(F.lower("path").rlike(r"\.(csv|xlsx)\z"))
    done = _finished(spark, root)
    new = paths.join(done, "path", "left_anti")
    if not new.isEmpty():
        last = done.agg(F.max("run")).first()[0]
        run = 0 if last is None else last + 1

        def store(df: DataFrame, name: str) -> DataFrame:
            path = path_join(root, name, f"run={run}")
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        fresh = files.join(new, "path", "left_semi")
        decoded = store(decode_files(fresh, "csv").unionByName(decode_files(fresh, "xlsx")), "decoded")
        rows = decoded.where("problem is null").drop("problem")
        routed = store(routed_rows(rows).withColumn("delivery", delivery_of(F.col("workbook"))), "routed")
        store(quarantine(decoded, rows, routed), "quarantine")
        counts = []
        for table, schema in schemas.LAYER_TABLES.items():
            _add_rows(spark, routed, root, table, run)
            # The schema also holds where a run brought no row, and so left no file.
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            added = spark.read.schema(f"{columns}, delivery string, part string").parquet(path_join(root, "rows", table, f"run={run}"))
            kept = F.lit(True)
            if table == "sales_rank":
                kept = has_category()
                _write(clean_distinct(added, keep=["delivery", "part"]), root, run, "clean")
            counted = added.groupBy("delivery").agg(F.count("*").alias("rows_new"), F.count_if(kept).alias("rows_kept"))
            counts.append(counted.withColumn("target_table", F.lit(table)))
        every = counts[0]
        for counted in counts[1:]:
            every = every.unionByName(counted)
        loaded = routed.groupBy("delivery", "target_table").agg(F.count("*").alias("rows_loaded"))
        store(loaded.join(every, ["delivery", "target_table"], "left").na.fill(0), "report")
        store(new.coalesce(1), "files")  # one file, so the run counts as a whole or not at all
    return delivery_report(spark, root)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery so far brought, and how large it left the current tables."""
    path = path_join(root, "report")
    report = spark.read.schema(REPORT).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REPORT)
    report = report.join(_finished(spark, root).select("run").distinct(), "run", "left_semi")
    report = report.groupBy("delivery", "target_table").agg(*(F.sum(c).alias(c) for c in ("rows_loaded", "rows_new", "rows_kept")))
    so_far = F.sum("rows_kept").over(Window.partitionBy("target_table").orderBy("delivery"))
    return report.select("delivery", "target_table", "rows_loaded", "rows_new", so_far.alias("rows_current"))


def current_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The distinct rows of all deliveries so far; ranks are cleaned."""
    schema = schemas.SALES_RANK if table == "sales_rank" else schemas.LAYER_TABLES[table]
    rows = _stored(spark, root, schema, *(["clean"] if table == "sales_rank" else ["rows", table]))
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.names)
