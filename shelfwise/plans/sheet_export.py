"""Write split sheet rows as one headed CSV folder per dataset, plus a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_join
from ..sources.csv import export_csv
from ..sources.layers import Layers
from .sheets import dataset_columns, quarantined_rows, sheet_split


def write_sheet_datasets(spark: SparkSession, sheet_rows: DataFrame, root: str) -> DataFrame:
    """Split ``sheet_rows`` and write each dataset as CSV under ``root/datasets/<name>``.

    Each dataset's columns follow its sheets' header order.  Sheets with an
    empty or colliding name go to ``root/quarantine`` with the reason.  The
    split rows are stored once as Parquet and returned; they are sorted by
    dataset, so that each export skips the other datasets' row groups.  Only the
    list of dataset names and their header columns, a handful of rows, reaches
    Spark's driver.
    """
    layers = Layers(spark, root, prefix="sheets_")
    rows = sheet_split(sheet_rows).hint("rebalance", "dataset")
    split = layers.write("split", "sheet_rows", rows.sortWithinPartitions("dataset", "workbook", "sheet_name", "row_no"))
    layers.write("split", "quarantine", quarantined_rows(sheet_rows))
    columns: dict[str, list[tuple[int, str]]] = {}
    for row in dataset_columns(sheet_rows).collect():
        columns.setdefault(row["dataset"], []).append((row["position"], row["column"]))
    for dataset, cols in sorted(columns.items()):
        ordered = [name for _, name in sorted(cols)]
        rows = split.where(F.col("dataset") == dataset).select(*[F.col("record")[c].alias(c) for c in ordered])
        export_csv(rows, path_join(root, "datasets", dataset))
    return split
