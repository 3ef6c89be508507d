"""Headed CSV export and typed CSV read-back.

Text keeps commas, quotes, accents and surrounding blanks (Spark's writer
trims blanks unless told not to); nulls are written as empty fields and empty
text as a quoted empty string, so both survive a round trip; zone-less
timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from ..functions.parse import typed_from_text

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Stand-in the reader gives a quoted empty field (a control character no text holds).
EMPTY_MARK = "\u0001"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, blanks: str = "null") -> DataFrame:
    """Read a headed CSV folder as text, then type each column by ``schema``, by position.

    Columns are read as strings and typed with the never-failing parsers, so
    a value the reader cannot parse becomes null instead of failing the job.
    ``blanks="zero"`` loads empty fields the way a database load does: 0 in
    numeric columns and empty text in string columns; the default keeps
    them null.
    """
    if blanks not in ("null", "zero"):
        raise ValueError("blanks must be 'null' or 'zero'")
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    # The writer puts empty text in quotes and nulls as nothing; the reader
    # gives a quoted empty field the marker below, so the two stay apart.
    options = dict(CSV_OPTIONS, multiLine="true", emptyValue=EMPTY_MARK)
    raw = spark.read.options(**options).schema(text).csv(path)
    cols = [F.when(raw[f.name] == EMPTY_MARK, F.lit("")).otherwise(raw[f.name]).alias(f.name) for f in schema.fields]
    restored = raw.select(*cols)
    typed = [typed_from_text(restored[f.name], f.dataType) for f in schema.fields]
    if blanks == "zero":
        typed = [
            F.when(restored[f.name].isNull(), F.lit("" if isinstance(f.dataType, StringType) else 0).cast(f.dataType)).otherwise(t)
            if isinstance(f.dataType, (StringType, NumericType))
            else t
            for f, t in zip(schema.fields, typed)
        ]
    return restored.select(*[t.alias(f.name) for f, t in zip(schema.fields, typed)])
