"""Schemas of the retail feeds and of the tables the jobs write.

Every field is nullable: the feeds arrive dirty and the jobs decide what a
missing value means.  Identifiers are ``bigint``, ISBNs stay text (legacy
ISBN-10 values may end in ``X``) and scrape times carry no time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


PRODUCT_METADATA = _struct(
    ("product_id", LongType()),
    ("isbn", StringType()),
    ("product_title", StringType()),
    ("author_name", StringType()),
    ("price", DoubleType()),
    ("format", StringType()),
    ("division", StringType()),
    ("imprint", StringType()),
)

ASIN_LOOKUP = _struct(("product_id", LongType()), ("asin", StringType()))

PRICE_CHANGES = _struct(
    ("product_id", LongType()),
    ("change_date", DateType()),
    ("price_from", DoubleType()),
    ("price_to", DoubleType()),
)

UNIT_SALES = _struct(
    ("activity_day", DateType()),
    ("product_id", LongType()),
    ("ordered_units", IntegerType()),
)

GLANCE_VIEWS = _struct(
    ("activity_day", DateType()),
    ("product_id", LongType()),
    ("glance_views", IntegerType()),
)

RANK_SCRAPES = _struct(
    ("timestamp", TimestampNTZType()),
    ("sales_rank", IntegerType()),
    ("asin", StringType()),
    ("category", StringType()),
    ("region", StringType()),
    ("pages", IntegerType()),
    ("stockmessage", StringType()),
    ("avg_review_score", DoubleType()),
    ("no_reviews", IntegerType()),
)

# The rank table after cleaning: region dropped, stock text renamed.
SALES_RANK = _struct(
    ("timestamp", TimestampNTZType()),
    ("sales_rank", IntegerType()),
    ("asin", StringType()),
    ("category", StringType()),
    ("pages", IntegerType()),
    ("stock_message", StringType()),
    ("avg_review_score", DoubleType()),
    ("no_reviews", IntegerType()),
)

METADATA_ASIN = StructType(PRODUCT_METADATA.fields + [StructField("asin", StringType(), True)])

SHEET_ROWS = _struct(
    ("workbook", StringType()),
    ("sheet_name", StringType()),
    ("row_no", IntegerType()),
    ("cells", ArrayType(StringType(), True)),
)

# Files of a landing folder with their bytes.
INBOX_FILES = _struct(("path", StringType()), ("content", BinaryType()))

# Feed name -> schema, as the feeds are stored.
FEEDS = {
    "product_metadata": PRODUCT_METADATA,
    "asin_lookup": ASIN_LOOKUP,
    "price_changes": PRICE_CHANGES,
    "unit_sales": UNIT_SALES,
    "glance_views": GLANCE_VIEWS,
    "rank_scrapes": RANK_SCRAPES,
    "sheet_rows": SHEET_ROWS,
    "inbox_files": INBOX_FILES,
}

# Names of the tables as the workbook sheets and the layers call them, with
# the schema each is typed into.
LAYER_TABLES = {
    "sales": UNIT_SALES,
    "glance_views": GLANCE_VIEWS,
    "sales_rank": RANK_SCRAPES,
    "metadata": PRODUCT_METADATA,
    "price_changes": PRICE_CHANGES,
    "asin_lookup": ASIN_LOOKUP,
}
