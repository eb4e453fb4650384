"""Column names, declared schemas and the fixed parameters of the review workload.

Vocabulary: a *user* is a reviewer (``author_id``), an *item* is a product
(``product_id``) and a *segment* is a skin type.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = "author_id"
ITEM = "product_id"
RATING = "rating"
FLAG = "is_recommended"
DATE = "review_date"
SEGMENT = "skin_type"
TONE = "skin_tone"
USER_SEGMENT = "user_skin_type"
USER_COUNT = "user_review_count"
USER_IDX = "user_idx"
ITEM_IDX = "item_idx"

# Columns of one exported review line, in export order.
RAW_REVIEW_COLUMNS = (
    "author_id",
    "rating",
    "is_recommended",
    "helpfulness",
    "total_feedback_count",
    "total_pos_feedback_count",
    "total_neg_feedback_count",
    "submission_time",
    "review_text",
    "review_title",
    "skin_tone",
    "skin_type",
    "product_id",
)

# Columns of one catalog listing, in export order.
RAW_CATALOG_COLUMNS = (
    "product_id",
    "product_name",
    "brand_id",
    "brand_name",
    "loves_count",
    "price_usd",
    "size",
    "ingredients",
    "primary_category",
    "secondary_category",
)

# Raw columns that ingest needs; a review shard lacking one is rejected.
REQUIRED_REVIEW_COLUMNS = (
    "author_id",
    "product_id",
    "rating",
    "is_recommended",
    "submission_time",
    "skin_type",
    "skin_tone",
)

REQUIRED_CATALOG_COLUMNS = (
    "product_id",
    "product_name",
    "brand_name",
    "primary_category",
    "secondary_category",
    "price_usd",
    "loves_count",
)

# Typed review row kept by ingest.
REVIEW_COLUMNS = (USER, ITEM, RATING, FLAG, DATE, SEGMENT, TONE)

# Typed product row kept by ingest.
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "brand_name",
    "primary_category",
    "secondary_category",
    "price_usd",
    "loves_count",
)

INTERACTION_COLUMNS = REVIEW_COLUMNS + (USER_COUNT, USER_SEGMENT)


def string_schema(names) -> T.StructType:
    """An all-string schema: how a header CSV reader sees every column."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


RAW_REVIEW_SCHEMA = string_schema(RAW_REVIEW_COLUMNS)
RAW_CATALOG_SCHEMA = string_schema(RAW_CATALOG_COLUMNS)

# Reviews received as events after the exported files.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("author_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("rating", T.IntegerType(), True),
        T.StructField("is_recommended", T.DoubleType(), True),
        T.StructField("skin_type", T.StringType(), True),
        T.StructField("skin_tone", T.StringType(), True),
        T.StructField("review_time", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

# Evaluation protocol: top-k lists cut from n candidates, users with at least
# MIN_REVIEWS interactions are tested on their newest one.
TOP_K = 10
N_CANDIDATES = 100
MIN_REVIEWS = 5

# Matrix factorisation defaults (implicit feedback, rating as confidence).
ALS_RANK = 32
ALS_MAX_ITER = 10
ALS_REG = 0.1
ALS_ALPHA = 10.0
ALS_SEED = 42

# Names of the three compared recommenders, as printed in the results table.
METHOD_GLOBAL = "Most popular overall"
METHOD_SEGMENT = "Most popular for skin type"
METHOD_ALS = "ALS"

# Report sizes: top products per segment in the report and in the leaders view.
REPORT_TOP_N = 20
LEADERS_TOP_N = 3

# Default day that separates train from test in the global time split.
DEFAULT_CUTOFF = "2022-01-01"
