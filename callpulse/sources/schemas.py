"""Declared schemas of the raw and derived tables, and the closed vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("quantity", T.LongType()),
])

CALL_TRANSCRIPTS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("call_date", T.DateType()),
    T.StructField("transcript", T.StringType()),
])

CALL_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("call_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("call_date", T.DateType()),
    T.StructField("transcript", T.StringType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
])

CALL_LABELS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("call_id", T.LongType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

STAGED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
])

RAW_TABLES = {
    "customers": CUSTOMERS,
    "transactions": TRANSACTIONS,
    "call_transcripts": CALL_TRANSCRIPTS,
    "call_updates": CALL_UPDATES,
    "customer_updates": CUSTOMER_UPDATES,
    "call_labels": CALL_LABELS,
    "staged_files": STAGED_FILES,
    "products": PRODUCTS,
}

# Primary key column of each of the three loaded raw tables.
RAW_KEYS = {
    "customers": "customer_id",
    "transactions": "transaction_id",
    "call_transcripts": "call_id",
}

ENRICHED_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("call_date", T.DateType()),
    T.StructField("transcript", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("overall_sentiment", T.StringType()),
    T.StructField("call_category", T.StringType()),
])

#: Calls with their labels, before a customer profile is attached.
LABELLED_CALLS = T.StructType([
    *CALL_TRANSCRIPTS.fields,
    T.StructField("overall_sentiment", T.StringType()),
    T.StructField("call_category", T.StringType()),
])

#: Calls summed per customer; sums over different calls can be merged.
CALL_SUMS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    *[T.StructField(count, T.LongType()) for count in ("total_calls", "score_sum", "score_count", "negative_call_count")],
    T.StructField("latest", T.StructType([
        T.StructField("call_date", T.DateType()), T.StructField("call_id", T.LongType()),
        T.StructField("overall_sentiment", T.StringType()), T.StructField("call_category", T.StringType())])),
    T.StructField("latest_negative", T.StructType([
        T.StructField("call_date", T.DateType()), T.StructField("call_id", T.LongType()),
        T.StructField("call_category", T.StringType()), T.StructField("transcript", T.StringType())])),
])

CUSTOMER_INSIGHTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("avg_sentiment_score", T.DecimalType(4, 2)),
    T.StructField("latest_call_sentiment", T.StringType()),
    T.StructField("latest_call_date", T.DateType()),
    T.StructField("latest_call_category", T.StringType()),
    T.StructField("sentiment_trend", T.StringType()),
    T.StructField("negative_call_count", T.LongType()),
    T.StructField("last_negative_date", T.DateType()),
    T.StructField("last_negative_category", T.StringType()),
    T.StructField("last_negative_transcript", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_spend", T.DecimalType(21, 2)),
    T.StructField("avg_spend_per_txn", T.DecimalType(11, 2)),
    T.StructField("last_purchase_date", T.DateType()),
])

# Sentiment labels of a whole call.
SENTIMENTS = ["positive", "neutral", "mixed", "negative"]

# Support categories, in their declared order (earlier wins ties).
CATEGORIES = [
    "Order Status",
    "Product Issue",
    "Return or Exchange",
    "Billing or Refund",
    "Shipping or Tracking",
    "Loyalty or Rewards",
    "Product Inquiry",
    "Cancellation",
    "Feedback or Complaint",
    "Website Issue",
]

# Customer sentiment trend values.
TRENDS = ["TRENDING UP", "TRENDING DOWN", "STABLE"]
