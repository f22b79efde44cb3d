"""Schemas and column orders of the messages, events and curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of one JSON sales event, in their declared order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("order_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("store_region", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("is_test_event", T.BooleanType()),
        T.StructField("source_system", T.StringType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# A topic record as a Kafka source (or a dump of the topic) delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LINEAGE_FIELDS = ["topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]
LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
)

# Decoded event followed by its topic lineage.
DECODED_FIELDS = EVENT_FIELDS + LINEAGE_FIELDS

# Columns added by cleaning, in table order.
CLEAN_FIELDS = [
    "event_id", "event_time", "event_timestamp", "ingestion_timestamp", "order_id",
    "customer_id", "customer_email", "product_id", "category", "quantity", "unit_price",
    "order_amount", "computed_order_amount", "currency", "payment_method", "sales_channel",
    "store_region", "ip_address", "is_test_event", "source_system", "is_valid_quantity",
    "is_valid_amount", "is_amount_consistent", "quality_status",
] + LINEAGE_FIELDS

# The 30 columns of an enriched event and the 31 of the fact and error tables.
ENRICHED_FIELDS = CLEAN_FIELDS[:24] + ["anomaly_reason", "is_anomaly"] + LINEAGE_FIELDS
FACT_FIELDS = ENRICHED_FIELDS + ["batch_id"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("order_amount", T.DoubleType()),
        T.StructField("computed_order_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("store_region", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("is_test_event", T.BooleanType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("is_valid_quantity", T.BooleanType()),
        T.StructField("is_valid_amount", T.BooleanType()),
        T.StructField("is_amount_consistent", T.BooleanType()),
        T.StructField("quality_status", T.StringType()),
        T.StructField("anomaly_reason", T.StringType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

METRIC_FIELDS = [
    "window_start", "window_end", "sales_channel", "category", "currency", "order_count",
    "gross_sales", "avg_order_value", "unique_customers", "anomaly_count",
]
METRIC_LOG_FIELDS = METRIC_FIELDS + ["batch_id"]
METRIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("gross_sales", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("anomaly_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
METRIC_KEYS = ["window_start", "sales_channel", "category", "currency"]

# The ten columns of the anomaly feed.
FEED_FIELDS = [
    "event_timestamp", "order_id", "customer_id", "product_id", "category", "quantity",
    "order_amount", "currency", "sales_channel", "anomaly_reason",
]

INSIGHT_FIELDS = ["insight_id", "generated_at"] + FEED_FIELDS + [
    "risk_score", "risk_level", "anomaly_explanation", "recommended_action", "model_provider",
]
INSIGHT_SCHEMA = T.StructType(
    [
        T.StructField("insight_id", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("anomaly_reason", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("anomaly_explanation", T.StringType()),
        T.StructField("recommended_action", T.StringType()),
        T.StructField("model_provider", T.StringType()),
    ]
)
