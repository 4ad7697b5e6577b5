"""Declared, fully nullable schemas. Inputs are never schema-inferred."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRANSACTION_SCHEMA = StructType([
    StructField("transaction_id", StringType(), True),
    StructField("customer_id", StringType(), True),
    StructField("amount", DoubleType(), True),
    StructField("status", StringType(), True),
    StructField("transaction_time", TimestampType(), True),
    StructField("updated_at", TimestampType(), True),
    StructField("order_date", StringType(), True),
])
TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.fieldNames()

CUSTOMER_SCHEMA = StructType([
    StructField("customer_id", StringType(), True),
    StructField("customer_name", StringType(), True),
    StructField("province", StringType(), True),
    StructField("created_at", TimestampType(), True),
])
CUSTOMER_COLUMNS = CUSTOMER_SCHEMA.fieldNames()

# A broker message as landed from the transaction topic (Kafka's source columns).
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
])

# The JSON body of a message. Times arrive as text and are parsed afterwards.
EVENT_JSON_SCHEMA = StructType([
    StructField("transaction_id", StringType(), True),
    StructField("customer_id", StringType(), True),
    StructField("amount", DoubleType(), True),
    StructField("status", StringType(), True),
    StructField("transaction_time", StringType(), True),
    StructField("updated_at", StringType(), True),
    StructField("order_date", StringType(), True),
])

# Broker lineage kept next to decoded events.
LINEAGE_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]
