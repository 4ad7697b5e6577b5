"""Transaction topic messages: encode rows as keyed JSON, decode landed messages.

The same decoder serves the batch path (a table of landed messages) and the
streaming path (a Kafka or file stream with Kafka's columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType, VariantType

from paylens.functions.money import is_finite
from paylens.sources.files import TIMESTAMP_TEXT
from paylens.sources.schemas import EVENT_JSON_SCHEMA, LINEAGE_COLUMNS, TRANSACTION_COLUMNS

# Only standard JSON: no single quotes, no NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Accepted event time texts: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss',
# each with an optional trailing Z, always read as UTC.
_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})Z?$"


def parse_event_time(c: str | Column) -> Column:
    """Parse an event time text as UTC whatever the session time zone; other text is null."""
    c = F.col(c) if isinstance(c, str) else c
    canonical = F.regexp_replace(c, _EVENT_TIME, "$1 $2Z")
    return F.when(c.rlike(_EVENT_TIME),
                  F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def encode_messages(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One message per row: key is the UTF-8 id (null if null or empty), value UTF-8 JSON.

    Amounts are JSON numbers, with null, NaN or infinite amounts written as
    null; times are 'yyyy-MM-dd HH:mm:ss' in UTC; null fields are written as
    JSON null rather than left out.
    """
    fields = [
        F.when(is_finite("amount"), F.col("amount")).alias("amount") if name == "amount" else F.col(name)
        for name in TRANSACTION_COLUMNS
    ]
    body = F.to_json(
        F.struct(*fields),
        {"timestampFormat": TIMESTAMP_TEXT, "timeZone": "UTC", "ignoreNullFields": "false"},
    )
    return df.select(
        F.encode(F.nullif(F.col(key), F.lit("")), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )


def publish(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write encoded messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def _json_object(value: str, schema: DataType) -> Column:
    """The fields of a message body that is one JSON object and nothing else; null for any other."""
    # Read as the one element of an array: text after the object, or a second object, then breaks the
    # array instead of being passed over.
    events = F.from_json(F.concat(F.lit("["), F.col(value).cast("string"), F.lit("]")), ArrayType(schema), STRICT_JSON)
    return F.when(F.size(events) == 1, F.get(events, F.lit(0)))


def amount_sent_as_text(value: str = "value") -> Column:
    """The number that a message's amount spells, where it was sent as text; null for any other text.

    Accepted are digits with an optional minus sign and decimals, with or without spaces around them.
    """
    text = F.trim(_json_object(value, StructType([StructField("amount", StringType())]))["amount"])
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text).cast("double")


def field_types(value: str = "value", schema: StructType = EVENT_JSON_SCHEMA) -> Column:
    """The fields of a message body as an array of (field, type, lost); null if it is no JSON object.

    type is the JSON type, or absent for a field of the schema that is not there.
    lost tells whether decode_messages has to drop the value: that of a field it
    does not know, of another type than it expects, or a time it cannot read.
    """
    body = _json_object(value, MapType(StringType(), VariantType()))
    known = {field.name: "string" if isinstance(field.dataType, StringType) else "number" for field in schema.fields}
    expected = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def described(name: Column) -> Column:
        held = body[name]
        stored = F.coalesce(F.schema_of_variant(held), F.lit("VOID"))
        kind = (F.when(stored == "VOID", "null").when(stored == "STRING", "string").when(stored == "BOOLEAN", "boolean")
                .when(stored.startswith("OBJECT"), "object").when(stored.startswith("ARRAY"), "array").otherwise("number"))
        unread = name.isin("transaction_time", "updated_at") & parse_event_time(F.try_variant_get(held, "$", "string")).isNull()
        return F.struct(name.alias("field"), kind.alias("type"), (
            expected[name].isNull() | ((kind != "null") & ((kind != expected[name]) | unread))).alias("lost"))

    names = F.array_distinct(F.map_keys(body))
    absent = F.transform(F.array_except(F.array(*map(F.lit, known)), names), lambda name: F.struct(
        name.alias("field"), F.lit("absent").alias("type"), F.lit(False).alias("lost")))
    return F.concat(F.transform(names, described), absent)


def decode_messages(df: DataFrame, schema: StructType = EVENT_JSON_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transaction fields, the key as text, and broker lineage.

    Fields are taken from the JSON by exact name; unknown fields are ignored.
    A quoted, absent or null amount is null. A null value, malformed JSON or
    anything other than a JSON object gives null for every field. Works on
    batch and streaming DataFrames alike. schema is the JSON body's schema
    (times as text); it must have the seven transaction fields. keep names
    columns of the message that stay as they are, after the others.
    """
    return df.select(
        F.col("key").cast("string").alias("kafka_key"),
        _json_object("value", schema).alias("_event"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        *keep,
    ).select(
        "kafka_key",
        F.col("_event.transaction_id").alias("transaction_id"),
        F.col("_event.customer_id").alias("customer_id"),
        F.col("_event.amount").alias("amount"),
        F.col("_event.status").alias("status"),
        parse_event_time("_event.transaction_time").alias("transaction_time"),
        parse_event_time("_event.updated_at").alias("updated_at"),
        F.col("_event.order_date").alias("order_date"),
        *LINEAGE_COLUMNS,
        *keep,
    )
