-- Rejected rows per reason in both sources.
WITH rejected AS (
    SELECT *,
           nullif(concat_ws(';',
               CASE WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'MISSING_CUSTOMER_ID' END,
               CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0 THEN 'INVALID_AMOUNT' END),
           '') AS error_reason
    FROM transaction_records
),
raw AS (
    SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS kafka_key,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j,
           topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
           "timestamp" AS kafka_timestamp
    FROM transaction_messages
),
fields AS (
    SELECT kafka_key,
           j ->> '$.transaction_id' AS transaction_id,
           j ->> '$.customer_id' AS customer_id,
           CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(j ->> '$.amount' AS DOUBLE) END AS amount,
           j ->> '$.status' AS status,
           j ->> '$.transaction_time' AS tt,
           j ->> '$.updated_at' AS ua,
           j ->> '$.order_date' AS order_date,
           kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
    FROM raw
),
decoded AS (
    SELECT kafka_key, transaction_id, customer_id, amount, status,
           CASE WHEN regexp_matches(tt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})Z?$') THEN CAST(try_strptime(regexp_replace(tt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})Z?$', '\1 \2'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS transaction_time,
           CASE WHEN regexp_matches(ua, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})Z?$') THEN CAST(try_strptime(regexp_replace(ua, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})Z?$', '\1 \2'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS updated_at,
           order_date, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
    FROM fields
),
events AS (
    SELECT *,
           nullif(concat_ws(';',
               CASE WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'MISSING_CUSTOMER_ID' END,
               CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0 THEN 'INVALID_AMOUNT' END),
           '') AS error_reason
    FROM decoded
),
valid_events AS (
    SELECT transaction_id, customer_id, amount, status, transaction_time, updated_at, order_date,
           kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
    FROM events WHERE error_reason IS NULL
)
SELECT 'batch' AS source, error_reason, count(*) AS rows
FROM rejected WHERE error_reason IS NOT NULL GROUP BY error_reason
UNION ALL
SELECT 'stream' AS source, error_reason, count(*) AS rows
FROM events WHERE error_reason IS NOT NULL GROUP BY error_reason
