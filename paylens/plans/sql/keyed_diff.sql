-- Customers whose latest-version totals differ between the export and the message log.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY updated_at DESC NULLS LAST, transaction_time DESC NULLS LAST, amount DESC NULLS LAST,
                     status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM valid)
    WHERE rn = 1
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
),
msg_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY updated_at DESC NULLS LAST, kafka_timestamp DESC NULLS LAST,
                     kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST) AS rn
        FROM valid_events)
    WHERE rn = 1
),
a AS (
    SELECT customer_id, count(*) AS n_a, sum(CAST(amount AS DECIMAL(38, 2))) AS t_a FROM latest GROUP BY customer_id
),
b AS (
    SELECT customer_id, count(*) AS n_b, sum(CAST(amount AS DECIMAL(38, 2))) AS t_b FROM msg_latest GROUP BY customer_id
)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, n_a, CAST(t_a AS DOUBLE) AS total_a,
       n_b, CAST(t_b AS DOUBLE) AS total_b
FROM a FULL OUTER JOIN b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
WHERE n_a IS NULL OR n_b IS NULL OR n_a <> n_b OR abs(t_a - t_b) > 0.01 * n_a
