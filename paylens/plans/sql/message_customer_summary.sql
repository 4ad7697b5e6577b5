-- Customer summary over the message log's latest versions.
WITH raw AS (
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
cust AS (SELECT DISTINCT * FROM customer_records),
joined AS (
    SELECT l.customer_id, l.transaction_id, l.amount, l.status, l.transaction_time, c.customer_name, c.province
    FROM msg_latest l JOIN cust c ON l.customer_id = c.customer_id
)
SELECT g.customer_id, g.customer_name, g.province, g.total_transactions, g.total_amount,
       g.success_count, l.transaction_id AS latest_transaction_id, l.amount AS latest_amount,
       l.status AS latest_status, l.transaction_time AS latest_transaction_time
FROM (SELECT customer_id, customer_name, province,
             count(transaction_id) AS total_transactions,
             CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_amount,
             count(*) FILTER (WHERE status = 'SUCCESS') AS success_count
      FROM joined GROUP BY customer_id, customer_name, province) g
JOIN (SELECT * FROM (
          SELECT customer_id, transaction_id, amount, status, transaction_time,
                 row_number() OVER (PARTITION BY customer_id
                                    ORDER BY transaction_time DESC NULLS LAST, transaction_id DESC NULLS LAST) AS rn
          FROM joined)
      WHERE rn = 1) l
  ON g.customer_id = l.customer_id
