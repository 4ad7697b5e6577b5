-- Per UTC broker day: messages, rows landed twice, producer re-sends.
WITH landed AS (
    SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS ts, max(key) AS key,
           max(value) AS value
    FROM transaction_messages GROUP BY topic, "partition", "offset"
),
per_day AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, sum(copies) AS messages, sum(copies - 1) AS landed_twice,
           count(*) AS distinct_rows, count(*) FILTER (WHERE value IS NULL) AS no_value
    FROM landed GROUP BY day
),
firsts AS (
    SELECT CAST(timezone('UTC', first_ts) AS DATE) AS day, count(*) AS n
    FROM (SELECT min(ts) AS first_ts FROM landed WHERE value IS NOT NULL GROUP BY key, value)
    GROUP BY day
)
SELECT p.day, CAST(p.messages AS BIGINT) AS messages, CAST(p.landed_twice AS BIGINT) AS landed_twice,
       CAST(p.distinct_rows - p.no_value - coalesce(f.n, 0) AS BIGINT) AS producer_retries
FROM per_day p LEFT JOIN firsts f ON p.day = f.day
