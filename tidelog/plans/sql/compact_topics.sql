-- The last record of every key, unless its value is null.
SELECT hex(key) AS key, hex(value) AS value, topic, partition, "offset", timestamp, timestampType
FROM (
    SELECT DISTINCT *, max("offset") OVER (PARTITION BY topic, partition, key) AS newest
    FROM topic_records
    WHERE key IS NOT NULL
)
WHERE "offset" = newest AND value IS NOT NULL
