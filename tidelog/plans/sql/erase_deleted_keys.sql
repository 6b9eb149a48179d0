-- All records but those with a value whose key is deleted: its newest record in some partition has none.
WITH records AS (SELECT DISTINCT * FROM topic_records),
deleted AS (
  SELECT DISTINCT key FROM (
    SELECT key, value, "offset" = max("offset") OVER (PARTITION BY topic, partition, key) AS newest
    FROM records WHERE key IS NOT NULL
  ) WHERE newest AND value IS NULL
)
SELECT hex(key) AS key, hex(value) AS value, topic, partition, "offset", "timestamp", timestampType
FROM records r WHERE value IS NULL OR key IS NULL OR NOT EXISTS (SELECT 1 FROM deleted d WHERE d.key = r.key)
