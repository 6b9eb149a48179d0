-- One row per distinct record; bytes shown as hex.
SELECT DISTINCT ON (topic, "partition", "offset")
       hex(key) AS key, hex(value) AS value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_records
