-- Every archived row unchanged; bytes shown as hex.
SELECT hex(key) AS key, hex(value) AS value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_records
