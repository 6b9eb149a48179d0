-- First 10,000-offset batch of every partition, from its first retained offset.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
     s AS (SELECT topic, "partition", min("offset") AS st FROM r GROUP BY ALL)
SELECT hex(key) AS key, hex(value) AS value, topic, "partition", "offset", "timestamp", "timestampType"
FROM r JOIN s USING (topic, "partition") WHERE "offset" < st + 10000
