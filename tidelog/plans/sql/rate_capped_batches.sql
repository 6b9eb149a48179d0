-- Records per 10,000-offset batch of each partition, counted from its first offset.
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
     s AS (SELECT topic, "partition", min("offset") AS st FROM r GROUP BY ALL)
SELECT topic, "partition", (("offset" - st) // 10000) AS batch, count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM r JOIN s USING (topic, "partition") GROUP BY ALL
