-- orders.created records from replay-tool's saved positions onward, addressed to the replay topic.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'orders.created'),
     s AS (SELECT "partition", max("offset") AS st FROM committed_offsets
           WHERE group_id = 'replay-tool' AND topic = 'orders.created' AND "offset" >= 0 GROUP BY ALL)
SELECT r."partition" AS source_partition, r."offset" AS source_offset, 'orders.created.replay' AS topic,
       hex(r.key) AS key, hex(r.value) AS value
FROM r LEFT JOIN s USING ("partition") WHERE s.st IS NULL OR r."offset" >= s.st
