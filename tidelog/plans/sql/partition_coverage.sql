-- kc-west metadata partitions against partitions with records in the log.
WITH m AS (SELECT DISTINCT topic, "partition" FROM partition_state WHERE cluster = 'kc-west'),
     l AS (SELECT topic, "partition", count(DISTINCT "offset") AS records FROM topic_records GROUP BY ALL)
SELECT coalesce(m.topic, l.topic) AS topic, coalesce(m."partition", l."partition") AS "partition",
       m.topic IS NOT NULL AS in_metadata, coalesce(l.records, 0) AS records
FROM m FULL JOIN l ON m.topic = l.topic AND m."partition" = l."partition"
