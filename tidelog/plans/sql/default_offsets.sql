-- Latest offset of every kc-west metadata partition, 0 when the log has no rows.
WITH p AS (SELECT DISTINCT topic, "partition" FROM partition_state WHERE cluster = 'kc-west'),
     b AS (SELECT topic, "partition", max("offset") + 1 AS o FROM topic_records GROUP BY ALL)
SELECT p.topic, p."partition", coalesce(b.o, 0) AS "offset", b.o IS NULL AS is_fallback
FROM p LEFT JOIN b USING (topic, "partition")
