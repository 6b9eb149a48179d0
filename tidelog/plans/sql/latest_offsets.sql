-- Next offset to be written in every partition with rows.
SELECT topic, "partition", max("offset") + 1 AS "offset"
FROM topic_records GROUP BY topic, "partition"
