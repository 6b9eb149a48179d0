-- End offset per partition, maintained as records stream in.
SELECT topic, "partition", max("offset") + 1 AS "offset"
FROM topic_records GROUP BY topic, "partition"
