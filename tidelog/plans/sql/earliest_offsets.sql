-- First retained offset of every partition with rows.
SELECT topic, "partition", min("offset") AS "offset"
FROM topic_records GROUP BY topic, "partition"
