-- Commits that cannot be resumed from, with the first problem that applies.
WITH c AS (SELECT DISTINCT group_id, topic, "partition", "offset", committed_at FROM committed_offsets),
     b AS (SELECT topic, "partition", min("offset") AS e, max("offset") + 1 AS l FROM topic_records GROUP BY ALL),
     t AS (SELECT c.*, CASE WHEN c."offset" = -1 THEN 'none'
                            WHEN b.e IS NULL THEN 'unknown_partition'
                            WHEN c."offset" < b.e THEN 'before_start'
                            WHEN c."offset" > b.l THEN 'after_end' END AS problem
           FROM c LEFT JOIN b USING (topic, "partition"))
SELECT * FROM t WHERE problem IS NOT NULL
