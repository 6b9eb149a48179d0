-- Commits below the largest offset committed at the latest earlier time.
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, "offset"
           FROM committed_offsets WHERE "offset" <> -1),
     t AS (SELECT group_id, topic, "partition", committed_at, max("offset") AS top FROM c GROUP BY ALL),
     p AS (SELECT *, lag(top) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at) AS previous_offset FROM t)
SELECT c.group_id, c.topic, c."partition", c.committed_at, c."offset", p.previous_offset
FROM c JOIN p USING (group_id, topic, "partition", committed_at)
WHERE c."offset" < p.previous_offset
