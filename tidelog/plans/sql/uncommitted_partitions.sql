-- Partitions of a group's topics (kc-west metadata) without a usable commit.
WITH gt AS (SELECT DISTINCT group_id, topic FROM committed_offsets),
     p AS (SELECT DISTINCT topic, "partition" FROM partition_state WHERE cluster = 'kc-west'),
     u AS (SELECT DISTINCT group_id, topic, "partition" FROM committed_offsets WHERE "offset" >= 0)
SELECT gt.group_id, gt.topic, p."partition" FROM gt JOIN p USING (topic)
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.group_id = gt.group_id AND u.topic = gt.topic AND u."partition" = p."partition")
