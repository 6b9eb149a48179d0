-- Lag of each group's position behind the end of each partition.
WITH pos AS (SELECT group_id, topic, "partition", max("offset") AS position
             FROM committed_offsets WHERE "offset" <> -1 GROUP BY ALL),
     l AS (SELECT topic, "partition", max("offset") + 1 AS latest FROM topic_records GROUP BY ALL)
SELECT group_id, topic, "partition", position, latest, latest - position AS lag
FROM pos JOIN l USING (topic, "partition")
