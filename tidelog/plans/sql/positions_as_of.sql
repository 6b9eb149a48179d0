-- Each group's position per partition as of 2026-03-05 12:00 UTC.
WITH c AS (SELECT * FROM committed_offsets
           WHERE "offset" <> -1 AND committed_at <= TIMESTAMPTZ '2026-03-05 12:00:00+00'),
     t AS (SELECT group_id, topic, "partition", max(committed_at) AS committed_at FROM c GROUP BY ALL)
SELECT group_id, topic, "partition", max(c."offset") AS "offset", committed_at
FROM c JOIN t USING (group_id, topic, "partition", committed_at) GROUP BY ALL
