-- Each usable commit's lag behind 1 + the largest offset timestamped at or before the commit.
WITH c AS (SELECT DISTINCT group_id, topic, "partition", "offset", committed_at FROM committed_offsets
           WHERE "offset" <> -1),
     r AS (SELECT topic, "partition", "offset", "timestamp" FROM topic_records WHERE "timestampType" IN (0, 1)),
     e AS (SELECT c.*, (SELECT max(r."offset") + 1 FROM r
                        WHERE r.topic = c.topic AND r."partition" = c."partition"
                          AND r."timestamp" <= c.committed_at) AS log_end FROM c)
SELECT group_id, topic, "partition", committed_at, "offset", log_end, log_end - "offset" AS lag FROM e
