-- One stored position per group and partition: largest offset, latest commit time.
SELECT group_id, topic, "partition", max("offset") AS "offset", max(committed_at) AS committed_at
FROM committed_offsets GROUP BY ALL
