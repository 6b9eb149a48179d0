-- Each group's largest committed offset of 0 or more, and the number of the partition's records before it.
WITH saved AS (
  SELECT group_id, topic, partition, max("offset") AS old_position
  FROM committed_offsets WHERE "offset" >= 0 GROUP BY ALL
), records AS (SELECT DISTINCT topic, partition, "offset" AS pos FROM topic_records)
SELECT group_id, topic, partition, old_position, count(pos) FILTER (pos < old_position) AS new_position
FROM saved LEFT JOIN records USING (topic, partition)
GROUP BY ALL
