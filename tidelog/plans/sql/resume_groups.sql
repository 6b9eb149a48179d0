-- What each group has left to read on the partitions of its topics: from its largest valid commit to the end.
WITH records AS (SELECT DISTINCT topic, partition, "offset" AS pos FROM topic_records),
bounds AS (SELECT topic, partition, min(pos) AS earliest, max(pos) + 1 AS latest FROM records GROUP BY ALL),
wanted AS (
  SELECT DISTINCT group_id, topic, p.partition FROM committed_offsets
  JOIN (SELECT DISTINCT topic, partition FROM partition_state WHERE cluster = 'kc-west') p USING (topic)
), starts AS (
  SELECT w.group_id, w.topic, w.partition, coalesce(latest, 0) AS next_offset,
    greatest(coalesce(earliest, 0), coalesce(max(c."offset") FILTER (c."offset" BETWEEN 0 AND coalesce(latest, 0)), 0)) AS start_offset
  FROM wanted w LEFT JOIN bounds USING (topic, partition)
  LEFT JOIN committed_offsets c ON (c.group_id, c.topic, c.partition) = (w.group_id, w.topic, w.partition)
  GROUP BY w.group_id, w.topic, w.partition, earliest, latest
)
SELECT group_id, topic, partition, start_offset, next_offset, count(pos) FILTER (pos >= start_offset) AS records
FROM starts LEFT JOIN records USING (topic, partition)
GROUP BY group_id, topic, partition, start_offset, next_offset
