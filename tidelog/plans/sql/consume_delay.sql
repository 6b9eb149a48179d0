-- Microseconds from a record's timestamp to the earliest commit of a larger offset, per group, topic and hour.
WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS latest FROM topic_records GROUP BY ALL
), usable AS (
  SELECT group_id, topic, "partition", c."offset" AS position, committed_at
  FROM committed_offsets c JOIN ends USING (topic, "partition") WHERE c."offset" BETWEEN 0 AND latest
), timed AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records WHERE timestampType IN (0, 1)
), delays AS (
  SELECT group_id, t.topic, t."timestamp" AS ts,
    epoch_us(min(committed_at) FILTER (position > t."offset")) - epoch_us(t."timestamp") AS delay
  FROM timed t JOIN usable u ON t.topic = u.topic AND t."partition" = u."partition"
  GROUP BY group_id, t.topic, t."partition", t."offset", t."timestamp"
)
SELECT group_id, topic, date_trunc('hour', ts) AS hour, count(*) AS records, count(delay) AS done,
  quantile_disc(delay, 0.5) AS p50_us, quantile_disc(delay, 0.99) AS p99_us
FROM delays GROUP BY ALL
