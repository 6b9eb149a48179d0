-- Every run of absent offsets between two records of a partition, with the times of both records.
WITH r AS (
  SELECT topic, "partition", "offset" AS pos, min("timestamp") AS ts FROM topic_records GROUP BY ALL
), beside AS (
  SELECT *, lead(pos) OVER w AS next_pos, lead(ts) OVER w AS next_ts FROM r
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY pos)
)
SELECT topic, "partition", pos + 1 AS gap_start, next_pos - 1 AS gap_end, next_pos - pos - 1 AS missing,
  ts AS time_before, next_ts AS time_after
FROM beside WHERE next_pos > pos + 1
