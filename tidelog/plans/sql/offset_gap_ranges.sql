-- Maximal runs of absent offsets inside each partition's retained range.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
     n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
