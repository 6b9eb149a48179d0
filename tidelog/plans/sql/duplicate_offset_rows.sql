-- Positions stored more than once, and whether the copies differ.
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", "timestampType")) > 1 AS conflicting
FROM topic_records GROUP BY ALL HAVING count(*) > 1
