-- For each partition and hour, the smallest offset stamped at or after the hour.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-09 00:00:00+00', INTERVAL 1 HOUR)) AS hour
),
partitions AS (SELECT DISTINCT topic, partition FROM topic_records)
SELECT p.topic, p.partition, h.hour, min(r."offset") AS "offset"
FROM partitions p
CROSS JOIN hours h
LEFT JOIN topic_records r
    ON r.topic = p.topic AND r.partition = p.partition AND r.timestampType IN (0, 1) AND r.timestamp >= h.hour
GROUP BY ALL
