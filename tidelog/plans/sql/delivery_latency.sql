-- Microseconds from an event's creation to the earliest record with its payload, per topic and hour of creation.
WITH e AS (
  SELECT topic, name, min(created_at) AS created_at FROM (SELECT DISTINCT * FROM outgoing_events)
  WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) = 1
), expected AS (
  SELECT topic, created_at, encode('{"name":"' || list_reduce(range(32),
      lambda acc, i: replace(acc, chr(i::INTEGER),
        CASE i WHEN 8 THEN '\b' WHEN 9 THEN '\t' WHEN 10 THEN '\n' WHEN 12 THEN '\f' WHEN 13 THEN '\r'
               ELSE printf('\u%04X', i) END),
      replace(replace(name, '\', '\\'), '"', '\"')) || '"}') AS value FROM e
), arrived AS (
  SELECT topic, value, min("timestamp") AS pos FROM topic_records WHERE timestampType IN (0, 1) GROUP BY ALL
), measured AS (
  SELECT topic, date_trunc('hour', created_at) AS hour, epoch_us(pos) - epoch_us(created_at) AS latency
  FROM expected LEFT JOIN arrived USING (topic, value)
)
SELECT topic, hour, count(*) AS events, count(latency) AS delivered,
  quantile_disc(latency, 0.5) AS p50_us, quantile_disc(latency, 0.99) AS p99_us
FROM measured GROUP BY ALL
