-- Per topic and day: create-time records, those behind a later timestamp at a lower offset, and the worst delay.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records WHERE "timestampType" = 0),
     m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT topic, CAST("timestamp" AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE "timestamp" < seen) AS late_records,
       count(*) FILTER (WHERE "timestamp" < seen) / count(*) AS late_share,
       max(epoch_us(seen) - epoch_us("timestamp")) FILTER (WHERE "timestamp" < seen) AS worst_behind_us
FROM m GROUP BY topic, CAST("timestamp" AS DATE)
