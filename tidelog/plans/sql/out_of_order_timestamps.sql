-- Records timestamped earlier than some lower offset of the same partition.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records
           WHERE "timestampType" IN (0, 1)),
     m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT topic, "partition", "offset", "timestamp", epoch_us(seen) - epoch_us("timestamp") AS behind_us
FROM m WHERE "timestamp" < seen
