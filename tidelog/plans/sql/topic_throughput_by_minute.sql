-- Records and payload bytes per topic and minute; the busiest partition against 1000 records/s (60,000 a minute).
WITH r AS (SELECT DISTINCT topic, "partition", "offset", date_trunc('minute', "timestamp") AS minute,
                  coalesce(octet_length(value), 0) AS bytes
           FROM topic_records WHERE "timestampType" IN (0, 1)),
     p AS (SELECT topic, "partition", minute, count(*) AS records, sum(bytes) AS bytes
           FROM r GROUP BY topic, "partition", minute)
SELECT topic, minute, sum(records) AS records, sum(bytes) AS payload_bytes, count(*) AS partitions,
       max(records) AS max_partition_records, max(records) > 60000 AS over_cap
FROM p GROUP BY topic, minute
