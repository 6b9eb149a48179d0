-- Per topic and day of record time (null day without a timestamp): keyed records, keyed null payloads, unkeyed nulls.
WITH r AS (SELECT DISTINCT topic, "partition", "offset",
                  CASE WHEN "timestampType" IN (0, 1) THEN CAST("timestamp" AS DATE) END AS day,
                  key IS NOT NULL AS keyed, value IS NULL AS null_value FROM topic_records)
SELECT topic, day, count(*) AS records,
       count(*) FILTER (WHERE keyed) AS keyed_records,
       count(*) FILTER (WHERE keyed AND null_value) AS tombstones,
       CASE WHEN count(*) FILTER (WHERE keyed) > 0
            THEN count(*) FILTER (WHERE keyed AND null_value) / count(*) FILTER (WHERE keyed) END AS tombstone_share,
       count(*) FILTER (WHERE NOT keyed AND null_value) AS unkeyed_nulls
FROM r GROUP BY topic, day
