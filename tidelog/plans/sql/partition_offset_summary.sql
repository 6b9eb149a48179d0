-- Offset range, records, missing offsets, replayed rows and time range per partition.
SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest,
       count(DISTINCT "offset") AS records,
       max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min(CASE WHEN "timestampType" IN (0, 1) THEN "timestamp" END) AS min_ts,
       max(CASE WHEN "timestampType" IN (0, 1) THEN "timestamp" END) AS max_ts
FROM topic_records GROUP BY topic, "partition"
