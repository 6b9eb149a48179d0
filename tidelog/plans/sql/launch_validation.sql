-- Argument checks and effective settings of each launch.
WITH v AS (
  SELECT launch_id, args, offset_reset, batch_interval_ms, max_rate_per_partition AS rt,
         CASE WHEN regexp_full_match(max_rate_per_partition, '[+-]?[0-9]+')
              AND TRY_CAST(max_rate_per_partition AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN TRY_CAST(max_rate_per_partition AS INTEGER) END AS parsed
  FROM consumer_launches),
w AS (
  SELECT launch_id,
         CASE WHEN len(args) < 2 THEN 'too_few_args'
              WHEN rt IS NOT NULL AND parsed IS NULL THEN 'bad_rate' END AS reason,
         CASE WHEN len(args) >= 2 THEN args[2] END AS topic,
         CASE WHEN lower(offset_reset) = 'smallest' THEN 'earliest' ELSE 'latest' END AS start_mode,
         CASE WHEN rt IS NULL THEN 1000 ELSE parsed END AS rate,
         coalesce(batch_interval_ms, 10000) AS interval_ms
  FROM v)
SELECT launch_id, reason IS NULL AS runs, reason, topic, start_mode, rate, interval_ms,
       CASE WHEN rate > 0 THEN (rate::BIGINT * interval_ms) // 1000 END AS batch_cap
FROM w
