-- Each launch's topic argument (taken verbatim) resolved against its cluster's partitions.
WITH p AS (SELECT cluster, topic, "partition", max(coalesce(leader, -1) = -1) AS no_leader
           FROM partition_state GROUP BY cluster, topic, "partition"),
     t AS (SELECT cluster, topic, count(*) AS partitions, count(*) FILTER (WHERE no_leader) AS leaderless
           FROM p GROUP BY cluster, topic),
     l AS (SELECT launch_id, app_name, cluster,
                  CASE WHEN len(args) >= 2 THEN args[2] END AS topic,
                  len(args) >= 2 AND (max_rate_per_partition IS NULL
                                      OR (regexp_full_match(max_rate_per_partition, '[+-]?[0-9]+')
                                          AND TRY_CAST(max_rate_per_partition AS INTEGER) IS NOT NULL)) AS runs
           FROM consumer_launches)
SELECT l.launch_id, l.app_name, l.cluster, l.topic, t.partitions IS NOT NULL AS topic_exists,
       coalesce(t.partitions, 0) AS partitions, coalesce(t.leaderless, 0) AS leaderless,
       l.runs AND t.partitions IS NOT NULL AS reads
FROM l LEFT JOIN t ON t.cluster = l.cluster AND t.topic = l.topic
