-- Start offset of each kc-west launch in every metadata partition of its topic.
WITH l AS (SELECT launch_id, args[2] AS topic, launched_at, lower(offset_reset) = 'smallest' AS from_earliest
           FROM consumer_launches WHERE cluster = 'kc-west' AND len(args) >= 2),
     p AS (SELECT DISTINCT topic, "partition" FROM partition_state WHERE cluster = 'kc-west'),
     lp AS (SELECT * FROM l JOIN p USING (topic)),
     s AS (SELECT lp.launch_id, lp.topic, lp."partition",
                  CASE WHEN coalesce(lp.from_earliest, false)
                       THEN (SELECT min("offset") FROM topic_records r WHERE r.topic = lp.topic AND r."partition" = lp."partition")
                       ELSE (SELECT max("offset") + 1 FROM topic_records r WHERE r.topic = lp.topic AND r."partition" = lp."partition"
                                                                             AND r."timestamp" < lp.launched_at) END AS st
           FROM lp)
SELECT launch_id, topic, "partition", coalesce(st, 0) AS start_offset, st IS NULL AS is_fallback FROM s
