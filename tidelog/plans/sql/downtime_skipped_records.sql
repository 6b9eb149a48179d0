-- Records a restarted kc-west consumer skips between the previous stop and its launch.
WITH l AS (SELECT launch_id, app_name, args[2] AS topic, launched_at, stopped_at, offset_reset
           FROM consumer_launches WHERE cluster = 'kc-west' AND len(args) >= 2),
     p AS (SELECT *, lag(topic) OVER w AS prev_topic, lag(stopped_at) OVER w AS prev_stop
           FROM l WINDOW w AS (PARTITION BY app_name ORDER BY launched_at)),
     win AS (SELECT * FROM p WHERE prev_topic = topic AND prev_stop IS NOT NULL
                              AND coalesce(lower(offset_reset) <> 'smallest', true)),
     r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records WHERE "timestampType" IN (0, 1))
SELECT win.launch_id, win.app_name, win.topic,
       (SELECT count(*) FROM r WHERE r.topic = win.topic AND r."timestamp" >= win.prev_stop
                                 AND r."timestamp" < win.launched_at) AS skipped
FROM win
