-- Per group and partition: distinct commits, first and last commit, the median gap between consecutive
-- distinct commit times (the ceil(n/2)-th smallest), and the longest gap (earliest on ties) with its bounds.
WITH d AS (SELECT DISTINCT group_id, topic, "partition", "offset", committed_at, metadata FROM committed_offsets),
     t AS (SELECT group_id, topic, "partition", committed_at, count(*) AS n FROM d
           GROUP BY group_id, topic, "partition", committed_at),
     g AS (SELECT *, (epoch_us(committed_at) - epoch_us(prev_at)) / 1e6 AS gap_s
           FROM (SELECT *, lag(committed_at) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at)
                           AS prev_at FROM t)),
     ranked AS (SELECT group_id, topic, "partition", gap_s, prev_at, committed_at,
                       row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY gap_s) AS up,
                       row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY gap_s DESC, prev_at) AS down,
                       count(*) OVER (PARTITION BY group_id, topic, "partition") AS cnt
                FROM g WHERE gap_s IS NOT NULL),
     med AS (SELECT group_id, topic, "partition", gap_s AS median_interval_s FROM ranked WHERE up = ceil(cnt * 0.5)),
     st AS (SELECT group_id, topic, "partition", gap_s AS longest_stall_s, prev_at AS stall_from,
                   committed_at AS stall_to FROM ranked WHERE down = 1),
     a AS (SELECT group_id, topic, "partition", sum(n) AS commits, min(committed_at) AS first_commit,
                  max(committed_at) AS last_commit FROM t GROUP BY group_id, topic, "partition")
SELECT a.group_id, a.topic, a."partition", a.commits, a.first_commit, a.last_commit, med.median_interval_s,
       st.longest_stall_s, st.stall_from, st.stall_to
FROM a LEFT JOIN med USING (group_id, topic, "partition") LEFT JOIN st USING (group_id, topic, "partition")
