-- Record share of each partition within its topic and overall.
WITH c AS (SELECT topic, "partition", count(DISTINCT "offset") AS records FROM topic_records GROUP BY ALL)
SELECT topic, "partition", records,
       records / sum(records) OVER (PARTITION BY topic) AS topic_share,
       records / sum(records) OVER () AS total_share
FROM c
