-- Group orders-archiver: stored positions merged with log ends on its topics; larger wins.
WITH c AS (SELECT * FROM committed_offsets WHERE group_id = 'orders-archiver'),
     a AS (SELECT topic, "partition", max("offset") + 1 AS o FROM topic_records
           WHERE topic IN (SELECT topic FROM c) GROUP BY ALL),
     b AS (SELECT topic, "partition", max("offset") AS o FROM c GROUP BY ALL)
SELECT topic, "partition", max(o) AS "offset" FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY ALL
