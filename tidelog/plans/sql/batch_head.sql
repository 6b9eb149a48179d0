-- First ten records of each capped batch of orders.created, by partition then offset.
WITH r AS (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'orders.created'),
     s AS (SELECT "partition", min("offset") AS st FROM r GROUP BY ALL),
     b AS (SELECT r.*, ("offset" - st) // 10000 AS batch FROM r JOIN s USING ("partition")),
     n AS (SELECT *, row_number() OVER (PARTITION BY batch ORDER BY "partition", "offset") AS position,
                  count(*) OVER (PARTITION BY batch) AS size FROM b)
SELECT batch, position::INT AS position, "partition", "offset", size > 10 AS has_more FROM n WHERE position <= 10
