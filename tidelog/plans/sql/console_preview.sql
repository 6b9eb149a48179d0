-- First ten records of each capped batch of orders.created rendered as (key,value) lines.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value
           FROM topic_records WHERE topic = 'orders.created'),
     s AS (SELECT "partition", min("offset") AS st FROM r GROUP BY ALL),
     b AS (SELECT r.*, ("offset" - st) // 10000 AS batch FROM r JOIN s USING ("partition")),
     n AS (SELECT *, row_number() OVER (PARTITION BY batch ORDER BY "partition", "offset") AS position FROM b)
SELECT batch, position::INT AS position,
       '(' || CASE WHEN key IS NULL THEN 'null' ELSE coalesce(try(decode(key)), '0x' || lower(hex(key))) END
       || ',' || CASE WHEN value IS NULL THEN 'null' ELSE coalesce(try(decode(value)), '0x' || lower(hex(value))) END
       || ')' AS line
FROM n WHERE position <= 10
