-- Five most frequent non-null keys per topic, ties by key bytes; key as hex.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM topic_records),
     c AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY ALL),
     k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM c)
SELECT topic, rank::INT AS rank, hex(key) AS key, records FROM k WHERE rank <= 5
