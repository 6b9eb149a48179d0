-- Default latest offsets of the looked-up topics, dropping topics with a null leader.
WITH m AS (SELECT * FROM partition_state WHERE cluster = 'kc-west' AND topic IN
             ('orders.created', 'metrics.raw', 'user.signup', 'events.v1', 'payments.settled', 'missing.topic')),
     p AS (SELECT DISTINCT topic, "partition" FROM m
           WHERE topic NOT IN (SELECT topic FROM m WHERE leader IS NULL)),
     b AS (SELECT topic, "partition", max("offset") + 1 AS o FROM topic_records GROUP BY ALL)
SELECT p.topic, p."partition", coalesce(b.o, 0) AS "offset", b.o IS NULL AS is_fallback
FROM p LEFT JOIN b USING (topic, "partition")
