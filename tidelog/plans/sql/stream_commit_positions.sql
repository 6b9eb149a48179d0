-- Next position per partition of orders.created.
SELECT topic, "partition", max("offset") + 1 AS position FROM topic_records
WHERE topic = 'orders.created' GROUP BY ALL
