-- Rows of the subscribed topics, names matched exactly; value as hex.
SELECT topic, "partition", "offset", hex(value) AS value FROM topic_records
WHERE topic IN ('Orders.Created', 'audit.trail', 'orders.created,orders.updated', ' events.v1')
