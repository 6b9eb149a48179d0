-- Partitions and topics led by each broker, and whether it is registered.
WITH m AS (SELECT DISTINCT cluster, topic, "partition", leader FROM partition_state WHERE leader >= 0)
SELECT cluster, leader, count(*) AS partitions, count(DISTINCT topic) AS topics,
       EXISTS (SELECT 1 FROM broker_registrations b WHERE b.cluster = m.cluster AND b.broker_id = m.leader) AS registered
FROM m GROUP BY cluster, leader
