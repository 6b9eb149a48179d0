-- Partitions of the listed topics in cluster kc-west.
SELECT DISTINCT topic, "partition" FROM partition_state
WHERE cluster = 'kc-west'
  AND topic IN ('orders.created', 'user.signup', 'dlq.orders', 'empty.topic', 'Orders.Created')
