-- One line per cluster: brokers, readable brokers, partitions, leaderless and unreachable.
WITH b AS (SELECT DISTINCT cluster, broker_id, info FROM broker_registrations),
     j AS (SELECT cluster, broker_id,
             CASE WHEN json_valid(info) THEN (
               CASE WHEN json_type(info) = 'OBJECT' AND json_type(info, '$.endpoints') = 'ARRAY'
                         AND json_type(info, '$.endpoints[0]') = 'VARCHAR'
                    THEN json_extract_string(info, '$.endpoints[0]') END) END AS endpoint,
             CASE WHEN json_valid(info) THEN (
               CASE WHEN json_type(info) = 'OBJECT' AND json_type(info, '$.endpoints') = 'ARRAY'
                    THEN list_filter(json_extract_string(info, '$.endpoints[*]'),
                                     lambda x: starts_with(x, 'PLAINTEXTSASL://'))[1] END) END AS proto
           FROM b),
     s AS (SELECT cluster, broker_id, endpoint,
             CASE WHEN TRY_CAST(regexp_extract(endpoint, '([^/]*):([+-]?[0-9]+)$', 2) AS HUGEINT)
                       BETWEEN -2147483648 AND 2147483647
                  THEN regexp_extract(endpoint, '([^/]*):([+-]?[0-9]+)$', 1) END AS host,
             CASE WHEN TRY_CAST(regexp_extract(endpoint, '([^/]*):([+-]?[0-9]+)$', 2) AS HUGEINT)
                       BETWEEN -2147483648 AND 2147483647
                  THEN CAST(regexp_extract(endpoint, '([^/]*):([+-]?[0-9]+)$', 2) AS INTEGER) END AS port,
             CASE WHEN TRY_CAST(regexp_extract(proto, '([^/]*):([+-]?[0-9]+)$', 2) AS HUGEINT)
                       BETWEEN -2147483648 AND 2147483647
                  THEN regexp_extract(proto, '([^/]*):([+-]?[0-9]+)$', 1) || ':' ||
                       CAST(CAST(regexp_extract(proto, '([^/]*):([+-]?[0-9]+)$', 2) AS INTEGER) AS VARCHAR) END AS address
           FROM j), m AS (SELECT DISTINCT cluster, topic, "partition", leader FROM partition_state),
     r AS (SELECT m.*, s.port IS NOT NULL AS readable FROM m LEFT JOIN s ON s.cluster = m.cluster AND s.broker_id = m.leader),
     bs AS (SELECT cluster, count(*) AS brokers, count(*) FILTER (WHERE port IS NOT NULL) AS readable_brokers,
                   count(*) FILTER (WHERE address IS NOT NULL) AS protocol_brokers FROM s GROUP BY cluster),
     ps AS (SELECT cluster, count(*) AS partitions, count(*) FILTER (WHERE leader IS NULL OR leader < 0) AS leaderless,
                   count(*) FILTER (WHERE leader >= 0 AND NOT readable) AS unreachable_leaders FROM r GROUP BY cluster)
SELECT coalesce(bs.cluster, ps.cluster) AS cluster, coalesce(brokers, 0) AS brokers,
       coalesce(readable_brokers, 0) AS readable_brokers, coalesce(protocol_brokers, 0) AS protocol_brokers,
       coalesce(partitions, 0) AS partitions, coalesce(leaderless, 0) AS leaderless,
       coalesce(unreachable_leaders, 0) AS unreachable_leaders
FROM bs FULL JOIN ps ON bs.cluster = ps.cluster
