-- Bootstrap string per cluster: PLAINTEXTSASL addresses by broker id, comma-joined.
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
           FROM j)
SELECT cluster, string_agg(address, ',' ORDER BY broker_id) AS brokers FROM s WHERE address IS NOT NULL GROUP BY cluster
