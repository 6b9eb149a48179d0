-- Each distinct event named by the MD5 of its id, encoded as compact JSON; bytes as hex.
WITH e AS (SELECT DISTINCT event_id, topic FROM outgoing_events),
     n AS (SELECT event_id, topic, md5(event_id::VARCHAR) AS h FROM e),
     k AS (SELECT event_id, topic,
                  h[1:8] || '-' || h[9:12] || '-' || h[13:16] || '-' || h[17:20] || '-' || h[21:32] AS name FROM n)
SELECT event_id, topic, name, NULL::VARCHAR AS key, hex(encode('{"name":"' || name || '"}')) AS value FROM k
