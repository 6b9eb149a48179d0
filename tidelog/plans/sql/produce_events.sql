-- Every distinct outbox event as a compact JSON record with a null key; value as hex.
WITH e AS (SELECT DISTINCT event_id, topic, name FROM outgoing_events)
SELECT event_id, topic, NULL::VARCHAR AS key, hex(encode(CASE WHEN name IS NULL THEN '{"name":null}' ELSE
  '{"name":"' || list_reduce(range(32),
      lambda acc, i: replace(acc, chr(i::INTEGER),
        CASE i WHEN 8 THEN '\b' WHEN 9 THEN '\t' WHEN 10 THEN '\n' WHEN 12 THEN '\f' WHEN 13 THEN '\r'
               ELSE printf('\u%04X', i) END),
      replace(replace(name, '\', '\\'), '"', '\"')) || '"}' END)) AS value FROM e
