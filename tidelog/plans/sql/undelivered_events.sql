-- Events whose encoded payload no record of the same topic carries.
WITH e AS (SELECT DISTINCT event_id, topic, name, created_at FROM outgoing_events),
     x AS (SELECT *, encode(CASE WHEN name IS NULL THEN '{"name":null}' ELSE
  '{"name":"' || list_reduce(range(32),
      lambda acc, i: replace(acc, chr(i::INTEGER),
        CASE i WHEN 8 THEN '\b' WHEN 9 THEN '\t' WHEN 10 THEN '\n' WHEN 12 THEN '\f' WHEN 13 THEN '\r'
               ELSE printf('\u%04X', i) END),
      replace(replace(name, '\', '\\'), '"', '\"')) || '"}' END) AS v FROM e)
SELECT event_id, topic, name, created_at FROM x
WHERE NOT EXISTS (SELECT 1 FROM topic_records r WHERE r.topic = x.topic AND r.value = x.v)
