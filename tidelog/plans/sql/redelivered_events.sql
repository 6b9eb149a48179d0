-- Events whose encoded payload is carried by two or more distinct records of their topic.
WITH e AS (SELECT DISTINCT event_id, topic, name FROM outgoing_events),
     x AS (SELECT *, encode(CASE WHEN name IS NULL THEN '{"name":null}' ELSE
  '{"name":"' || list_reduce(range(32),
      lambda acc, i: replace(acc, chr(i::INTEGER),
        CASE i WHEN 8 THEN '\b' WHEN 9 THEN '\t' WHEN 10 THEN '\n' WHEN 12 THEN '\f' WHEN 13 THEN '\r'
               ELSE printf('\u%04X', i) END),
      replace(replace(name, '\', '\\'), '"', '\"')) || '"}' END) AS v FROM e),
     r AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records),
     c AS (SELECT topic, value, count(*) AS copies FROM r GROUP BY ALL)
SELECT x.event_id, x.topic, c.copies FROM x JOIN c ON c.topic = x.topic AND c.value = x.v WHERE c.copies >= 2
