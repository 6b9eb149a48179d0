-- Rows of audit.trail at or after the partition ends frozen at 2026-03-05 00:00 UTC.
WITH t AS (SELECT * FROM topic_records WHERE topic = 'audit.trail'),
     st AS (SELECT "partition", max("offset") + 1 AS start FROM t
            WHERE "timestamp" < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL),
     k AS (SELECT t.* FROM t LEFT JOIN st USING ("partition") WHERE t."offset" >= coalesce(st.start, 0)),
     a AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM k),
     b AS (SELECT *, s IS NOT NULL AND json_valid(s) AND regexp_matches(s, '^[ \t\n\r]*\{') AS obj FROM a),
     d AS (SELECT *,
             CASE WHEN obj THEN (CASE json_type(s, '$.name')
                  WHEN 'VARCHAR' THEN json_extract_string(s, '$.name')
                  WHEN 'BOOLEAN' THEN json_extract_string(s, '$.name')
                  WHEN 'BIGINT' THEN regexp_extract(s, '"name"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)', 1)
                  WHEN 'UBIGINT' THEN regexp_extract(s, '"name"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)', 1)
                  WHEN 'DOUBLE' THEN regexp_extract(s, '"name"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)', 1)
                  END) END AS name,
             CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty'
                  WHEN s IS NULL THEN 'invalid_utf8' WHEN NOT obj THEN 'not_json_object' END AS reason
           FROM b)
SELECT "partition", "offset", name FROM d
