-- Every distinct record's decoded name and whether its payload holds a JSON object.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
     a AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM r),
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
SELECT topic, "partition", "offset", name, obj AS decoded FROM d
