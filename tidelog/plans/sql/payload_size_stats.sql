-- Payload size profile per topic over distinct records.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, octet_length(value) AS n
           FROM topic_records)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE n IS NULL) AS null_values,
       coalesce(sum(n), 0)::BIGINT AS value_bytes, min(n)::INT AS min_bytes, max(n)::INT AS max_bytes,
       count(*) FILTER (WHERE n = 47) AS standard_size
FROM r GROUP BY topic
