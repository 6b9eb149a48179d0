-- Rows per topic, repeats counted.
SELECT topic, count(*) AS "rows" FROM topic_records GROUP BY topic
