-- Capped batches and seconds needed to drain each partition.
SELECT topic, "partition", max("offset") - min("offset") + 1 AS offset_span,
       (max("offset") - min("offset") + 1 + 9999) // 10000 AS batches,
       ((max("offset") - min("offset") + 1 + 9999) // 10000) * 10 AS drain_seconds
FROM topic_records GROUP BY ALL
