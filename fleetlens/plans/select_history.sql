-- The 100,000 oldest float samples from 2026-03-14 to 2026-03-16.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
SELECT itemid, clock, ns, value
FROM history_samples
WHERE clock BETWEEN 1773446400 AND 1773619200
  AND itemid IN (SELECT itemid FROM metric_items WHERE status = 0 AND value_type = 0)
ORDER BY clock, itemid, ns, value
LIMIT 100000
