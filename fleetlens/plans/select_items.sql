-- Enabled float and unsigned items.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
SELECT itemid, name, key_, units, value_type, delay, hosts
FROM metric_items
WHERE status = 0 AND value_type IN (0, 3)
