-- Load state after the default incremental load.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH exported AS (
    SELECT CAST(itemid AS BIGINT) AS itemid, CAST(clock AS BIGINT) AS clock, num, value_min, value_avg, value_max
    FROM trend_export
),
mark AS (
    SELECT coalesce(max(watermark), 1773619200 - 86400) AS since FROM load_state WHERE stream = 'trends'
),
run AS (
    SELECT count(*) AS rows, max(e.clock) AS newest FROM exported e, mark
    WHERE e.clock BETWEEN mark.since AND 1773619200 AND e.itemid IN (SELECT itemid FROM metric_items WHERE status = 0 AND value_type IN (0, 3))
)
SELECT stream, watermark, updated_at FROM load_state
WHERE NOT (stream = 'trends' AND (SELECT rows FROM run) > 0)
UNION ALL
SELECT 'trends', newest, TIMESTAMP '2026-03-16 06:00:00' FROM run WHERE rows > 0
