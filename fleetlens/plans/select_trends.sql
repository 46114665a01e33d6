-- Exported rollups of selected items with 1773100800 <= clock <= 1773619200.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH exported AS (
    SELECT CAST(itemid AS BIGINT) AS itemid, CAST(clock AS BIGINT) AS clock, num, value_min, value_avg, value_max
    FROM trend_export
)
SELECT * FROM exported
WHERE clock BETWEEN 1773100800 AND 1773619200
  AND itemid IN (SELECT itemid FROM metric_items WHERE status = 0 AND value_type IN (0, 3))
