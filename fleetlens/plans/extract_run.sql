-- Rows the scheduled extract appends: from the stored 'trends' watermark (else one day
-- before) to 1773619200, both ends included, loaded at 2026-03-16 06:00.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH mark AS (
    SELECT max(watermark) AS w FROM load_state WHERE stream = 'trends'
),
exported AS (
    SELECT CAST(itemid AS BIGINT) AS itemid, CAST(clock AS BIGINT) AS clock, num, value_min, value_avg, value_max
    FROM trend_export
)
SELECT itemid, clock, coalesce(CAST(num AS INTEGER), 0) AS num,
       coalesce(CAST(value_min AS DOUBLE), 0) AS value_min,
       coalesce(CAST(value_avg AS DOUBLE), 0) AS value_avg,
       coalesce(CAST(value_max AS DOUBLE), 0) AS value_max,
       TIMESTAMP '2026-03-16 06:00:00' AS _loaded_at
FROM exported
WHERE clock BETWEEN (SELECT coalesce(w, 1773619200 - 86400) FROM mark) AND 1773619200
  AND itemid IN (SELECT itemid FROM metric_items WHERE status = 0 AND value_type IN (0, 3))
