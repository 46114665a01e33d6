-- Rows per day of a one-day dry run ending 2026-03-16 00:00.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH exported AS (
    SELECT CAST(itemid AS BIGINT) AS itemid, CAST(clock AS BIGINT) AS clock, num, value_min, value_avg, value_max
    FROM trend_export
),
counted AS (
    SELECT count(*) AS rows FROM exported
    WHERE clock BETWEEN 1773532800 AND 1773619200 AND itemid IN (SELECT itemid FROM metric_items WHERE status = 0 AND value_type IN (0, 3))
)
SELECT 0 AS window_index, CAST(1773532800 AS BIGINT) AS window_start, CAST(1773619200 AS BIGINT) AS window_end,
       CAST(rows AS BIGINT) AS rows, CAST(rows AS BIGINT) AS total_rows
FROM counted
