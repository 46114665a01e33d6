-- Next load range from the stored cursor and its size.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH exported AS (
    SELECT CAST(itemid AS BIGINT) AS itemid, CAST(clock AS BIGINT) AS clock, num, value_min, value_avg, value_max
    FROM trend_export
),
mark AS (
    SELECT max(watermark) AS w FROM load_state WHERE stream = 'trends'
),
chosen AS (
    SELECT coalesce(w, 1773619200 - 86400) AS since,
           CASE WHEN w IS NULL THEN 'default' ELSE 'watermark' END AS source
    FROM mark
)
SELECT CAST(c.since AS BIGINT) AS since, CAST(1773619200 AS BIGINT) AS until, c.source,
       CAST(count(e.clock) AS BIGINT) AS rows, max(e.clock) AS newest_clock
FROM chosen c LEFT JOIN exported e
  ON e.clock BETWEEN c.since AND 1773619200 AND e.itemid IN (SELECT itemid FROM metric_items WHERE status = 0 AND value_type IN (0, 3))
GROUP BY c.since, c.source
