-- Per day of the 30 after 2026-03-14: volumes reaching 95 percent that day, and at or above it by then.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH volumes AS (@@volume_forecast@@),
reach AS (
    SELECT CASE WHEN pct_used_current >= 95 THEN 0
                WHEN pct_per_day > 0.01 AND days_observed >= 5
                THEN CAST(ceil((95 - pct_used_current) / pct_per_day) AS INTEGER) END AS days_ahead
    FROM volumes
),
days AS (
    SELECT CAST(range AS INTEGER) AS days_ahead FROM range(1, 31)
)
SELECT DATE '2026-03-14' + d.days_ahead AS day, d.days_ahead,
       (SELECT count(*) FROM reach r WHERE r.days_ahead = d.days_ahead) AS volumes_crossing,
       (SELECT count(*) FROM reach r WHERE r.days_ahead <= d.days_ahead) AS volumes_at_or_above
FROM days d
