-- Trailing-window growth per volume, as of 2026-03-14 over 14 days.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH daily AS (@@filesystem_daily@@),
win AS (
    SELECT *, CAST(date_diff('day', DATE '1970-01-01', day) AS DOUBLE) AS x
    FROM daily
    WHERE day >= CAST(DATE '2026-03-14' - INTERVAL 14 DAY AS DATE)
),
growth AS (
    SELECT host, hostid, filesystem, count(*) AS days_observed, max(day) AS last_day,
           arg_max_null(pct_used_last, day) AS pct_used_current,
           CASE WHEN regr_count(pct_used_last, x) >= 2 THEN regr_slope(pct_used_last, x) END AS pct_per_day
    FROM win
    GROUP BY host, hostid, filesystem
)
SELECT host, hostid, filesystem, days_observed, last_day, pct_used_current, pct_per_day FROM growth
