-- Worst end-of-day volume percent per host name and day.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH daily AS (@@filesystem_daily@@),
worst AS (
    SELECT day, host, max(pct_used_last) AS worst_volume_pct FROM daily GROUP BY day, host
)
SELECT * FROM worst
