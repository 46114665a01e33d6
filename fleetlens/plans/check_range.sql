-- Daily last values outside 0-100.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH daily AS (@@filesystem_daily@@)
SELECT host, hostid, filesystem, day, pct_used_last AS value FROM daily
WHERE pct_used_last < 0 OR pct_used_last > 100 OR isnan(pct_used_last)
