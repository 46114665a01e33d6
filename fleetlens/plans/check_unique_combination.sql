-- Repeated (host, filesystem, day) in the daily table.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH daily AS (@@filesystem_daily@@)
SELECT host, filesystem, day, count(*) AS occurrences FROM daily
GROUP BY host, filesystem, day HAVING count(*) > 1
