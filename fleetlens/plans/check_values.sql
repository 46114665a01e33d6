-- Headroom statuses outside the five known values.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
SELECT status AS value, count(*) AS occurrences FROM (@@host_headroom@@)
WHERE status IS NOT NULL AND status NOT IN ('ok', 'trending', 'warning', 'critical', 'stale')
GROUP BY status
