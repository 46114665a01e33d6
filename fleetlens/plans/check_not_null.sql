-- Hourly rows without an average value.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH hours AS (@@metric_hours@@)
SELECT itemid, clock_epoch FROM hours WHERE value_avg IS NULL
