-- Fleet disk health per day.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH worst AS (@@host_worst_daily@@)
SELECT day, count(DISTINCT host) AS hosts_reporting,
       CAST(round(CAST(avg(worst_volume_pct) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_worst_volume_pct,
       CAST(round(CAST(max(worst_volume_pct) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max_volume_pct,
       CAST(count(*) FILTER (WHERE worst_volume_pct >= 95) AS BIGINT) AS hosts_critical,
       CAST(count(*) FILTER (WHERE worst_volume_pct >= 85 AND worst_volume_pct < 95) AS BIGINT) AS hosts_warning
FROM worst GROUP BY day
