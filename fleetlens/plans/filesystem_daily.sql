-- Daily percent-used per volume.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH hours AS (@@metric_hours@@),
fs AS (
    SELECT *, first_value(value_avg) OVER (
                  PARTITION BY host, hostid, filesystem, day
                  ORDER BY hour_ts DESC, value_avg DESC NULLS LAST) AS last_avg
    FROM hours
    WHERE metric_family = 'vfs.fs.dependent.size' AND measurement_mode = 'pused'
      AND NOT is_internal AND filesystem IS NOT NULL
),
daily AS (
    SELECT host, hostid, filesystem, day,
           avg(value_avg) AS pct_used_avg, max(value_max) AS pct_used_max, min(value_min) AS pct_used_min,
           max(last_avg) AS pct_used_last, count(*) AS hours_observed, max(hour_ts) AS last_seen_at
    FROM fs
    GROUP BY host, hostid, filesystem, day
)
SELECT * FROM daily
