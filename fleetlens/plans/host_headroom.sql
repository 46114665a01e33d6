-- Per-volume headroom and status, as of 2026-03-14.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH forecast AS (@@volume_forecast@@),
headroom AS (
    SELECT host, hostid, filesystem, last_day, days_observed, days_since_last_report,
           CAST(round(CAST(pct_used_current AS DECIMAL(38, 12)), 2) AS DOUBLE) AS pct_used_current,
           CAST(round(CAST(100 - pct_used_current AS DECIMAL(38, 12)), 2) AS DOUBLE) AS pct_free,
           CAST(round(CAST(pct_per_day AS DECIMAL(38, 12)), 4) AS DOUBLE) AS pct_per_day,
           CAST(round(CAST(days_to_full AS DECIMAL(38, 12)), 1) AS DOUBLE) AS days_to_full,
           CASE WHEN days_since_last_report >= 2 THEN 'stale'
                WHEN days_to_full <= 7 OR pct_used_current >= 95 THEN 'critical'
                WHEN days_to_full <= 30 OR pct_used_current >= 85 THEN 'warning'
                WHEN days_to_full <= 90 THEN 'trending'
                ELSE 'ok' END AS status
    FROM forecast
)
SELECT host, hostid, filesystem, last_day, days_observed, days_since_last_report, pct_used_current,
       pct_free, pct_per_day, days_to_full, status
FROM headroom
