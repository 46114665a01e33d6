-- Days since last report and days to full, as of 2026-03-14.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH growth AS (@@volume_growth@@),
forecast AS (
    SELECT *, CAST(date_diff('day', last_day, DATE '2026-03-14') AS INTEGER) AS days_since_last_report,
           CASE WHEN pct_per_day > 0.01 AND days_observed >= 5
                THEN (100 - pct_used_current) / pct_per_day END AS days_to_full
    FROM growth
)
SELECT host, hostid, filesystem, days_observed, last_day, pct_used_current, pct_per_day,
       days_since_last_report, days_to_full
FROM forecast
