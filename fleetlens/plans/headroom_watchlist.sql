-- The 20 volumes with the fewest projected days to full, as of 2026-03-14.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH ranked AS (
    -- by the projection before it is rounded
    SELECT host, hostid, filesystem,
           row_number() OVER (ORDER BY days_to_full, host COLLATE "binary", filesystem COLLATE "binary", hostid) AS rank
    FROM (@@volume_forecast@@)
    WHERE days_to_full IS NOT NULL
)
SELECT CAST(r.rank AS INTEGER) AS rank, h.host, h.hostid, h.filesystem, h.pct_used_current, h.pct_per_day, h.days_to_full, h.status
FROM (@@host_headroom@@) h
JOIN ranked r ON h.host = r.host AND h.filesystem = r.filesystem AND h.hostid IS NOT DISTINCT FROM r.hostid
WHERE r.rank <= 20
