-- The thirty declared checks over the landed trends, the landed items and the marts built
-- from them as of 2026-03-14: one row per check with its failure count.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH land_items AS (@@land_items@@),
item_catalog AS (@@item_catalog@@),
metric_hours AS (@@metric_hours@@),
filesystem_daily AS (@@filesystem_daily@@),
host_headroom AS (@@host_headroom@@),
fleet_daily AS (@@fleet_daily@@),
checks(table_name, check_kind, columns, failures) AS (
    SELECT 'trend_loads', 'not_null', 'itemid', (SELECT count(*) FROM trend_loads WHERE itemid IS NULL)
    UNION ALL SELECT 'trend_loads', 'not_null', 'clock', (SELECT count(*) FROM trend_loads WHERE clock IS NULL)
    UNION ALL SELECT 'land_items', 'not_null', 'itemid', (SELECT count(*) FROM land_items WHERE itemid IS NULL)
    UNION ALL SELECT 'land_items', 'not_null', 'host', (SELECT count(*) FROM land_items WHERE host IS NULL)
    UNION ALL SELECT 'land_items', 'not_null', 'key_', (SELECT count(*) FROM land_items WHERE key_ IS NULL)
    UNION ALL SELECT 'land_items', 'unique', 'itemid', (SELECT count(*) FROM (SELECT itemid FROM land_items WHERE itemid IS NOT NULL GROUP BY itemid HAVING count(*) > 1))
    UNION ALL SELECT 'item_catalog', 'not_null', 'itemid', (SELECT count(*) FROM item_catalog WHERE itemid IS NULL)
    UNION ALL SELECT 'item_catalog', 'not_null', 'host', (SELECT count(*) FROM item_catalog WHERE host IS NULL)
    UNION ALL SELECT 'item_catalog', 'not_null', 'metric_family', (SELECT count(*) FROM item_catalog WHERE metric_family IS NULL)
    UNION ALL SELECT 'item_catalog', 'not_null', 'is_internal', (SELECT count(*) FROM item_catalog WHERE is_internal IS NULL)
    UNION ALL SELECT 'item_catalog', 'unique', 'itemid', (SELECT count(*) FROM (SELECT itemid FROM item_catalog WHERE itemid IS NOT NULL GROUP BY itemid HAVING count(*) > 1))
    UNION ALL SELECT 'metric_hours', 'not_null', 'itemid', (SELECT count(*) FROM metric_hours WHERE itemid IS NULL)
    UNION ALL SELECT 'metric_hours', 'not_null', 'hour_ts', (SELECT count(*) FROM metric_hours WHERE hour_ts IS NULL)
    UNION ALL SELECT 'metric_hours', 'not_null', 'host', (SELECT count(*) FROM metric_hours WHERE host IS NULL)
    UNION ALL SELECT 'metric_hours', 'not_null', 'value_avg', (SELECT count(*) FROM metric_hours WHERE value_avg IS NULL)
    UNION ALL SELECT 'metric_hours', 'unique_combination', 'itemid+clock_epoch', (SELECT count(*) FROM (SELECT itemid, clock_epoch FROM metric_hours GROUP BY itemid, clock_epoch HAVING count(*) > 1))
    UNION ALL SELECT 'filesystem_daily', 'not_null', 'host', (SELECT count(*) FROM filesystem_daily WHERE host IS NULL)
    UNION ALL SELECT 'filesystem_daily', 'not_null', 'filesystem', (SELECT count(*) FROM filesystem_daily WHERE filesystem IS NULL)
    UNION ALL SELECT 'filesystem_daily', 'not_null', 'pct_used_last', (SELECT count(*) FROM filesystem_daily WHERE pct_used_last IS NULL)
    UNION ALL SELECT 'filesystem_daily', 'accepted_range', 'pct_used_last', (SELECT count(*) FROM filesystem_daily WHERE pct_used_last < 0 OR pct_used_last > 100 OR isnan(pct_used_last))
    UNION ALL SELECT 'filesystem_daily', 'unique_combination', 'host+filesystem+day', (SELECT count(*) FROM (SELECT host, filesystem, day FROM filesystem_daily GROUP BY host, filesystem, day HAVING count(*) > 1))
    UNION ALL SELECT 'host_headroom', 'not_null', 'pct_used_current', (SELECT count(*) FROM host_headroom WHERE pct_used_current IS NULL)
    UNION ALL SELECT 'host_headroom', 'not_null', 'days_since_last_report', (SELECT count(*) FROM host_headroom WHERE days_since_last_report IS NULL)
    UNION ALL SELECT 'host_headroom', 'not_null', 'status', (SELECT count(*) FROM host_headroom WHERE status IS NULL)
    UNION ALL SELECT 'host_headroom', 'accepted_range', 'pct_used_current', (SELECT count(*) FROM host_headroom WHERE pct_used_current < 0 OR pct_used_current > 100 OR isnan(pct_used_current))
    UNION ALL SELECT 'host_headroom', 'accepted_values', 'status', (SELECT count(DISTINCT status) FROM host_headroom WHERE status IS NOT NULL AND status NOT IN ('ok', 'trending', 'warning', 'critical', 'stale'))
    UNION ALL SELECT 'host_headroom', 'unique_combination', 'host+filesystem', (SELECT count(*) FROM (SELECT host, filesystem FROM host_headroom GROUP BY host, filesystem HAVING count(*) > 1))
    UNION ALL SELECT 'fleet_daily', 'not_null', 'day', (SELECT count(*) FROM fleet_daily WHERE day IS NULL)
    UNION ALL SELECT 'fleet_daily', 'not_null', 'hosts_reporting', (SELECT count(*) FROM fleet_daily WHERE hosts_reporting IS NULL)
    UNION ALL SELECT 'fleet_daily', 'unique', 'day', (SELECT count(*) FROM (SELECT day FROM fleet_daily WHERE day IS NOT NULL GROUP BY day HAVING count(*) > 1))
)
SELECT table_name, check_kind, columns, failures, failures = 0 AS passed,
       bool_and(failures = 0) OVER () AS all_passed
FROM checks
