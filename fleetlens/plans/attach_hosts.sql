-- Latest active problems with their trigger's first host and items.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH latest AS (
    SELECT eventid, objectid, name, clock, severity, tags
    FROM (SELECT *, row_number() OVER (PARTITION BY eventid) AS rn FROM problem_snapshots
          WHERE snapshot_id = (SELECT max(snapshot_id) FROM problem_snapshots)
            AND NOT resolved AND severity BETWEEN 2 AND 5)
    WHERE rn = 1
)
SELECT p.eventid, p.objectid, p.name, p.clock, p.severity, p.tags,
       CASE WHEN len(t.hosts) > 0 THEN t.hosts[1].host ELSE 'unknown' END AS host,
       CASE WHEN len(t.hosts) > 0 THEN t.hosts[1].hostid END AS hostid,
       coalesce(t.items, []) AS items,
       CASE p.severity WHEN 0 THEN 'Not classified' WHEN 1 THEN 'Information' WHEN 2 THEN 'Warning'
            WHEN 3 THEN 'Average' WHEN 4 THEN 'High' WHEN 5 THEN 'Disaster' ELSE 'Unknown' END AS severity_label
FROM latest p LEFT JOIN alert_triggers t ON t.triggerid = p.objectid
