-- Incidents of the latest poll: one row per grouping key.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- The grouping key masks '_' plus 5-10 hex digits before a word boundary, then dotted
-- versions; RE2 has no lookahead, so the boundary character is captured and put back.
WITH active AS (
    SELECT eventid, objectid, name, clock, severity
    FROM (SELECT *, row_number() OVER (PARTITION BY eventid) AS rn FROM problem_snapshots
          WHERE snapshot_id = (SELECT max(snapshot_id) FROM problem_snapshots)
            AND NOT resolved AND severity BETWEEN 2 AND 5)
    WHERE rn = 1
),
problems AS (
    SELECT p.*,
           CASE WHEN len(t.hosts) > 0 THEN t.hosts[1].host ELSE 'unknown' END AS host,
           CASE WHEN len(t.hosts) > 0 THEN t.hosts[1].hostid END AS hostid,
           regexp_replace(
               regexp_replace(p.name, '(?i)_[0-9a-f]{5,10}([^\p{L}\p{Nl}\p{Nd}\p{M}\p{Pc}]|$)', '_*\1', 'g'),
               '\p{Nd}+\.\p{Nd}+\.\p{Nd}+(\.\p{Nd}+)?', '*', 'g') AS group_key
    FROM active p LEFT JOIN alert_triggers t ON t.triggerid = p.objectid
),
incidents AS (
    SELECT group_key,
           CASE WHEN count(DISTINCT host) >= 3 THEN 'fleet' ELSE 'single' END AS kind,
           CASE WHEN count(DISTINCT name) > 1
                THEN min(name) || '  (+' || CAST(count(DISTINCT name) - 1 AS VARCHAR) || ' name variants)'
                ELSE min(name) END AS name,
           count(DISTINCT name) AS name_variants,
           count(*) AS instances,
           list_sort(list_distinct(array_agg(host))) AS hosts,
           count(DISTINCT host) AS host_count,
           max(severity) AS severity,
           CASE max(severity) WHEN 0 THEN 'Not classified' WHEN 1 THEN 'Information' WHEN 2 THEN 'Warning'
                WHEN 3 THEN 'Average' WHEN 4 THEN 'High' WHEN 5 THEN 'Disaster' ELSE 'Unknown' END AS severity_label,
           min(clock) AS first_seen_epoch,
           strftime(make_timestamp(min(clock) * 1000000), '%Y-%m-%d %H:%M:%S') AS first_seen,
           list_sort(array_agg(eventid), 'DESC') AS event_ids
    FROM problems GROUP BY group_key
)
SELECT * FROM incidents
