-- Per poll: active problems, distinct names, incidents and fleet incidents.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- The grouping key masks '_' plus 5-10 hex digits before a word boundary, then dotted
-- versions; RE2 has no lookahead, so the boundary character is captured and put back.
WITH active AS (
    SELECT snapshot_id, polled_at, eventid, objectid, name
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, eventid) AS rn FROM problem_snapshots
          WHERE NOT resolved AND severity BETWEEN 2 AND 5)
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
per_key AS (
    SELECT snapshot_id, group_key, count(DISTINCT host) AS hosts FROM problems GROUP BY snapshot_id, group_key
)
SELECT p.snapshot_id, max(p.polled_at) AS polled_at, count(*) AS problems,
       count(DISTINCT p.name) AS exact_groups, count(DISTINCT p.group_key) AS incidents,
       (SELECT count(*) FROM per_key k WHERE k.snapshot_id = p.snapshot_id AND k.hosts >= 3) AS fleet_incidents
FROM problems p GROUP BY p.snapshot_id
