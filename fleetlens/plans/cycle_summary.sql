-- Status line of the latest poll's cycle.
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
seen AS (
    SELECT DISTINCT eventid FROM problem_snapshots
    WHERE snapshot_id < (SELECT max(snapshot_id) FROM problem_snapshots)
      AND NOT resolved AND severity BETWEEN 2 AND 5
),
fresh AS (
    SELECT group_key, count(*) AS instances,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.eventid = p.eventid)) AS new_events
    FROM problems p GROUP BY group_key
    HAVING count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.eventid = p.eventid)) > 0
)
SELECT (SELECT max(snapshot_id) FROM problem_snapshots) AS snapshot_id,
       (SELECT count(*) FROM problems) AS problems,
       (SELECT count(DISTINCT group_key) FROM problems) AS incidents,
       (SELECT count(*) FROM fresh) AS new_incidents
