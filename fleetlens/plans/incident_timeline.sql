-- Per incident key over every poll: first and last poll time, polls active, largest size
-- in one poll and whether it was ever fleet-wide.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- The grouping key masks '_' plus 5-10 hex digits before a word boundary, then dotted
-- versions; RE2 has no lookahead, so the boundary character is captured and put back.
WITH active AS (
    SELECT snapshot_id, polled_at, eventid, objectid, name, clock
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
per_poll AS (
    SELECT snapshot_id, group_key, max(polled_at) AS polled_at, count(*) AS instances,
           count(DISTINCT host) AS hosts, min(clock) AS first_seen_epoch
    FROM problems GROUP BY snapshot_id, group_key
)
SELECT group_key, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       count(*) AS polls_active, max(instances) AS max_instances, max(hosts) AS max_hosts,
       bool_or(hosts >= 3) AS ever_fleet, min(first_seen_epoch) AS first_seen_epoch
FROM per_poll GROUP BY group_key
