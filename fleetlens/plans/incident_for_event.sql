-- Each webhook request's event id in the poll current at its arrival: the incident holding it,
-- correlating every unresolved problem of that poll (severity 0 to 5, three hosts make a fleet).
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- The grouping key masks '_' plus 5-10 hex digits before a word boundary, then dotted
-- versions; RE2 has no lookahead, so the boundary character is captured and put back.
-- Ids missing between two polls are polls without problems, 15 minutes apart.
WITH listed AS (
    SELECT snapshot_id, max(polled_at) AS polled_at, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
    FROM problem_snapshots GROUP BY snapshot_id
),
polls AS (
    SELECT snapshot_id + u.k AS snapshot_id, polled_at + u.k * INTERVAL 15 MINUTE AS polled_at
    FROM listed, unnest(range(coalesce(next_id - snapshot_id, 1))) AS u(k)
),
req AS (
    SELECT r.request_id, r.eventid,
           (SELECT arg_max(p.snapshot_id, p.polled_at) FROM polls p WHERE p.polled_at <= r.received_at) AS snapshot_id
    FROM webhook_requests r
),
active AS (
    SELECT snapshot_id, polled_at, eventid, objectid, name
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, eventid) AS rn FROM problem_snapshots
          WHERE NOT resolved AND severity BETWEEN 0 AND 5 AND snapshot_id IN (SELECT snapshot_id FROM req))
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
kinds AS (
    SELECT snapshot_id, group_key, CASE WHEN count(DISTINCT host) >= 3 THEN 'fleet' ELSE 'single' END AS kind
    FROM problems GROUP BY snapshot_id, group_key
)
SELECT r.request_id, r.eventid, r.snapshot_id, p.eventid IS NOT NULL AS found, p.group_key, k.kind
FROM req r
LEFT JOIN problems p ON p.snapshot_id = r.snapshot_id AND CAST(p.eventid AS VARCHAR) = r.eventid
LEFT JOIN kinds k ON k.snapshot_id = p.snapshot_id AND k.group_key = p.group_key
