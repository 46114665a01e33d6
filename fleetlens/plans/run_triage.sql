-- Each incident of the latest poll asks about its newest event; the stored reply to that
-- event with the latest replied_at (then the larger reply_id) answers it.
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
reps AS (
    SELECT group_key, max(eventid) AS eventid FROM problems GROUP BY group_key
),
best AS (
    SELECT eventid, text, truncated
    FROM (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY replied_at DESC, reply_id DESC) AS rn
          FROM triage_replies)
    WHERE rn = 1
)
SELECT r.group_key, r.eventid, b.text, b.truncated, CASE WHEN b.text IS NULL THEN 'no reply' END AS error
FROM reps r LEFT JOIN best b USING (eventid)
