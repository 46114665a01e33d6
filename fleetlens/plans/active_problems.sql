-- Unresolved problems of the latest poll at severity 2 or more.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH latest AS (
    SELECT * FROM problem_snapshots
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM problem_snapshots)
      AND NOT resolved AND severity BETWEEN 2 AND 5
)
SELECT eventid, objectid, name, clock, severity, tags
FROM (SELECT *, row_number() OVER (PARTITION BY eventid) AS rn FROM latest)
WHERE rn = 1
