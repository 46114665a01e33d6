-- Evidence record of every incident of the latest poll.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH incidents AS (@@correlate_incidents@@),
neighbours AS (@@host_neighbours@@),
summary AS (@@recent_metric_summary@@),
membership AS (@@incident_membership@@),
active AS (@@active_problems@@),
rep_tags AS (
    SELECT m.group_key, list_transform(a.tags, lambda t: t.tag || ': ' || t.value) AS tags
    FROM membership m JOIN active a USING (eventid)
    WHERE m.is_representative
)
SELECT i.group_key, i.name AS problem, i.severity_label AS severity, i.kind, i.hosts AS affected_hosts,
       i.host_count, i.first_seen, r.tags,
       CASE WHEN i.name_variants > 1
            THEN CAST(i.instances AS VARCHAR) || ' alerts across ' || CAST(i.name_variants AS VARCHAR)
                 || ' trigger-name variants were merged: the names differ only by per-instance or version '
                 || 'identifiers generated by Windows, so they represent the same underlying service.' END
           AS merged_note,
       CASE WHEN i.kind = 'fleet'
            THEN 'Identical trigger active on ' || CAST(i.host_count AS VARCHAR)
                 || ' hosts simultaneously — likely a single shared cause.' END AS note,
       CASE WHEN i.kind = 'single' THEN coalesce(n.other_problems_on_host, CAST([] AS VARCHAR[])) END
           AS other_problems_on_host,
       CASE WHEN i.kind = 'single' AND s.samples IS NOT NULL
            THEN struct_pack(item := s.item, units := s.units, window_hours := s.window_hours,
                             samples := s.samples, latest := s.latest, min := s.min, max := s.max,
                             mean := s.mean, first_in_window := s.first_in_window) END AS metric_trend
FROM incidents i
LEFT JOIN rep_tags r USING (group_key)
LEFT JOIN neighbours n USING (group_key)
LEFT JOIN summary s USING (group_key)
