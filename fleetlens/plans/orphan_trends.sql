-- Landed trend items that the catalog join drops.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH catalog AS (@@item_catalog@@),
latest AS (@@latest_trends@@)
SELECT itemid, count(DISTINCT clock) AS hours, min(clock) AS first_clock, max(clock) AS last_clock,
       max(_loaded_at) AS last_loaded_at
FROM latest
WHERE itemid NOT IN (SELECT itemid FROM catalog)
GROUP BY itemid
