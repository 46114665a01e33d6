-- Item ids listed more than once in the catalog.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH catalog AS (@@item_catalog@@)
SELECT itemid AS value, count(*) AS occurrences FROM catalog
WHERE itemid IS NOT NULL GROUP BY itemid HAVING count(*) > 1
