-- First ten enabled items by name per host.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH per_host AS (
    SELECT h.hostid, i.itemid, i.name, i.key_, i.lastvalue, i.units
    FROM (SELECT *, unnest(hosts) AS h FROM metric_items WHERE status = 0) i
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hostid ORDER BY name COLLATE "binary", itemid) AS rank FROM per_host
)
SELECT r.hostid, f.host, CAST(r.rank AS INTEGER) AS rank, r.itemid, r.name, r.key_, r.lastvalue, r.units
FROM ranked r JOIN fleet_hosts f USING (hostid)
WHERE r.rank <= 10
