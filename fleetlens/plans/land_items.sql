-- Landed item rows of one run loaded at 2026-03-16 06:00.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH landed AS (
    -- enabled float and unsigned items, first host, defaults and length cuts
    SELECT itemid,
           CASE WHEN len(hosts) > 0 THEN hosts[1].hostid ELSE 0 END AS hostid,
           CASE WHEN len(hosts) > 0 THEN hosts[1].host ELSE '' END AS host,
           substring(coalesce(name, ''), 1, 1024) AS name,
           substring(coalesce(key_, ''), 1, 1024) AS key_,
           substring(coalesce(units, ''), 1, 64) AS units,
           coalesce(value_type, 0) AS value_type,
           substring(delay, 1, 64) AS delay
    FROM metric_items
    WHERE status = 0 AND value_type IN (0, 3)
)
SELECT itemid, hostid, host, name, key_, units, value_type, delay,
       TIMESTAMP '2026-03-16 06:00:00' AS _loaded_at
FROM landed
