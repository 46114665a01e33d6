-- Parsed item catalog over the landed items.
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
),
parsed AS (
    SELECT itemid, hostid, host, name, key_, nullif(units, '') AS units, value_type, delay,
           split_part(key_, '[', 1) AS metric_family,
           CASE WHEN regexp_matches(key_, '(?s)\[.*\]')
                THEN regexp_extract(key_, '(?s)\[(.*)\]', 1) END AS parameters,
           lower(key_) LIKE 'zabbix[%' AS is_internal
    FROM landed
),
catalog AS (
    SELECT itemid, hostid, host, name, key_, units, value_type, delay, metric_family, parameters,
           CASE WHEN metric_family = 'vfs.fs.dependent.size' THEN split_part(parameters, ',', 1) END AS filesystem,
           CASE WHEN metric_family = 'vfs.fs.dependent.size' THEN split_part(parameters, ',', 2) END AS measurement_mode,
           is_internal
    FROM parsed
)
SELECT itemid, hostid, host, name, key_, units, value_type, delay, metric_family, parameters,
       filesystem, measurement_mode, is_internal
FROM catalog
