-- Hosts with joined addresses and a state label.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
SELECT hostid, host,
       CASE WHEN len(interfaces) = 0 THEN '-'
            ELSE array_to_string(list_transform(interfaces, lambda x: x.ip), ', ') END AS ips,
       CASE WHEN status = 0 THEN 'enabled' ELSE 'disabled' END AS state
FROM fleet_hosts
