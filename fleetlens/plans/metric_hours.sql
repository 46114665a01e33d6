-- Hourly rows of catalogued items.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
-- Each name between double at-signs stands for the reference SQL of that job, used as a subquery.
WITH catalog AS (@@item_catalog@@),
latest AS (@@latest_trends@@),
hours AS (
    SELECT l.itemid, c.hostid, c.host, c.name AS item_name, c.metric_family, c.filesystem,
           c.measurement_mode, c.units, c.is_internal,
           make_timestamp(l.clock * 1000000) AS hour_ts,
           CAST(make_timestamp(l.clock * 1000000) AS DATE) AS day,
           l.clock AS clock_epoch, l.num AS sample_count,
           l.value_min, l.value_avg, l.value_max, l._loaded_at
    FROM latest l JOIN catalog c USING (itemid)
)
SELECT * FROM hours
