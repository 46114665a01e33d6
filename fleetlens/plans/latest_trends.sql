-- Latest loaded copy of every item-hour.
-- Reference SQL for DuckDB over the exported tables, used to test the Spark job.
WITH latest AS (
    SELECT itemid, clock, num, value_min, value_avg, value_max, _loaded_at
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY itemid, clock
                 ORDER BY _loaded_at DESC NULLS LAST, num DESC NULLS LAST, value_avg DESC NULLS LAST,
                          value_max DESC NULLS LAST, value_min DESC NULLS LAST) AS rn
          FROM trend_loads)
    WHERE rn = 1
)
SELECT * FROM latest
