-- Each declared test with every value of its column, and the failures that the value causes.
WITH trips AS MATERIALIZED ${stg_trips}, zones AS MATERIALIZED ${stg_zones},
facts AS MATERIALIZED ${fct_trips}, dimension AS MATERIALIZED ${dim_zones},
tests AS (
    SELECT model, column_name, unnest(tests) AS test FROM (VALUES
        ('stg_trips', 'surrogate_key', ['not_null', 'unique']),
        ('stg_trips', 'pu_location_id', ['not_null']),
        ('stg_trips', 'do_location_id', ['not_null']),
        ('stg_zones', 'location_id', ['not_null', 'unique']),
        ('stg_zones', 'borough', ['accepted_values']),
        ('fct_trips', 'surrogate_key', ['not_null', 'unique']),
        ('fct_trips', 'pu_location_id', ['relationships']),
        ('fct_trips', 'do_location_id', ['relationships']),
        ('fct_trips', 'total_amount', ['not_null']),
        ('dim_zones', 'location_id', ['not_null', 'unique']),
        ('agg_daily_stats', 'day', ['not_null', 'unique'])
    ) AS declared (model, column_name, tests)
),
cells (model, column_name, value) AS (
    SELECT 'stg_trips', 'surrogate_key', surrogate_key FROM trips
    UNION ALL SELECT 'stg_trips', 'pu_location_id', pu_location_id::VARCHAR FROM trips
    UNION ALL SELECT 'stg_trips', 'do_location_id', do_location_id::VARCHAR FROM trips
    UNION ALL SELECT 'stg_zones', 'location_id', location_id::VARCHAR FROM zones
    UNION ALL SELECT 'stg_zones', 'borough', borough FROM zones
    UNION ALL SELECT 'fct_trips', 'surrogate_key', surrogate_key FROM facts
    UNION ALL SELECT 'fct_trips', 'pu_location_id', pu_location_id::VARCHAR FROM facts
    UNION ALL SELECT 'fct_trips', 'do_location_id', do_location_id::VARCHAR FROM facts
    UNION ALL SELECT 'fct_trips', 'total_amount', total_amount::VARCHAR FROM facts
    UNION ALL SELECT 'dim_zones', 'location_id', location_id::VARCHAR FROM dimension
    UNION ALL SELECT 'agg_daily_stats', 'day', day::VARCHAR FROM ${agg_daily_stats}
),
occurrences AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT model, column_name, test, value, coalesce(n, 0) AS occurrences,
    CASE
        WHEN value IS NULL THEN if(test = 'not_null', coalesce(n, 0), 0)
        WHEN test = 'unique' AND n > 1 THEN 1
        WHEN test = 'accepted_values' AND value NOT IN ${accepted_boroughs} THEN 1
        WHEN test = 'relationships'
            AND value NOT IN (SELECT location_id::VARCHAR FROM dimension) THEN n
        ELSE 0
    END AS failures
FROM tests
LEFT JOIN occurrences USING (model, column_name)
