WITH revised AS MATERIALIZED ${dim_zones_upsert},
compared AS (
    SELECT surrogate_key, origin.zone AS pu_zone, origin.borough AS pu_borough,
        destination.zone AS do_zone, destination.borough AS do_borough,
        [old.pu_zone, old.pu_borough] IS DISTINCT FROM [origin.zone, origin.borough] AS pickup,
        [old.do_zone, old.do_borough] IS DISTINCT FROM [destination.zone, destination.borough]
            AS dropoff
    FROM ${fct_trips} AS old
    LEFT JOIN revised AS origin ON origin.location_id = pu_location_id
    LEFT JOIN revised AS destination ON destination.location_id = do_location_id
)
SELECT * EXCLUDE (pickup, dropoff),
    CASE WHEN pickup AND dropoff THEN 'both' WHEN pickup THEN 'pickup' ELSE 'dropoff' END
        AS changed_end
FROM compared
WHERE pickup OR dropoff
